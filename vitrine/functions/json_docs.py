"""JSON documents held in string columns: key paths, item lists and localized labels.

All work is JVM-side (``from_json``, higher-order functions); documents are
rows, so they spread across tasks.  Nested objects are flattened one level
per step with a map-typed parse, so documents of any shape and depth need no
declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored

OBJECT = "map<string,variant>"
# Levels opened before the rows are stored and looked at again.
LEVELS_AT_ONCE = 4


def _as_object(value: Column) -> Column:
    """The members of a JSON object; null for any other value, also for a text that looks like an object."""
    return F.try_variant_get(value, "$", OBJECT)


def flatten_paths(docs: DataFrame, id_cols: Sequence[str], json_col: str) -> DataFrame:
    """Dotted paths of every leaf of each JSON object document (arrays, scalars and texts are leaves).

    Returns ``id_cols + [path]``.  A document that is not a JSON object yields
    no rows, nor does an empty object.  A few levels are opened at a time, for
    as long as any document has a deeper one.
    """
    def members(path: Column, value: Column) -> Column:
        return F.transform(F.map_entries(_as_object(value)), lambda e: F.struct(
            F.concat_ws(".", path, e["key"]).alias("path"), e["value"].alias("value")))

    level = docs.select(*id_cols, F.inline(members(F.lit(None).cast("string"), F.try_parse_json(json_col))))
    out = None
    while True:
        for _ in range(LEVELS_AT_ONCE):
            itself = F.array(F.struct("path", "value"))
            level = level.select(*id_cols, F.inline(F.when(_as_object(F.col("value")).isNull(), itself).otherwise(
                members(F.col("path"), F.col("value")))))
        level = stored(level.select("*", _as_object(F.col("value")).isNotNull().alias("open")), "paths")
        leaves = level.filter("not open").select(*id_cols, "path")
        out = leaves if out is None else out.unionByName(leaves)
        level = level.filter("open").drop("open")
        if level.isEmpty():
            return out


def key_parity(docs: DataFrame, bundle_col: str, lang_col: str, json_col: str, baseline: str) -> DataFrame:
    """Paths missing from, or extra in, each document compared with its bundle's ``baseline`` language.

    One row per (bundle, lang, path, status) with status 'missing' or 'extra'.
    """
    keys = [bundle_col, lang_col]
    paths = flatten_paths(docs, keys, json_col).select(*keys, "path").distinct()
    base = paths.filter(F.col(lang_col) == baseline).select(bundle_col, "path")
    others = paths.filter(F.col(lang_col) != baseline)
    languages = docs.filter(F.col(lang_col) != baseline).select(*keys).distinct()
    extra = others.join(base, [bundle_col, "path"], "left_anti").withColumn("status", F.lit("extra"))
    missing = languages.join(base, bundle_col).join(others, [*keys, "path"], "left_anti").withColumn(
        "status", F.lit("missing"))
    return extra.select(*keys, "path", "status").unionByName(missing.select(*keys, "path", "status"))


def filter_items(df: DataFrame, json_col: str, item_schema: str, keep: Column) -> DataFrame:
    """Parse a JSON list per row (unreadable text counts as empty), keep items passing ``keep``,
    and drop rows left with no items.  ``keep`` is a function of one item column."""
    items = F.coalesce(F.from_json(F.col(json_col), f"array<{item_schema}>"), F.array().cast(f"array<{item_schema}>"))
    kept = df.withColumn("items", F.filter(items, keep))
    return kept.filter(F.size("items") > 0).drop(json_col)


def pick_localized(labels: Column, prefer: Sequence[str]) -> Column:
    """First non-empty label by locale preference, else any non-empty label, else ''.

    ``labels`` is an array of ``struct<locale, text>``.
    """
    usable = F.filter(labels, lambda x: F.coalesce(F.trim(x["text"]), F.lit("")) != "")
    def in_locale(loc: str):
        return lambda x: F.lower(x["locale"]) == loc.lower()
    by_pref = [F.get(F.filter(usable, in_locale(loc)), 0)["text"] for loc in prefer]
    return F.coalesce(*by_pref, F.get(usable, 0)["text"], F.lit(""))
