"""Per-entity name/value statistic lists pivoted into columns.

Feeds deliver each player's statistics as an ordered list of (name, value)
pairs that may repeat a name.  Two policies are supported: ``last`` (the
last occurrence wins, names compared exactly, missing statistics stay null)
and ``first`` (names compared case-insensitively, the first occurrence wins,
missing statistics become 0).  The list is exploded with its position and
reduced with ``max_by`` / ``min_by`` on that position, a hash aggregate per
(entity, name); the pivot then runs over a fixed catalog of names, so the
column set never depends on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_attributes(df: DataFrame, keys: Sequence[str], list_col: str, catalog: Sequence[str],
                     policy: str = "last") -> DataFrame:
    """Columns for each catalog name from a list of ``struct<name, value>`` per row of ``keys``."""
    items = df.select(*keys, F.posexplode(list_col).alias("_pos", "_item"))
    name = F.col("_item.name")
    if policy == "first":
        name = F.lower(F.trim(name))
        catalog_names = [c.lower() for c in catalog]
    else:
        catalog_names = list(catalog)
    items = items.select(*keys, "_pos", name.alias("_name"), F.col("_item.value").alias("_value"))
    items = items.filter(F.col("_name").isin(*catalog_names))
    pick = F.max_by("_value", "_pos") if policy == "last" else F.min_by("_value", "_pos")
    per_name = items.groupBy(*keys, "_name").agg(pick.alias("_v"))
    wide = per_name.groupBy(*keys).pivot("_name", catalog_names).agg(F.first("_v"))
    base = df.select(*keys).distinct()
    out = base.join(wide, list(keys), "left")
    cols = []
    for original, col in zip(catalog, catalog_names):
        c = F.col(f"`{col}`")
        cols.append((F.coalesce(c, F.lit(0.0)) if policy == "first" else c).alias(original))
    return out.select(*keys, *cols)
