"""News feed documents parsed into items, and curation of those items.

A feed document (RSS text) is one row; its ``<item>`` blocks are pulled out
with ``regexp_extract_all`` and exploded with their position, so parsing is
row-local JVM work.  Titles carry their source after the last " - "; dates
are RFC 822 and are read into UTC.  Curation keeps, per feed, the first ten
matching items in feed order after removing repeats, then sorts them by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.markup import decode_references
from vitrine.functions.text import collapse_ws

ITEM = r"(?is)<item\b[^>]*>(.*?)</item>"
SUMMARY_CHARS = 280


def _tag(block: Column, tag: str) -> Column:
    raw = F.regexp_extract(block, rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", 1)
    cdata = F.regexp_replace(raw, r"(?s)^\s*<!\[CDATA\[(.*)\]\]>\s*$", "$1")
    return F.nullif(F.trim(cdata), F.lit(""))


def clean_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tags removed, entities decoded, white space collapsed in ``columns``.

    Decoding names its text several times, and Spark computes each mention of
    an unfinished text anew, so every step is a projection of its own.
    """
    # A summary is markup inside markup: its tags appear once the references are decoded, and its text may hold more.
    for _ in range(2):
        df = df.withColumns({c: F.regexp_replace(c, r"<[^>]*>", "") for c in columns})
        df = df.withColumns({c: decode_references(F.col(c)) for c in columns})
    return df.withColumns({c: collapse_ws(c) for c in columns})


def rfc822_utc(text: Column) -> Column:
    """``Sun, 03 May 2026 10:00:00 GMT`` (or a numeric offset) as a UTC timestamp; else null."""
    t = F.regexp_replace(F.trim(text), r"^[A-Za-z]{3},\s*", "")
    t = F.regexp_replace(t, r"\s+(GMT|UTC|UT|Z)$", " +0000")
    return F.coalesce(F.try_to_timestamp(t, F.lit("d MMM yyyy HH:mm:ss Z")),
                      F.try_to_timestamp(t, F.lit("d MMM yyyy HH:mm Z")))


def parse_feed_items(feeds: DataFrame, id_col: str = "feed_id", xml_col: str = "xml") -> DataFrame:
    """One row per feed item: position, title, source, link, publication time (UTC) and summary."""
    items = feeds.select(id_col, F.posexplode(F.regexp_extract_all(F.col(xml_col), F.lit(ITEM), 1))
                         .alias("position", "_b"))
    block = F.col("_b")
    parts = items.select(
        id_col, F.col("position").cast("int").alias("position"), _tag(block, "title").alias("_tf"),
        _tag(block, "link").alias("_link"), _tag(block, "pubDate").alias("_date"),
        _tag(block, "description").alias("summary"))
    has_source = F.instr("_tf", " - ") > 0
    source = F.when(has_source, F.substring_index("_tf", " - ", -1))
    title = F.when(has_source, F.expr("substring(_tf, 1, length(_tf) - length(_src) - 3)")).otherwise(F.col("_tf"))
    return clean_texts(parts, ["_tf", "summary"]).withColumn("_src", source).select(
        id_col, "position", title.alias("title"), F.col("_src").alias("source"),
        decode_references(F.col("_link")).alias("link"), rfc822_utc(F.col("_date")).alias("published"), "summary")


def curate(items: DataFrame, keywords: Sequence[str], k: int = 10, id_col: str = "feed_id") -> DataFrame:
    """Keyword filter, repeats removed by link (else headline), summaries cut, first ``k`` per feed by date."""
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("summary")))
    hit = F.lit(False)
    for word in keywords:
        hit = hit | text.contains(word.lower())
    matched = items.filter(hit)
    dedup_key = F.when(F.col("link").isNotNull() & (F.col("link") != ""), F.concat(F.lit("l:"), F.md5("link"))) \
        .otherwise(F.concat(F.lit("t:"), F.lower(F.trim("title"))))
    first = Window.partitionBy(id_col, "_key").orderBy("position")
    unique = (matched.withColumn("_key", dedup_key).withColumn("_rn", F.row_number().over(first))
              .filter(F.col("_rn") == 1))
    in_order = Window.partitionBy(id_col).orderBy("position")
    kept = unique.withColumn("_n", F.row_number().over(in_order)).filter(F.col("_n") <= k)
    by_date = Window.partitionBy(id_col).orderBy(F.col("published").desc_nulls_last(), F.col("position"))
    return kept.select(
        id_col, "position", "title", "source", "link", "published",
        F.when(F.length("summary") > SUMMARY_CHARS,
               F.concat(F.rtrim(F.substring("summary", 1, SUMMARY_CHARS - 1)), F.lit("…")))
         .otherwise(F.col("summary")).alias("summary"),
        F.row_number().over(by_date).alias("rank"))
