"""Names of another feed resolved to known ones by a series of lookups, each for what the last ones left over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_in_steps(records: DataFrame, known: DataFrame, steps: Sequence[tuple[str, Column, DataFrame]]) -> DataFrame:
    """Add ``resolved``, a name of ``known``, and ``method``, the step that found it; null and 'unresolved' if none did.

    A step is its method's name, the key of a record, and a table ``key, name``.
    Entries whose name isn't ``known`` resolve nothing; of several names for a
    key the smallest counts, so no record is doubled.
    """
    out = records.withColumn("resolved", F.lit(None).cast("string")).withColumn("method", F.lit(None).cast("string"))
    for method, key, table in steps:
        names = table.join(known.select("name").distinct(), "name", "left_semi").groupBy(F.col("key").cast("string").alias("_key")).agg(
            F.min("name").alias("_name"))
        # A record that is done takes a key that no table has, so that such records are spread over all tasks.
        spread = F.concat(F.lit("\u0000"), F.xxhash64(*records.columns).cast("string"))
        key = F.when(F.col("resolved").isNull(), key.cast("string"))
        out = out.withColumn("_key", F.coalesce(key, spread)).join(names, "_key", "left").select(
            *records.columns, F.coalesce("resolved", "_name").alias("resolved"),
            F.coalesce("method", F.when(F.col("_name").isNotNull(), F.lit(method))).alias("method"))
    return out.fillna("unresolved", ["method"])
