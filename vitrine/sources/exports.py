"""JSON documents of any size, written by many tasks at once.

A document is a folder of text parts.  Put one after the other in the order of
their names (``hadoop fs -getmerge`` does so), they are one JSON object.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_json_document(entries: DataFrame, key: str, value: Column, path: str, name: str,
                        meta: Mapping[str, object] | None = None) -> None:
    """Write ``{**meta, name: {key: value, ...}}`` with the entries in order of their keys, nulls included.

    Keys are unique.  Every entry becomes a line in the task that holds it, and
    the lines are sorted by ranges of keys, so no task ever holds the whole
    document.  The first and the last entry's lines also open and close it.
    """
    # The value alone stands between '{"v":' and '}'.
    text = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    lines = entries.select(F.col(key).cast("string").alias("key"), text.alias("text")).select(
        "key", F.substring("text", F.lit(6), F.length("text") - 6).alias("text"))
    first, last = lines.agg(F.min("key"), F.max("key")).first()
    head = "".join(f"{json.dumps(k)}:{json.dumps(v)}," for k, v in (meta or {}).items())
    opening = f"{{{head}{json.dumps(name)}:{{"
    if first is None:
        entries.sparkSession.createDataFrame([(opening + "}}",)], "text string").coalesce(1).write.text(path)
        return
    before = F.when(F.col("key") == F.lit(first), F.lit(opening)).otherwise(F.lit(","))
    after = F.when(F.col("key") == F.lit(last), F.lit("}}")).otherwise(F.lit(""))
    quoted = F.to_json(F.array("key"))
    entry = F.concat(before, F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit(":"), F.col("text"), after)
    rows = lines.select("key", entry.alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").select("text").write.text(path)
