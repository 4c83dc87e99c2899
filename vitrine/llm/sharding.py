"""Shards of near-equal size, with the copies of a text in one shard.

Groups of equal texts are dealt out by longest processing time: the heaviest
group first, each to the shard that has least so far, which a heap names.
Groups of one weight are alike to this rule, so it runs over the number of
groups per weight instead of over the groups.  Even with texts of every length
there are at most ``sqrt(2 * all bytes)`` weights, and they are read as a
sorted stream, so the one task that holds the heap stays small.  The answer says
how many groups of a weight each shard gets; their places in the order of their
hashes say which.

A group is known by a 64-bit hash of its text.  Two texts with one hash would
merely share a shard.  Nothing but hashes and sizes is shuffled.  Groups and
rows are numbered inside hash buckets whose offsets come from counts, so neither
a weight that most groups have nor a shard with one huge group is sorted by one
task.

Defined results for odd input: a null text counts as empty, and all empty texts
are copies; repeated rows are copies with a slot each; a group that is heavier
than a shard's fair share has a shard that gets little else; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import stored
from vitrine.sources.tables import read_table

SHARDS = 24
# Bytes that a row takes beside its text.
ROW_BYTES = 8
# Rows numbered together, and the most buckets for them.
NUMBERED_TOGETHER = 1_000
MOST_BUCKETS = 4_096
# From this many groups of one weight per shard on, their numbers are worked out at once.
MANY = 8

RUNS = "weight long, runs array<struct<stop: long, shard: int>>"


def share_out(loads: list[int], weight: int, n: int) -> list[int]:
    """Groups that each shard gets if ``n`` groups of ``weight`` go to the least-loaded shard in turn.

    A shard takes groups as long as its load is below a common level.  The
    highest level that ``n`` groups allow is searched; the few that are left
    go to the shards that stand exactly there.
    """
    def taken(level: int) -> list[int]:
        return [max(0, -(-(level - load) // weight)) for load in loads]

    low, high = min(loads), min(loads) + n * weight
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if sum(taken(middle)) <= n else (low, middle - 1)
    counts = taken(low)
    left = n - sum(counts)
    for shard, load in enumerate(loads):
        if left and load + counts[shard] * weight == low:
            counts[shard] += 1
            left -= 1
    return counts


def dealer(shards: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function for ``mapInPandas`` over ``weight, n``, heaviest first, that tells which of the ``n`` go where."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heap = [(0, shard) for shard in range(shards)]
        for batch in batches:
            runs = []
            for weight, n in zip(batch["weight"].tolist(), batch["n"].tolist(), strict=True):
                if n > MANY * shards:
                    loads = [load for load, _ in sorted(heap, key=lambda x: x[1])]
                    counts = share_out(loads, weight, n)
                    heap = [(load + k * weight, shard) for shard, (load, k) in enumerate(zip(loads, counts, strict=True))]
                    heapq.heapify(heap)
                else:
                    counts = [0] * shards
                    for _ in range(n):
                        load, shard = heap[0]
                        counts[shard] += 1
                        heapq.heapreplace(heap, (load + weight, shard))
                stop, own = 0, []
                for shard, k in enumerate(counts):
                    if k:
                        stop += k
                        own.append({"stop": stop, "shard": shard})
                runs.append(own)
            yield pd.DataFrame({"weight": batch["weight"], "runs": runs})
    return deal


def buckets_for(rows: int) -> int:
    return min(MOST_BUCKETS, rows // NUMBERED_TOGETHER + 1)


def bucket_offsets(rows: DataFrame, key: str) -> DataFrame:
    """``key, bucket, before``: rows of the same key in lower buckets."""
    filled = rows.groupBy(key, "bucket").agg(F.count("*").alias("n"))
    return filled.select(key, "bucket", (F.sum("n").over(Window.partitionBy(key).orderBy("bucket")) - F.col("n")).alias("before"))


def deal_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document ``doc_id, size, text_crc32, shard, slot``; slots count from 0 in every shard."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "shard-rows")
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("weight")), "shard-groups")
    groups = groups.withColumn("bucket", F.pmod("text_key", F.lit(buckets_for(groups.count()))))

    weights = groups.groupBy("weight").agg(F.count("*").alias("n"))
    runs = weights.repartition(1).sortWithinPartitions(F.desc("weight")).mapInPandas(dealer(shards), RUNS)
    numbered = groups.withColumn("place", F.row_number().over(Window.partitionBy("weight", "bucket").orderBy("text_key")) - 1)
    homes = numbered.join(bucket_offsets(groups, "weight").join(runs, "weight"), ["weight", "bucket"]).select(
        "text_key", F.filter("runs", lambda run: run["stop"] > F.col("before") + F.col("place"))[0]["shard"].alias("shard"))

    placed = stored(rows.join(homes, "text_key").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(buckets_for(rows.count() // shards)))), "shard-places")
    order = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_key")
    # At most MOST_BUCKETS rows per shard.
    return placed.withColumn("place", F.row_number().over(order) - 1).join(
        F.broadcast(bucket_offsets(placed, "shard")), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are near equal in bytes, so adding one deals all rows anew."""
    return deal_shards(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
