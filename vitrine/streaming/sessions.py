"""Visit sessions over the activity stream, kept current whatever the order in which events arrive.

Each batch of events is cut into pieces of sessions, one row per visit that the
batch alone would show, and only these are read later.  Sessions are pieces of a
user that lie within the gap limit of each other, so an event that arrives
days late opens, extends or joins sessions without touching what is stored.

An event id counts once, with its earliest version.  The stored events, sorted
by id, are looked up for the ids of a batch only; a version that isn't earlier
than the known one is dropped.  Where it is earlier, the pieces that the known
version went into are cut anew without it and stored as a correction.

Everything a batch writes carries its number, and a batch looks at earlier
ones only.  A batch that is repeated after a restart therefore writes the same
again, and no event is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.activity import merge_sessions, session_aggregate, visit_events
from vitrine.session import scratch_path
from vitrine.sources.snapshots import path_exists
from vitrine.sources.tables import SCHEMAS, table_path

EVENTS = "event_id bigint, ts timestamp, user_id bigint, event_type string, batch bigint"
PIECES = ("user_id bigint, session_start timestamp, session_end timestamp, n_events bigint, n_views bigint, "
          "types array<string>, batch bigint")
CORRECTIONS = f"{PIECES}, corrects bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches under ``path``; none if there is no batch yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def cut_pieces(events: DataFrame, *keys: str) -> DataFrame:
    """Visits per user and day (and ``keys``), so that the events of a very active user are cut by several tasks."""
    return session_aggregate(events.withColumn("_day", F.to_date("ts")), extra_keys=["_day", *keys], keep_types=True, kept=keys)


def add_events(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store the events of a batch, their pieces and what they correct in earlier pieces."""
    spark = batch.sparkSession
    fresh = visit_events(batch)
    known = _stored(spark, f"{store}/events", EVENTS).filter(F.col("batch") < batch_id)
    if not known.isEmpty():
        # Ids are given out in order, so a batch holds a narrow range of them and most stored files are skipped.
        low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
        version = F.struct("ts", "user_id", F.col("event_type").isNull().alias("untyped"), "event_type")
        earliest = known.filter(F.col("event_id").between(low, high)).groupBy("event_id").agg(F.min(version).alias("known"))
        fresh = fresh.join(earliest, "event_id", "left").filter(F.col("known").isNull() | (version < F.col("known"))).drop("known")
    fresh.repartitionByRange("event_id").sortWithinPartitions("event_id").write.mode("overwrite").parquet(f"{store}/events/batch={batch_id}")
    stored = _stored(spark, f"{store}/events", EVENTS).filter(F.col("batch") <= batch_id)
    cut_pieces(stored.filter(F.col("batch") == batch_id)).write.mode("overwrite").parquet(f"{store}/pieces/batch={batch_id}")

    # A stored version is replaced by one of a later batch, which is always an earlier event.
    added = stored.filter(F.col("batch") == batch_id).select("event_id")
    replaced = stored.filter(F.col("batch") < batch_id).join(added, "event_id", "left_semi").select("user_id", "batch").distinct()
    if known.isEmpty() or replaced.isEmpty():
        return
    newer = stored.select("event_id", F.col("batch").alias("later"))
    left = stored.join(replaced, ["user_id", "batch"], "left_semi").alias("e").join(
        newer.alias("n"), F.expr("e.event_id = n.event_id and e.batch < n.later"), "left_anti")
    anew = cut_pieces(left.withColumnRenamed("batch", "corrects"), "corrects")
    # A user without any event left in that batch keeps a row that says so.
    (replaced.withColumnRenamed("batch", "corrects").join(anew, ["user_id", "corrects"], "left")
     .write.mode("overwrite").parquet(f"{store}/corrections/batch={batch_id}"))


def run_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add the events of every file that has landed since the last run to the store in ``out_dir``, then stop."""
    reader = spark.readStream.schema(SCHEMAS["events"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    events = reader.parquet(source).select("event_id", F.col("ts").cast("timestamp").alias("ts"), "user_id", "event_type")
    (events.writeStream.foreachBatch(lambda batch, batch_id: add_events(batch, batch_id, out_dir))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions of all events stored so far, joined from their pieces."""
    pieces = _stored(spark, f"{out_dir}/pieces", PIECES)
    if path_exists(spark, f"{out_dir}/corrections"):
        corrections = _stored(spark, f"{out_dir}/corrections", CORRECTIONS)
        newest = corrections.groupBy("user_id", "corrects").agg(F.max("batch").alias("batch"))
        valid = corrections.join(newest, ["user_id", "corrects", "batch"], "left_semi").filter("n_events > 0")
        corrected = newest.select("user_id", F.col("corrects").alias("batch"))
        pieces = pieces.join(corrected, ["user_id", "batch"], "left_anti").unionByName(valid.drop("corrects"))
    return merge_sessions(pieces)


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the landed activity events into a fresh store and return its sessions."""
    run = scratch_path(spark, "visit-sessions")
    # Event files land next to each other as events*.parquet; the glob picks up new ones.
    run_sessions(spark, table_path(base_dir, "events*"), f"{run}/store", f"{run}/state")
    return read_sessions(spark, f"{run}/store")
