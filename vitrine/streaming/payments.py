"""Daily payment files consumed as they land, keeping the first-landed row per day.

Monthly files repeat the first days of the previous month, sometimes revised.
The stored daily table must keep the version from the oldest file, so each
micro-batch:

1. reduces its own rows to the smallest ``_source_file`` per (ispb, Data),
   a hash aggregate that combines map-side;
2. drops keys already stored by earlier batches (a left anti join against
   the stored table, restricted to the months the batch touches through the
   ``month`` partition column, so only those folders are read);
3. appends the rest under ``month=…/batch=<id>``.

A replayed batch overwrites exactly its own ``batch=<id>`` folders (dynamic
partition overwrite) and compares only against earlier batches, so replays
neither lose nor duplicate rows.  Files must land in ``_source_file`` order,
as they do; inside one batch the order does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.core import first_by_min
from vitrine.session import scratch_path
from vitrine.sources.tables import SCHEMAS

KEYS = ["ispb", "Data"]
# Tasks that share the rows of one month.
WRITERS = 4
STORED = ["ispb", "Data", "Quantidade", "Total", "_source_file"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def first_landed_batch(batch: DataFrame) -> DataFrame:
    """The oldest file's row per (ispb, Data) within one batch of rows."""
    best = first_by_min(batch, KEYS, ["_source_file", "Quantidade", "Total"], STORED)
    return best.select(*STORED).withColumn("month", F.date_format("Data", "yyyy-MM"))


def append_unseen(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the batch's first-landed rows whose key is not stored yet (idempotent per batch id)."""
    spark = batch.sparkSession
    rows = first_landed_batch(batch)
    if _exists(spark, table):
        stored = spark.read.parquet(table).filter(F.col("batch") < batch_id).select(*KEYS, "month")
        rows = rows.join(stored, KEYS + ["month"], "left_anti")
    # Spread by institution too, so that a month is written by several tasks.
    (rows.withColumn("batch", F.lit(batch_id)).repartition("month", F.pmod(F.xxhash64("ispb"), F.lit(WRITERS)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch").parquet(table))


def run_first_landed(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Consume every landed daily file (available-now trigger) into the stored daily table."""
    reader = spark.readStream.schema(SCHEMAS["pay_daily"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(landing).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: append_unseen(df, batch_id, table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_first_landed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*STORED)


def first_landed_batch_answer(raw: DataFrame) -> DataFrame:
    """The same result computed over the whole table at once."""
    return first_landed_batch(raw).select(*STORED)



def payments_stream_first_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the landed daily files (``pay_daily*.parquet``) into a fresh stored table and read it."""
    run = scratch_path(spark, "payments-first-landed")
    table, checkpoint = os.path.join(run, "daily"), os.path.join(run, "state")
    run_first_landed(spark, os.path.join(base_dir, "pay_daily*.parquet"), table, checkpoint)
    return read_first_landed(spark, table)
