"""Monthly payment totals per state, kept current while city rows arrive and are corrected.

Every batch stores its newest row per city and month, then works out anew the
totals of the months it touched from all rows stored so far, and replaces
these months only.  Totals are never added to, so a batch that is repeated
after a restart changes nothing, and rows may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.cities import AMOUNTS, MONEY, city_amounts
from vitrine.session import scratch_path
from vitrine.sources.snapshots import path_exists
from vitrine.sources.tables import table_path

ROWS = "AnoMes INT, cd_municipio BIGINT, Municipio STRING, Estado STRING, Regiao STRING, " + ", ".join(
    f"{a} DOUBLE" for a in AMOUNTS) + ", _ingest_ts STRING"
TOTALS = "anomes int, uf string, cities bigint, paid double"
# Tasks that share the rows of one month.
WRITERS = 4


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per city and month the row that landed last."""
    newest = rows.groupBy("AnoMes", "cd_municipio").agg(F.max(F.struct("_ingest_ts", "Estado", "Municipio", *AMOUNTS)).alias("row"))
    return newest.select("AnoMes", "cd_municipio", "row.*")


def state_totals(rows: DataFrame) -> DataFrame:
    """Cities and payments made per month and state."""
    return city_amounts(newest_rows(rows)).groupBy("anomes", "uf").agg(
        F.count(F.lit(1)).alias("cities"), F.sum(F.col("paid").cast(MONEY)).cast("double").alias("paid"))


def add_cities(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store a batch of city rows and replace the totals of its months."""
    spark = batch.sparkSession
    spread = F.pmod(F.xxhash64("cd_municipio"), F.lit(WRITERS))
    (newest_rows(batch).withColumn("month", F.col("AnoMes")).withColumn("batch", F.lit(batch_id)).repartition("month", spread)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(f"{store}/rows"))
    rows = spark.read.parquet(f"{store}/rows").filter(F.col("batch") <= batch_id)
    touched = rows.filter(F.col("batch") == batch_id).select("month").distinct()
    totals = state_totals(rows.join(touched, "month", "left_semi")).withColumn("month", F.col("anomes"))
    # A month whose last state went away keeps a row that says so, or its old totals would stay.
    (touched.join(totals, "month", "left").repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/totals"))


def run_state_totals(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add every file of city rows that has landed since the last run, then stop."""
    reader = spark.readStream.schema(ROWS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    (reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: add_cities(batch, batch_id, store))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_state_totals(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/totals"):
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{store}/totals").filter("uf is not null").drop("month")


def state_payments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the landed city rows (``city_payments*.parquet``) into a fresh store and return its totals."""
    run = scratch_path(spark, "state-payments")
    run_state_totals(spark, table_path(base_dir, "city_payments*"), f"{run}/store", f"{run}/state")
    return read_state_totals(spark, f"{run}/store")
