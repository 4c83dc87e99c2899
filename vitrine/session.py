"""Spark session settings shared by jobs, tests and command-line runs.

Jobs never read the clock or pick scratch folders on their own: callers pass
``as_of`` dates and output paths.  The one setting a job reads from the
session is ``spark.checkpoint.dir`` (see :func:`checkpoint_dir`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library runs with.  UTC keeps date and
# timestamp arithmetic identical on every executor; AQE re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting guards
# against hot keys.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Removes a query's shuffle files when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vitrine", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's base settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage.  Where it is absent, a
    folder beside the session's warehouse tables is used: like them it must be
    visible to every executor.  Spark creates it through its own file system.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named sub-folder path of the checkpoint folder for a job's own tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, *belongs_to: str) -> str:
    """The one sub-folder of the checkpoint folder that all runs with the same ``belongs_to`` share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(belongs_to)).hex[:12]}"


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Cuts the lineage: a lost executor costs the tasks that were running, not
    the steps behind the table.  The shuffle files of the write are dropped as
    soon as the table is there, so a job of many steps needs the disk of its
    largest one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
