"""Snapshot sinks: weekly landing, versioned upserts and publish-only-when-changed.

Writers never overwrite a folder they are reading.  Weekly snapshots are
partitions replaced one by one (dynamic partition overwrite), so a rerun for
some weeks leaves the others untouched.  Merged tables and published reports
are written as new ``version=<n>`` folders and read back from the newest one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import stored

POSTING = ["source", "company_slug", "job_id"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers stored under ``root`` (folder names ``version=<n>``)."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[8:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, if any."""
    v = _versions(spark, root)
    return os.path.join(root, f"version={v[-1]}") if v else None


def next_version(spark: SparkSession, root: str) -> str:
    v = _versions(spark, root)
    return os.path.join(root, f"version={(v[-1] + 1) if v else 1}")


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the newest version of the table under ``root`` and read it back; readers of older ones go on."""
    path = next_version(df.sparkSession, root)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- reading snapshots

# Period at the end of a snapshot file or folder name: ISO week (2026_W27),
# month (2024_01) or day (2024_01_31), before any extension.
PERIOD_IN_NAME = r"(\d{4})[_-](W\d{2}|\d{2})(?:[_-](\d{2}))?(?:\.[A-Za-z0-9]+)*$"


def scan_snapshots(spark: SparkSession, path: str, schema: str | None = None, period_col: str = "_period",
                   name_col: str | None = None) -> DataFrame:
    """Read every Parquet snapshot under ``path`` and tag rows with the period in their file name.

    ``x_2026_W27.parquet`` gives ``2026-W27``, ``x_2024_01.parquet`` gives
    ``2024-01`` and ``x_2024_01_31.parquet`` gives ``2024-01-31``.  The file
    name (else its folder's name, for folders of part files) comes from the
    scan's ``_metadata`` column, so no file is listed on the driver beyond
    Spark's own planning.  ``name_col`` gets what stands before the period
    (``x``).
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    def period_of(name: Column) -> Column:
        year, mid, day = (F.regexp_extract(name, PERIOD_IN_NAME, i) for i in (1, 2, 3))
        return F.when(year != "", F.concat_ws("-", year, mid, F.nullif(day, F.lit(""))))
    file, folder = F.col("_metadata.file_name"), F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)
    tagged = df.withColumn(period_col, F.coalesce(period_of(file), period_of(folder)))
    if name_col:
        # A folder may be a partition, whose column stands before the name.
        named = F.when(period_of(file).isNotNull(), file).otherwise(F.regexp_replace(folder, "^[^=]*=", ""))
        tagged = tagged.withColumn(name_col, F.regexp_replace(named, "[_-]?" + PERIOD_IN_NAME, ""))
    return tagged


# ---------------------------------------------------------------- weekly snapshots

def write_week_snapshots(rows: DataFrame, path: str, week_col: str = "snapshot_week") -> DataFrame:
    """Write rows as one partition per week, replacing only the weeks present; return the folder read back.

    The partition value is also kept as ``_written_week``, and the original
    column stays in the files, so reading back returns the input bag of rows.
    """
    # No shuffle: each task writes its own file per week it holds, so a week
    # with a third of all rows is still written by many tasks.
    (rows.withColumn("_written_week", F.col(week_col))
     .sortWithinPartitions("_written_week")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_written_week").parquet(path))
    return rows.sparkSession.read.option("basePath", path).parquet(path).withColumn(
        "_written_week", F.col("_written_week").cast("string"))


def compare_week_counts(rows: DataFrame, stored: DataFrame, week_col: str = "snapshot_week") -> DataFrame:
    """Rows per week in the input and in the stored folder, for the weeks written."""
    a = rows.groupBy(F.col(week_col).alias("week")).agg(F.count(F.lit(1)).alias("input_rows"))
    b = stored.groupBy(F.col("_written_week").alias("week")).agg(F.count(F.lit(1)).alias("stored_rows"))
    return a.join(b, "week", "left").withColumn("match", F.col("input_rows").eqNullSafe(F.col("stored_rows")))


# ---------------------------------------------------------------- upsert

def _latest(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*POSTING).orderBy(
        F.col("_ingest_ts").desc_nulls_last(), F.col("matched_term").asc_nulls_last(),
        F.col("title").asc_nulls_last(), F.col("company").asc_nulls_last(),
        F.col("description").asc_nulls_last(), F.col("url").asc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


MERGE_COLUMNS = ["source", "company_slug", "job_id", "company", "title", "snapshot_week", "_ingest_ts"]


def merge_newest_week(postings: DataFrame) -> DataFrame:
    """Upsert the newest week's postings over the latest earlier version of each posting.

    New values win, except a blank or null company, which keeps the old
    non-blank one; postings absent from the newest week survive as 'kept'.
    """
    # One scalar: the newest week label; as a literal it reaches the Parquet scan as a filter.
    newest = postings.agg(F.max("snapshot_week")).first()[0]
    is_new = F.col("snapshot_week") == F.lit(newest)
    new = _latest(postings.filter(is_new)).select(*MERGE_COLUMNS)
    old = _latest(postings.filter(~is_new)).select(*MERGE_COLUMNS)
    n = new.select(*POSTING, *[F.col(c).alias(f"n_{c}") for c in MERGE_COLUMNS[3:]], F.lit(True).alias("_in_new"))
    o = old.select(*POSTING, *[F.col(c).alias(f"o_{c}") for c in MERGE_COLUMNS[3:]], F.lit(True).alias("_in_old"))
    j = n.join(o, POSTING, "full_outer")
    blank = F.coalesce(F.trim("n_company"), F.lit("")) == ""
    company = F.when(F.col("_in_new").isNotNull() & ~(blank & (F.coalesce(F.trim("o_company"), F.lit("")) != "")),
                     F.col("n_company")).otherwise(F.col("o_company"))
    out = j.select(
        *POSTING,
        F.when(F.col("_in_new").isNotNull(), company).otherwise(F.col("o_company")).alias("company"),
        *[F.when(F.col("_in_new").isNotNull(), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c)
          for c in MERGE_COLUMNS[4:]],
        F.when(F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull(), F.lit("updated"))
         .when(F.col("_in_new").isNotNull(), F.lit("inserted")).otherwise(F.lit("kept")).alias("status"))
    return out


def write_merged(merged: DataFrame, root: str) -> str:
    """Store the merged table as a new version under ``root``; return its folder."""
    target = next_version(merged.sparkSession, root)
    merged.write.mode("errorifexists").parquet(target)
    return target


# ---------------------------------------------------------------- publish if changed

def publish_if_changed(candidate: DataFrame, root: str, run_ts: str, ignore: tuple[str, ...] = ("updated_at",)
                       ) -> DataFrame:
    """Write ``candidate`` as a new report version only when its content changed.

    Content is compared with the newest stored version as bags of rows,
    ignoring ``ignore`` columns.  An empty candidate never replaces a stored
    report.  Returns one row: written, reason, n_rows.
    """
    spark = candidate.sparkSession
    # Computed once, then counted, compared and published from storage.
    stamped = stored(candidate.withColumn("updated_at", F.lit(run_ts)), "candidate")
    cols = [c for c in stamped.columns if c not in ignore]
    n_rows = stamped.count()
    current = latest_version(spark, root)
    if n_rows == 0:
        written, reason = False, "empty"
    elif current is None:
        written, reason = True, "new"
    else:
        published = spark.read.parquet(current).select(*cols)
        mine = stamped.select(*cols)
        same = mine.exceptAll(published).isEmpty() and published.exceptAll(mine).isEmpty()
        written, reason = (False, "unchanged") if same else (True, "changed")
    if written:
        stamped.write.mode("errorifexists").parquet(next_version(spark, root))
    return spark.createDataFrame([(written, reason, n_rows)], "written boolean, reason string, n_rows bigint")
