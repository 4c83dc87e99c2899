"""How many postings each job board opens, reopens and closes from one snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table


def churn(postings: DataFrame) -> DataFrame:
    """Open, opened, reopened and closed postings per board and week.

    A board's weeks are those it has a snapshot of, so a week without one
    closes nothing.  Each posting's weeks are gathered once; there is at most
    one per snapshot.
    """
    weeks = postings.select("source", "snapshot_week").distinct()
    order = Window.partitionBy("source").orderBy("snapshot_week")
    calendar = weeks.select("source", F.col("snapshot_week").alias("week"), F.lag("snapshot_week").over(order).alias("before"),
                            F.lead("snapshot_week").over(order).alias("after"))
    seen = postings.groupBy("source", "company_slug", "job_id").agg(
        F.array_sort(F.collect_set("snapshot_week")).alias("weeks"))
    each = seen.select("source", "weeks", F.posexplode("weeks").alias("at", "week")).select(
        "source", "week", F.get("weeks", F.col("at") - 1).alias("last_seen"),
        F.get("weeks", F.col("at") + 1).alias("next_seen"))
    # Equal histories are counted together before they meet the calendar.
    counted = each.groupBy("source", "week", "last_seen", "next_seen").agg(F.count("*").alias("n")).join(
        calendar, ["source", "week"])
    n, none = F.col("n"), F.lit(0).cast("bigint")
    first = F.col("last_seen").isNull()
    now = F.struct(F.col("week").alias("snapshot_week"), n.alias("open"), F.when(first, n).otherwise(none).alias("opened"),
                   F.when(~first & (F.col("last_seen") != F.col("before")), n).otherwise(none).alias("reopened"),
                   none.alias("closed"))
    gone = ~F.col("next_seen").eqNullSafe(F.col("after"))
    later = F.struct(F.col("after").alias("snapshot_week"), none.alias("open"), none.alias("opened"), none.alias("reopened"),
                     F.when(gone, n).otherwise(none).alias("closed"))
    return counted.select("source", F.inline(F.array(now, later))).filter("snapshot_week is not null").groupBy(
        "source", "snapshot_week").agg(*[F.sum(c).alias(c) for c in ["open", "opened", "reopened", "closed"]])


def weekly_posting_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn(read_table(spark, base_dir, "job_postings"))


# Reference SQL (DuckDB) for the churn per board and week.
WEEKLY_POSTING_CHURN_SQL = """
WITH p AS (SELECT DISTINCT source, company_slug, job_id, snapshot_week AS week FROM job_postings),
b AS (SELECT source, week, lag(week) OVER (PARTITION BY source ORDER BY week) AS before
      FROM (SELECT DISTINCT source, week FROM p)),
o AS (
  SELECT b.source, b.week, COUNT(*) AS open,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.source = p.source AND q.company_slug = p.company_slug
                                       AND q.job_id = p.job_id AND q.week < p.week)) AS opened,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.source = p.source AND q.company_slug = p.company_slug
                                   AND q.job_id = p.job_id AND q.week = b.before)) AS stayed
  FROM b JOIN p ON p.source = b.source AND p.week = b.week GROUP BY b.source, b.week)
SELECT o.source, o.week AS snapshot_week, o.open, o.opened, o.open - o.opened - o.stayed AS reopened,
       COALESCE(e.open, 0) - o.stayed AS closed
FROM o JOIN b ON b.source = o.source AND b.week = o.week LEFT JOIN o e ON e.source = b.source AND e.week = b.before
"""
