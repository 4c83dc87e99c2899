"""Activity-stream jobs: the mix of activity types and visit sessions.

The activity stream is one row per event with a user, a type and an event
time.  A repeated event id counts once (its earliest row).  The session job
has a batch form here and a Structured Streaming twin in
:mod:`vitrine.streaming.sessions`; both cut a visit after thirty minutes of
inactivity and give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.operators.core import first_by_min
from vitrine.sources.tables import read_table

SESSION_GAP_MINUTES = 30

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def activity_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with event time as a session-zone timestamp (the table stores it without zone)."""
    return read_table(spark, base_dir, "events").withColumn("ts", F.col("ts").cast("timestamp"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest by ts (ties by the other columns)."""
    return first_by_min(events, ["event_id"], ["ts", "user_id", "event_type", "value", "props"], [])


def visit_events(events: DataFrame) -> DataFrame:
    """One row per event id among the events with a time and a user: the earliest (ties: user, then type, null last)."""
    best = events.filter("ts is not null and user_id is not null").groupBy("event_id").agg(F.min(F.struct(
        "ts", "user_id", F.col("event_type").isNull().alias("untyped"), "event_type")).alias("e"))
    return best.select("event_id", "e.ts", "e.user_id", "e.event_type")


def mix(events: DataFrame) -> DataFrame:
    """Events, share and distinct users per activity type, per year and overall."""
    ev = distinct_events(events)
    periods = F.array(F.date_format("ts", "yyyy"), F.lit("all"))
    rows = ev.select(F.explode(periods).alias("period"), "event_type", "user_id").filter(
        F.col("period").isNotNull())
    agg = rows.groupBy("period", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
    total = F.sum("n").over(Window.partitionBy("period"))
    return agg.select("period", "event_type", "n",
                      round_half_away(F.col("n") * 100.0 / total, 0).cast("int").alias("pct"), "users")


def activity_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mix(activity_events(spark, base_dir))


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits per user: a new session starts when the gap to the previous event exceeds the limit.

    Computed in two levels so that one very active user is not sessionised
    in a single task: first per (user, day), in parallel, with a
    ``session_window`` aggregate; then the day-level session summaries (far
    fewer rows than events) are merged per user wherever the gap between one
    summary's end and the next one's start is within the limit.  The result
    equals sessionising each user's whole timeline at once.
    """
    ev = visit_events(events)
    daily = session_aggregate(ev.withColumn("_day", F.to_date("ts")), gap_minutes, extra_keys=["_day"],
                              keep_types=True)
    return merge_sessions(daily, gap_minutes)


def session_aggregate(ev: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, extra_keys: list[str] | None = None,
                      keep_types: bool = False, kept: Sequence[str] = ()) -> DataFrame:
    """Session-window aggregate per user (and ``extra_keys``, of which the result has those in ``kept``).

    The window gap is one microsecond longer than the limit so that a gap of
    exactly the limit stays in the session.
    """
    keys = ["user_id"] + list(extra_keys or [])
    win = F.session_window("ts", f"{gap_minutes} minutes 1 microsecond")
    agg = ev.groupBy(*keys, win.alias("w")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.collect_set("event_type").alias("types"))
    if keep_types:
        return agg.select("user_id", *kept, "session_start", "session_end", "n_events", "n_views", "types")
    return agg.select("user_id", "session_start", "session_end", "n_events", "n_views",
                      F.size("types").cast("int").alias("n_types"))


def merge_sessions(parts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge session pieces of a user that lie within the gap limit of each other."""
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (parts.withColumn("_prev_end", prev_end)
              .withColumn("_new", F.col("_prev_end").isNull()
                          | (F.col("session_start") > F.col("_prev_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES"))))
    ids = starts.withColumn("_sid", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = ids.groupBy("user_id", "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.sum("n_views").alias("n_views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("int").alias("n_types"))
    return merged.select("user_id", "session_start", "session_end", "n_events", "n_views", "n_types")


def visit_sessions_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions(activity_events(spark, base_dir))


# Reference SQL (DuckDB) for the activity mix.
ACTIVITY_MIX_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ts NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST,
               props NULLS FIRST) AS rn
    FROM events) WHERE rn = 1),
p AS (
  SELECT strftime(ts, '%Y') AS period, event_type, user_id FROM d
  UNION ALL
  SELECT 'all' AS period, event_type, user_id FROM d),
a AS (
  SELECT period, event_type, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
  FROM p WHERE period IS NOT NULL GROUP BY period, event_type)
SELECT period, event_type, n, CAST(ROUND(n * 100.0 / SUM(n) OVER (PARTITION BY period)) AS INTEGER) AS pct, users
FROM a
"""
