"""Macro indicator jobs: silver series, derived series and the indicator board.

A series is ``(kpi_id, area)``.  The silver table keeps one value per series
and date; derived series (trade balance, 12-month payroll sum) are computed
from it; the board joins the latest change of every series to the small,
fixed indicator catalog (broadcast: one row per indicator).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import named_period
from vitrine.functions.numeric import growth_pct, round_half_away
from vitrine.operators.core import rank_in_parts
from vitrine.session import scratch_path
from vitrine.sources.exports import write_json_document
from vitrine.sources.snapshots import next_version, replace_table
from vitrine.sources.tables import read_table

SERIES = ["kpi_id", "area"]
REPORT_TIME = "2026-08-31T00:00:00Z"


def _usable(c: str = "valor") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def silver_series(points: DataFrame) -> DataFrame:
    """One value per (series, date): the smallest usable value, with its number of sources."""
    return (points.filter(_usable())
            .groupBy("kpi_id", "area", "data_referencia")
            .agg(F.min("valor").alias("value"),
                 F.count_distinct("fonte").cast("int").alias("n_sources")))


def macro_silver_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_series(read_table(spark, base_dir, "indicator_points"))


def publish_silver_series(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the silver table, sorted by series and date, and return it."""
    order = ["kpi_id", "area", "data_referencia"]
    silver = macro_silver_series(spark, base_dir).repartitionByRange(*order).sortWithinPartitions(*order)
    return replace_table(silver, root or scratch_path(spark, "silver-series"))


def combine_series(silver: DataFrame, left: str, right: str, out_id: str) -> DataFrame:
    """``left − right`` on the dates both series have, per area.

    A conditional aggregate over the two series replaces a self-join: one
    shuffle on (area, date), and dates held by only one side drop out.
    """
    pair = silver.filter(F.col("kpi_id").isin(left, right))
    agg = pair.groupBy("area", "data_referencia").agg(
        F.max(F.when(F.col("kpi_id") == left, F.col("value"))).alias("_l"),
        F.max(F.when(F.col("kpi_id") == right, F.col("value"))).alias("_r"))
    return (agg.filter(F.col("_l").isNotNull() & F.col("_r").isNotNull())
            .select(F.lit(out_id).alias("kpi_id"), "area", "data_referencia",
                    (F.col("_l") - F.col("_r")).alias("value")))


def trade_balance_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return combine_series(macro_silver_series(spark, base_dir), "exports_fob", "imports_fob", "trade_balance")


def rolling_sum(silver: DataFrame, kpi: str, out_id: str, n: int = 12) -> DataFrame:
    """Trailing ``n``-row sum per area, emitted only where the window is full."""
    w = Window.partitionBy("area").orderBy("data_referencia").rowsBetween(-(n - 1), 0)
    s = silver.filter(F.col("kpi_id") == kpi)
    return (s.withColumn("_sum", F.sum("value").over(w))
            .withColumn("_cnt", F.count(F.lit(1)).over(w))
            .filter(F.col("_cnt") == n)
            .select(F.lit(out_id).alias("kpi_id"), "area", "data_referencia", F.col("_sum").alias("value")))


def payroll_rolling_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_sum(macro_silver_series(spark, base_dir), "payroll_jobs", "payroll_jobs_12m", 12)


def latest_delta(silver: DataFrame) -> DataFrame:
    """Latest and previous value per series, their difference and signed percent change."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("data_referencia").desc())
    top2 = silver.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    agg = top2.groupBy(*SERIES).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("data_referencia"))).alias("latest_date"),
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col("data_referencia"))).alias("previous_date"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("previous"))
    return (agg.withColumn("delta", F.col("latest") - F.col("previous"))
            .withColumn("pct", growth_pct(F.col("latest"), F.col("previous"), 2)))


def indicator_latest_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_delta(macro_silver_series(spark, base_dir))


def target_status(latest: Column, meta: Column, banda: Column, direction: Column) -> Column:
    """green / yellow / red against a target and tolerance band; neutral without target or value."""
    band = F.coalesce(banda, F.lit(0.0))
    higher = direction == F.lit("higher_better")
    lower_status = (F.when(latest <= meta, "green").when(latest <= meta + band, "yellow").otherwise("red"))
    higher_status = (F.when(latest >= meta, "green").when(latest >= meta - band, "yellow").otherwise("red"))
    return (F.when(meta.isNull() | latest.isNull(), F.lit("neutral"))
            .when(F.coalesce(higher, F.lit(False)), higher_status)
            .otherwise(lower_status))


def trend_label(delta: Column, threshold: Column) -> Column:
    """stable below the threshold (or with no change); else up or down."""
    th = F.coalesce(threshold, F.lit(0.0))
    return (F.when(delta.isNull() | (F.abs(delta) < th), F.lit("stable"))
            .when(delta > 0, "up").when(delta < 0, "down").otherwise("stable"))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = read_table(spark, base_dir, "indicator_catalog")
    nan_null = {c: F.when(F.isnan(c), None).otherwise(F.col(c))
                for c in ["meta", "banda", "threshold_trend", "unit_divisor"]}
    return cat.withColumns(nan_null)


def status_trend(delta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status against target and trend of the last change, per series."""
    j = delta.join(catalog.select("kpi_id", "meta", "banda", "direction", "threshold_trend"),
                   "kpi_id", "left")
    return j.select("kpi_id", "area", "latest", "delta",
                    target_status(F.col("latest"), F.col("meta"), F.col("banda"), F.col("direction")).alias("status"),
                    trend_label(F.col("delta"), F.col("threshold_trend")).alias("trend"))


def indicator_status_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_trend(indicator_latest_delta(spark, base_dir), _catalog(spark, base_dir))


def board_series(silver: DataFrame) -> DataFrame:
    """Silver series plus the derived trade-balance and 12-month payroll series."""
    base = silver.select("kpi_id", "area", "data_referencia", "value")
    return (base.unionByName(combine_series(silver, "exports_fob", "imports_fob", "trade_balance"))
            .unionByName(rolling_sum(silver, "payroll_jobs", "payroll_jobs_12m", 12)))


def indicator_board(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest value, change, status, trend and display values per series, ordered by the catalog."""
    d = latest_delta(series)
    j = d.join(catalog, "kpi_id", "left")
    divisor = F.coalesce(F.col("unit_divisor"), F.lit(1.0))
    decimals = F.coalesce(F.col("decimals"), F.lit(2))

    def _display(c):
        # Spark's round needs a constant scale; decimals come per row from the catalog.
        x = F.col(c) / divisor
        scale = F.pow(F.lit(10.0), decimals)
        out = F.when(decimals > 8, F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale).otherwise(round_half_away(x, 0))
        for d in range(1, 9):
            out = F.when(decimals == d, round_half_away(x, d)).otherwise(out)
        return out

    out = j.select(
        "kpi_id", "area", "latest_date", "latest", "previous", "delta", "pct",
        target_status(F.col("latest"), F.col("meta"), F.col("banda"), F.col("direction")).alias("status"),
        trend_label(F.col("delta"), F.col("threshold_trend")).alias("trend"),
        _display("latest").alias("display_value"),
        _display("delta").alias("display_delta"),
        F.coalesce("display_order", F.lit(2**31 - 1)).alias("_order"))
    return rank_in_parts(out, ["_order", "kpi_id"], [F.col("area")]).drop("_order").withColumn(
        "rank", F.col("rank").cast("int"))


def macro_indicator_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_board(board_series(macro_silver_series(spark, base_dir)), _catalog(spark, base_dir))


def history(silver: DataFrame, as_of: str = "2026-08-31", years: int = 5) -> DataFrame:
    """Date-ordered (date, value) list per series over the trailing ``years`` years.

    The list is bounded by the number of dates in the window, not by the
    size of the table.
    """
    end = _dt.date.fromisoformat(as_of)
    start = F.add_months(F.lit(end), -12 * years)
    kept = silver.filter((F.col("data_referencia") >= start) & (F.col("data_referencia") <= F.lit(end)))
    pts = kept.groupBy(*SERIES).agg(F.array_sort(F.collect_list(
        F.struct(F.col("data_referencia").alias("date"), F.col("value").alias("value")))).alias("points"))
    return pts.select("kpi_id", "area", F.size("points").alias("n_points"),
                      F.col("points")[0]["date"].alias("first_date"),
                      F.element_at("points", -1)["date"].alias("last_date"), "points")


def publish_board(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the board table and the five-year history of its series; return the board."""
    root = root or scratch_path(spark, "indicator-board")
    series = replace_table(board_series(macro_silver_series(spark, base_dir)), f"{root}/series")
    replace_table(history(series), f"{root}/history")
    return replace_table(indicator_board(series, _catalog(spark, base_dir)), f"{root}/board")


def publish_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the five-year history, also as one JSON document, and return its rows."""
    root = root or scratch_path(spark, "indicator-history")
    rows = replace_table(indicator_history_5y(spark, base_dir), f"{root}/rows")
    write_history_json(rows, next_version(spark, f"{root}/document"), REPORT_TIME)
    return rows


def indicator_history_5y(spark: SparkSession, base_dir: str) -> DataFrame:
    return history(macro_silver_series(spark, base_dir))


def write_history_json(hist: DataFrame, path: str, generated_at: str) -> None:
    """Write the history as one JSON document: generation time and series id → date-ordered points."""
    named = hist.select(F.concat_ws(":", "kpi_id", "area").alias("id"), "points")
    write_json_document(named, "id", F.col("points"), path, "series", {"generated_at": generated_at})


def downsample(silver: DataFrame, n_max: int = 48) -> DataFrame:
    """At most ``n_max`` evenly spaced points of each series, plus its last point.

    Position p is kept when some i < n_max has floor(i·n / n_max) = p; the
    smallest candidate is i = ceil(p·n_max / n), so the test is arithmetic.
    """
    w = Window.partitionBy(*SERIES).orderBy("data_referencia")
    wn = Window.partitionBy(*SERIES)
    s = (silver.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
         .withColumn("_n", F.count(F.lit(1)).over(wn)))
    p, n = F.col("position").cast("long"), F.col("_n").cast("long")
    i = F.floor((p * n_max + n - 1) / n)
    hit = (i <= n_max - 1) & (F.floor(i * n / n_max) == p)
    keep = (n <= n_max) | (p == n - 1) | hit
    return s.filter(keep).select("kpi_id", "area", "position", "data_referencia", "value")


def indicator_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    return downsample(macro_silver_series(spark, base_dir))


def freshness(points: DataFrame, as_of: str = "2026-08-31", max_age: int = 45) -> DataFrame:
    """Age of each series' newest usable point on the reporting day."""
    day = F.lit(_dt.date.fromisoformat(as_of))
    agg = points.groupBy(*SERIES).agg(
        F.max(F.when(_usable(), F.col("data_referencia"))).alias("newest_date"),
        F.max("_ingest_ts").alias("last_ingest"))
    age = F.datediff(day, F.col("newest_date"))
    return agg.select("kpi_id", "area", "newest_date", age.alias("age_days"),
                      (F.col("newest_date").isNull() | (age > max_age)).alias("stale"), "last_ingest")


def indicator_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness(read_table(spark, base_dir, "indicator_points"))


def deflate(silver: DataFrame, first_month: str = "2019-01", last_month: str = "2026-07",
            base: float = 1.7e9, current: float = 4.9e9, kpi: str = "cpi_month") -> DataFrame:
    """Accumulated inflation factor per area and a base amount corrected by it."""
    start = _dt.date.fromisoformat(first_month + "-01")
    end_first = _dt.date.fromisoformat(last_month + "-01")
    cpi = silver.filter((F.col("kpi_id") == kpi)
                        & (F.col("data_referencia") >= F.lit(start))
                        & (F.col("data_referencia") <= F.last_day(F.lit(end_first))))
    # The factors are multiplied in date order (a fold over the area's sorted
    # months, at most one per month of the range), so the product does not
    # depend on the order in which tasks meet the rows.
    months = cpi.groupBy("area").agg(F.array_sort(F.collect_list(
        F.struct(F.col("data_referencia").alias("d"), F.col("value").alias("v")))).alias("_m"))
    agg = months.select(
        "area", F.size("_m").cast("int").alias("n_months"),
        F.aggregate("_m", F.lit(1.0), lambda acc, m: acc * (F.lit(1.0) + m["v"] / 100.0)).alias("factor"))
    corrected = F.lit(base) * F.col("factor")
    return agg.select(
        "area", "n_months", "factor",
        round_half_away((F.col("factor") - 1) * 100.0, 1).alias("accumulated_pct"),
        round_half_away(corrected, 0).alias("corrected_base"),
        round_half_away(F.lit(current / base), 1).alias("nominal_multiple"),
        round_half_away(F.lit(current) / corrected, 1).alias("real_multiple"),
        round_half_away((F.lit(current) / corrected - 1) * 100.0, 0).alias("pct_above_inflation"))


def inflation_deflator(spark: SparkSession, base_dir: str) -> DataFrame:
    return deflate(macro_silver_series(spark, base_dir))


ENVELOPE_SCHEMA = "kpi_id STRING, area STRING, value ARRAY<STRUCT<data: STRING, valor: DOUBLE>>"


def unwrap_envelopes(docs: DataFrame, text_col: str = "payload") -> DataFrame:
    """Unwrap ``{"kpi_id", "area", "value": [{"data", "valor"}]}`` documents into long rows.

    A document that does not parse keeps one row with null date and value,
    keyed by the ``kpi_id`` and ``area`` of its input row.
    """
    parsed = docs.withColumn("_doc", F.from_json(F.col(text_col), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"}))
    ok = parsed.filter(F.col("_doc").isNotNull() & F.col("_doc.value").isNotNull())
    bad = parsed.filter(F.col("_doc").isNull() | F.col("_doc.value").isNull())
    rows = ok.select(F.col("kpi_id"), F.col("area"), F.explode("_doc.value").alias("e")).select(
        "kpi_id", "area",
        F.coalesce(F.try_to_date(F.col("e.data"), "dd/MM/yyyy"),
                   F.try_to_date(F.col("e.data"), "yyyy-MM-dd")).alias("data_referencia"),
        F.col("e.valor").alias("valor"))
    failed = bad.select("kpi_id", "area", F.lit(None).cast("date").alias("data_referencia"),
                        F.lit(None).cast("double").alias("valor"))
    return rows.unionByName(failed)


def unwrap_headed_lists(docs: DataFrame, text_col: str = "payload") -> DataFrame:
    """Long rows from lists of ``{"V": value, "D2N": named period}``; the heading and missing values give none."""
    items = docs.select("kpi_id", "area", F.explode(F.from_json(text_col, "array<struct<V: string, D2N: string>>")).alias("e"))
    return items.select("kpi_id", "area", named_period(F.col("e.D2N")).alias("data_referencia"),
                        F.col("e.V").try_cast("double").alias("valor")).filter(
        "data_referencia is not null and valor is not null")


# Reference SQL (DuckDB) for the silver series.
MACRO_SILVER_SERIES_SQL = """
SELECT kpi_id, area, data_referencia, MIN(valor) AS value, CAST(COUNT(DISTINCT fonte) AS INTEGER) AS n_sources
FROM indicator_points
WHERE valor IS NOT NULL AND NOT isnan(valor)
GROUP BY kpi_id, area, data_referencia
"""

# Reference SQL (DuckDB) for the trade balance.
TRADE_BALANCE_SERIES_SQL = f"""
WITH s AS ({MACRO_SILVER_SERIES_SQL})
SELECT 'trade_balance' AS kpi_id, e.area, e.data_referencia, e.value - i.value AS value
FROM s e JOIN s i ON e.area = i.area AND e.data_referencia = i.data_referencia
WHERE e.kpi_id = 'exports_fob' AND i.kpi_id = 'imports_fob'
"""

# Reference SQL (DuckDB) for the 12-row payroll sum.
PAYROLL_ROLLING_12M_SQL = f"""
WITH s AS ({MACRO_SILVER_SERIES_SQL}),
p AS (
  SELECT area, data_referencia, SUM(value) OVER w AS total, COUNT(*) OVER w AS n
  FROM s WHERE kpi_id = 'payroll_jobs'
  WINDOW w AS (PARTITION BY area ORDER BY data_referencia ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT 'payroll_jobs_12m' AS kpi_id, area, data_referencia, total AS value FROM p WHERE n = 12
"""

# Reference SQL (DuckDB) for the latest change per series.
INDICATOR_LATEST_DELTA_SQL = f"""
WITH s AS ({MACRO_SILVER_SERIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY kpi_id, area ORDER BY data_referencia DESC) AS rn FROM s),
t AS (
  SELECT kpi_id, area,
         MAX(CASE WHEN rn = 1 THEN data_referencia END) AS latest_date, MAX(CASE WHEN rn = 1 THEN value END) AS latest,
         MAX(CASE WHEN rn = 2 THEN data_referencia END) AS previous_date, MAX(CASE WHEN rn = 2 THEN value END) AS previous
  FROM r WHERE rn <= 2 GROUP BY kpi_id, area)
SELECT *, latest - previous AS delta,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL
            ELSE ROUND((latest - previous) / previous * 100.0, 2) END AS pct
FROM t
"""


# Reference SQL (DuckDB) for series freshness on the reporting day.
INDICATOR_FRESHNESS_SQL = """
SELECT kpi_id, area,
       MAX(data_referencia) FILTER (WHERE valor IS NOT NULL AND NOT isnan(valor)) AS newest_date,
       CAST(DATE '2026-08-31' - MAX(data_referencia) FILTER (WHERE valor IS NOT NULL AND NOT isnan(valor))
            AS INTEGER) AS age_days,
       COALESCE(DATE '2026-08-31' - MAX(data_referencia) FILTER (WHERE valor IS NOT NULL AND NOT isnan(valor))
                > 45, true) AS stale,
       MAX(_ingest_ts) AS last_ingest
FROM indicator_points GROUP BY kpi_id, area
"""


# Reference SQL (DuckDB) for the inflation deflator, factors multiplied in date order.
INFLATION_DEFLATOR_SQL = f"""
WITH s AS ({MACRO_SILVER_SERIES_SQL}),
c AS (
  SELECT area, CAST(COUNT(*) AS INTEGER) AS n_months,
         list_reduce(list(1.0 + value / 100.0 ORDER BY data_referencia), lambda a, b: a * b) AS factor
  FROM s
  WHERE kpi_id = 'cpi_month' AND data_referencia >= DATE '2019-01-01' AND data_referencia <= DATE '2026-07-31'
  GROUP BY area)
SELECT area, n_months, factor, ROUND((factor - 1) * 100.0, 1) AS accumulated_pct,
       ROUND(1.7e9 * factor, 0) AS corrected_base, ROUND(4.9e9 / 1.7e9, 1) AS nominal_multiple,
       ROUND(4.9e9 / (1.7e9 * factor), 1) AS real_multiple,
       ROUND((4.9e9 / (1.7e9 * factor) - 1) * 100.0, 0) AS pct_above_inflation
FROM c
"""


# Reference SQL (DuckDB) for status against target and trend of the last change.
INDICATOR_STATUS_TREND_SQL = f"""
WITH d AS ({INDICATOR_LATEST_DELTA_SQL}),
c AS (SELECT kpi_id, CASE WHEN isnan(meta) THEN NULL ELSE meta END AS meta,
             CASE WHEN isnan(banda) THEN NULL ELSE banda END AS banda, direction,
             CASE WHEN isnan(threshold_trend) THEN NULL ELSE threshold_trend END AS th
      FROM indicator_catalog)
SELECT d.kpi_id, d.area, d.latest, d.delta,
  CASE WHEN c.meta IS NULL OR d.latest IS NULL THEN 'neutral'
       WHEN c.direction = 'higher_better' THEN
         CASE WHEN d.latest >= c.meta THEN 'green' WHEN d.latest >= c.meta - COALESCE(c.banda, 0) THEN 'yellow'
              ELSE 'red' END
       ELSE CASE WHEN d.latest <= c.meta THEN 'green' WHEN d.latest <= c.meta + COALESCE(c.banda, 0) THEN 'yellow'
                 ELSE 'red' END END AS status,
  CASE WHEN d.delta IS NULL OR abs(d.delta) < COALESCE(c.th, 0) THEN 'stable'
       WHEN d.delta > 0 THEN 'up' WHEN d.delta < 0 THEN 'down' ELSE 'stable' END AS trend
FROM d LEFT JOIN c ON c.kpi_id = d.kpi_id
"""
