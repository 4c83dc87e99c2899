"""All figures in one long table, their revisions, and what they say about institutions' risk.

Three tables land wide, with a column per measure, and one lands long.  Here
every figure is a row of source, series, entity and date, so a chart needs to
know one layout only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.operators.core import union_sources, wide_to_long
from vitrine.plans.keys import distinct_rows
from vitrine.plans.macro import silver_series
from vitrine.session import scratch_path
from vitrine.sources.snapshots import replace_table
from vitrine.sources.tables import read_table

PAYMENT_MEASURES = ["Quantidade", "CanalPrimario", "CanalSecundario", "Total", "Media"]
CITY_MEASURES = ["VL_PagadorPF", "VL_PagadorPJ", "VL_RecebedorPF", "VL_RecebedorPJ"]
NO_MEASURES = {"ISPB", "AnoMes", "_ingest_ts"}

POINT = ["source", "series", "entity", "date"]


def month_start(anomes: Column) -> Column:
    """First day of a month written ``yyyymm``; null if there is no such month."""
    return F.try_to_date(F.concat(anomes.cast("string"), F.lit("01")), "yyyyMMdd")


def figure(name: str) -> Column:
    """A measure as double, NaN as null."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias(name)


def measures_of(disputes: DataFrame) -> list[str]:
    return [c for c in disputes.columns if c not in NO_MEASURES]


def as_points(rows: DataFrame, source: str, measures: list[str], *kept: str) -> DataFrame:
    """``source, series, entity, date, value`` of rows with ``entity``, ``date`` and a column per measure."""
    long = wide_to_long(rows.filter("date is not null"), ["entity", "date", *kept], measures, "series", "value")
    return long.select(F.lit(source).alias("source"), "series", "entity", "date", "value", *kept)


def first_file_days(payments: DataFrame) -> DataFrame:
    """Per institution and day the largest figures of the file that sorts first; days without payments drop out.

    The figures of every file are combined before they are shuffled, so
    repeated rows and files cost one row per day and file.
    """
    largest = payments.groupBy(F.col("ispb").alias("entity"), F.col("Data").alias("date"), "_source_file").agg(
        *[F.max(figure(m)).alias(m) for m in PAYMENT_MEASURES])
    first = largest.groupBy("entity", "date").agg(F.min(F.struct("_source_file", *PAYMENT_MEASURES)).alias("row"))
    return first.select("entity", "date", *[f"row.{m}" for m in PAYMENT_MEASURES]).filter("Quantidade > 0")


def last_landed_months(rows: DataFrame, entity: str, measures: list[str]) -> DataFrame:
    """Per entity and month the figures of the row that landed last, nulls included."""
    newest = rows.groupBy(F.col(entity).cast("string").alias("entity"), "AnoMes").agg(
        F.max(F.struct("_ingest_ts", *[figure(m) for m in measures])).alias("row"))
    return newest.select("entity", month_start(F.col("AnoMes")).alias("date"), *[f"row.{m}" for m in measures])


def unite_series(read: Callable[[str], DataFrame]) -> DataFrame:
    """One value per source, series, entity and date from all four tables."""
    disputes = read("dispute_stats")
    indicators = silver_series(read("indicator_points")).select(
        F.lit("indicator_points").alias("source"), F.col("kpi_id").alias("series"), F.col("area").alias("entity"),
        F.col("data_referencia").alias("date"), "value")
    return union_sources([
        as_points(first_file_days(read("pay_daily")), "pay_daily", PAYMENT_MEASURES),
        as_points(last_landed_months(read("city_payments"), "cd_municipio", CITY_MEASURES), "city_payments", CITY_MEASURES),
        as_points(last_landed_months(disputes, "ISPB", measures_of(disputes)), "dispute_stats", measures_of(disputes)),
        indicators])


def all_series_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of all series and return it."""
    return replace_table(unite_series(lambda name: read_table(spark, base_dir, name)), root or scratch_path(spark, "all-series"))


def revisions(points: DataFrame) -> DataFrame:
    """Figures whose last landed value differs from the first, from points with ``_ingest_ts``.

    Within one landing the largest figure counts.  It is found first, so that
    one value per landing is shuffled and not a first and a last one.
    """
    landed = points.groupBy(*POINT, "_ingest_ts").agg(F.max(F.struct("_ingest_ts", "value")).alias("figure"))
    found = landed.groupBy(*POINT).agg(
        F.count("_ingest_ts").alias("landings"), F.min("figure").alias("first"), F.max("figure").alias("last"))
    first, last = F.col("first.value") + F.lit(0.0), F.col("last.value")
    return found.select(*POINT, "landings", first.alias("first_value"), last.alias("last_value"), F.when(first != 0, round_half_away(
        (last - first) / F.abs(first) * 100, 1)).alias("change_pct")).filter("first_value <> last_value")


def figure_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published figures that changed after they first landed."""
    def landed(name: str, entity: str, date: Column, measures: list[str] | None = None) -> DataFrame:
        table = read_table(spark, base_dir, name)
        measures = measures or measures_of(table)
        rows = table.select(F.col(entity).cast("string").alias("entity"), date.alias("date"), "_ingest_ts", *map(figure, measures))
        return as_points(rows, name, measures, "_ingest_ts")

    month = month_start(F.col("AnoMes"))
    return revisions(union_sources([
        landed("pay_daily", "ispb", F.col("Data"), PAYMENT_MEASURES),
        landed("city_payments", "cd_municipio", month, CITY_MEASURES), landed("dispute_stats", "ISPB", month)]))


def risk_panel(payments: DataFrame, stock: DataFrame, disputes: DataFrame) -> DataFrame:
    """Accepted disputes per payment and marked keys per key of every institution and month."""
    def anomes(day: Column) -> Column:
        return (F.year(day) * 100 + F.month(day)).cast("int").alias("anomes")

    paid = first_file_days(payments).groupBy(F.col("entity").alias("ispb"), anomes(F.col("date"))).agg(
        F.sum("Quantidade").cast("long").alias("payments"))
    keys = distinct_rows(stock).filter(F.date_format("Data", "yyyy-MM") == F.col("_snapshot")).groupBy(
        F.col("ISPB").alias("ispb"), anomes(F.col("Data"))).agg(F.sum(F.coalesce("qtdChaves", F.lit(0))).alias("keys"))
    marked = disputes.groupBy(F.col("ISPB").alias("ispb"), F.col("AnoMes").cast("int").alias("anomes")).agg(F.max(F.struct(
        "_ingest_ts", "QtdeContestacoesAceitas", "QtdeChavesMarcadas")).alias("row")).select(
        "ispb", "anomes", F.col("row.QtdeContestacoesAceitas").alias("accepted"), F.col("row.QtdeChavesMarcadas").alias("marked_keys"))

    def per_100k(part: str, whole: str) -> Column:
        return round_half_away(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")) * 100_000, 2)

    month = ["ispb", "anomes"]
    return paid.join(keys, month, "full").join(marked, month, "full").select(
        *month, "payments", "keys", "accepted", "marked_keys", per_100k("accepted", "payments").alias("accepted_per_100k"),
        per_100k("marked_keys", "keys").alias("marked_per_100k"))


def institution_risk_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk_panel(*[read_table(spark, base_dir, name) for name in ("pay_daily", "key_stock", "dispute_stats")])


# Reference SQL (DuckDB) for the daily payments that count: the largest figures of the file that sorts first.
_DAYS_SQL = """
d AS (SELECT ispb, Data, _source_file, CAST(MAX(Quantidade) AS DOUBLE) AS Quantidade,
             CAST(MAX(CanalPrimario) AS DOUBLE) AS CanalPrimario, CAST(MAX(CanalSecundario) AS DOUBLE) AS CanalSecundario,
             MAX(Total) FILTER (WHERE NOT isnan(Total)) AS Total, MAX(Media) FILTER (WHERE NOT isnan(Media)) AS Media
      FROM pay_daily GROUP BY ispb, Data, _source_file
      QUALIFY row_number() OVER (PARTITION BY ispb, Data ORDER BY _source_file) = 1)"""

# Reference SQL (DuckDB) for the risk panel.
INSTITUTION_RISK_PANEL_SQL = f"""
WITH {_DAYS_SQL},
p AS (SELECT ispb, year(Data) * 100 + month(Data) AS anomes, SUM(Quantidade) AS payments FROM d WHERE Quantidade > 0 GROUP BY ALL),
k AS (SELECT ISPB AS ispb, year(Data) * 100 + month(Data) AS anomes, SUM(COALESCE(qtdChaves, 0)) AS keys
      FROM (SELECT DISTINCT Data, ISPB, trim(Nome), TipoChave, NaturezaUsuario, Segmento, qtdChaves, _snapshot FROM key_stock)
      WHERE strftime(Data, '%Y-%m') = _snapshot GROUP BY ALL),
c AS (SELECT DISTINCT ISPB AS ispb, AnoMes AS anomes, QtdeContestacoesAceitas AS accepted, QtdeChavesMarcadas AS marked_keys
      FROM dispute_stats QUALIFY row_number() OVER (PARTITION BY ISPB, AnoMes ORDER BY _ingest_ts DESC) = 1)
SELECT ispb, CAST(anomes AS INTEGER) AS anomes, CAST(payments AS BIGINT), CAST(keys AS BIGINT), accepted, marked_keys,
       CASE WHEN payments <> 0 THEN ROUND(accepted / payments * 100000, 2) END AS accepted_per_100k,
       CASE WHEN keys <> 0 THEN ROUND(marked_keys / keys * 100000, 2) END AS marked_per_100k
FROM p FULL JOIN k USING (ispb, anomes) FULL JOIN c USING (ispb, anomes)
"""

# Reference SQL (DuckDB) for the united series of the three tables that land wide.
_DISPUTE_MEASURES = """QtdeContestados, QtdeContestacoesAceitas, QtdeContestacoesRejeitadas, AceitasPorCemMil,
  ValorContestadosAceitos, QtdeUsuariosMarcados, QtdeChavesMarcadas, QtdeDevolvidaIntegral, ValorDevolvidoIntegral,
  QtdeDevolvidaParcial, ValorDevolvidoParcial, ValorResidual, PercentualDevolucao, QtdeBloqueadosLiberados,
  ValorBloqueadosLiberados, QtdeBloqueadosDevolvidos, ValorBloqueadosDevolvidos"""


def _long_sql(table: str, key: str, measures: str, more: str = "") -> str:
    casts = ", ".join(f"CAST({m.strip()} AS DOUBLE) AS {m.strip()}" for m in measures.split(","))
    return (f"SELECT * FROM (UNPIVOT (SELECT {key}{more}, {casts} FROM {table}) ON {measures} INTO NAME series VALUE value) "
            "WHERE NOT isnan(value)")


_MONTH_SQL = "CAST(try_strptime(CAST(AnoMes AS VARCHAR) || '01', '%Y%m%d') AS DATE) AS date"

ALL_SERIES_TABLE_SQL = f"""
WITH {_DAYS_SQL},
c AS (SELECT * FROM city_payments QUALIFY row_number() OVER (PARTITION BY cd_municipio, AnoMes ORDER BY _ingest_ts DESC) = 1),
x AS (SELECT * FROM dispute_stats QUALIFY row_number() OVER (PARTITION BY ISPB, AnoMes ORDER BY _ingest_ts DESC) = 1)
SELECT 'pay_daily' AS source, series, entity, date, value
FROM ({_long_sql("d", "ispb AS entity, Data AS date, Quantidade AS q", ", ".join(PAYMENT_MEASURES))}) WHERE q > 0
UNION ALL SELECT 'city_payments', series, entity, date, value
FROM ({_long_sql("c", f"CAST(cd_municipio AS VARCHAR) AS entity, {_MONTH_SQL}", ", ".join(CITY_MEASURES))}) WHERE date IS NOT NULL
UNION ALL SELECT 'dispute_stats', series, entity, date, value
FROM ({_long_sql("x", f"ISPB AS entity, {_MONTH_SQL}", _DISPUTE_MEASURES)}) WHERE date IS NOT NULL
UNION ALL SELECT 'indicator_points', kpi_id, area, data_referencia, MIN(valor)
FROM indicator_points WHERE valor IS NOT NULL AND NOT isnan(valor) GROUP BY ALL
"""

# Reference SQL (DuckDB) for figures that changed after they landed.
FIGURE_REVISIONS_SQL = f"""
WITH p AS (
  SELECT 'pay_daily' AS source, * FROM ({_long_sql("pay_daily", "ispb AS entity, Data AS date", ", ".join(PAYMENT_MEASURES), ", _ingest_ts")})
  UNION ALL BY NAME SELECT 'city_payments' AS source, * FROM (
    {_long_sql("city_payments", f"CAST(cd_municipio AS VARCHAR) AS entity, {_MONTH_SQL}", ", ".join(CITY_MEASURES), ", _ingest_ts")})
  UNION ALL BY NAME SELECT 'dispute_stats' AS source, * FROM (
    {_long_sql("dispute_stats", f"ISPB AS entity, {_MONTH_SQL}", _DISPUTE_MEASURES, ", _ingest_ts")})),
l AS (SELECT source, series, entity, date, _ingest_ts, MAX(value) AS value FROM p WHERE date IS NOT NULL GROUP BY ALL),
r AS (SELECT source, series, entity, date, COUNT(*) AS landings, arg_min(value, _ingest_ts) AS a, arg_max(value, _ingest_ts) AS b
      FROM l GROUP BY ALL)
SELECT source, series, entity, date, landings, a AS first_value, b AS last_value,
       CASE WHEN a <> 0 THEN ROUND((b - a) / abs(a) * 100, 1) END AS change_pct
FROM r WHERE a <> b
"""
