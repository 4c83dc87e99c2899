"""Payments per municipality: top cities of each state, and payments per registered voter.

Municipal totals land once a month and may land again with revisions; the
version that landed last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.operators.core import add_rank
from vitrine.sources.tables import read_table

# Brazilian states by name, as the municipal totals spell them in capitals.
STATE_CODES = {
    "ACRE": "AC", "ALAGOAS": "AL", "AMAZONAS": "AM", "AMAPÁ": "AP", "BAHIA": "BA", "CEARÁ": "CE",
    "DISTRITO FEDERAL": "DF", "ESPÍRITO SANTO": "ES", "GOIÁS": "GO", "MARANHÃO": "MA", "MINAS GERAIS": "MG",
    "MATO GROSSO DO SUL": "MS", "MATO GROSSO": "MT", "PARÁ": "PA", "PARAÍBA": "PB", "PERNAMBUCO": "PE", "PIAUÍ": "PI",
    "PARANÁ": "PR", "RIO DE JANEIRO": "RJ", "RIO GRANDE DO NORTE": "RN", "RONDÔNIA": "RO", "RORAIMA": "RR",
    "RIO GRANDE DO SUL": "RS", "SANTA CATARINA": "SC", "SERGIPE": "SE", "SÃO PAULO": "SP", "TOCANTINS": "TO"}

FIRST_MONTH, LAST_MONTH = 202605, 202608
MONEY = "decimal(20,2)"
AMOUNTS = ["VL_PagadorPF", "VL_PagadorPJ", "VL_RecebedorPF", "VL_RecebedorPJ"]


def _outer_trim(text: str) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def newest_snapshot(payments: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """One row per municipality of the newest month from ``first`` to ``last`` that has rows."""
    recent = payments.filter(F.col("AnoMes").between(first, last))
    # One number; as a literal it reaches the Parquet scan as a filter.
    month = recent.agg(F.max("AnoMes")).first()[0]
    cities = recent.filter(F.col("AnoMes") == F.lit(month)).groupBy("AnoMes", "cd_municipio").agg(
        F.max(F.struct("_ingest_ts", "Estado", "Municipio", *AMOUNTS)).alias("row"))
    return city_amounts(cities.select("AnoMes", "cd_municipio", "row.*"))


def city_amounts(cities: DataFrame) -> DataFrame:
    """State code, city name, and what was paid and received, of one raw row per city; rows naming no state drop out."""
    def total(*parts: str) -> Column:
        known = [F.coalesce(F.nanvl(F.col(p), F.lit(0.0)), F.lit(0.0)) for p in parts]
        return round_half_away(known[0] + known[1], 2)

    codes = F.create_map(*[F.lit(x) for pair in STATE_CODES.items() for x in pair])
    return cities.select(
        F.col("AnoMes").alias("anomes"), codes[F.upper(_outer_trim("Estado"))].alias("uf"), "cd_municipio",
        _outer_trim("Municipio").alias("city"), total("VL_PagadorPF", "VL_PagadorPJ").alias("paid"),
        total("VL_RecebedorPF", "VL_RecebedorPJ").alias("received")).filter(F.col("uf").isNotNull())


def payments_city_ranking(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` cities of each state that paid most, next to the state's total."""
    cities = newest_snapshot(read_table(spark, base_dir, "city_payments"))
    ranked = add_rank(cities, [F.col("paid").desc(), F.col("cd_municipio")], ["uf"])
    states = cities.groupBy("uf").agg(F.sum(F.col("paid").cast(MONEY)).cast("double").alias("state_paid"))
    return ranked.filter(F.col("rank") <= k).join(states, "uf").select(
        "anomes", "uf", F.col("rank").cast("int").alias("rank"), "cd_municipio", "city", "paid", "received", "state_paid")


def city_payments_per_voter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments made per registered voter of each city."""
    cities = newest_snapshot(read_table(spark, base_dir, "city_payments"))
    voters = read_table(spark, base_dir, "voter_roll").groupBy("cd_municipio").agg(
        F.sum("qt_eleitores").alias("voters")).filter("voters > 0")
    return cities.join(voters, "cd_municipio").select(
        "cd_municipio", "uf", "city", "paid", "voters", round_half_away(F.col("paid") / F.col("voters"), 2).alias("per_voter"))


# Reference SQL (DuckDB) for the cities of the newest snapshot.
_CITIES_SQL = f"""
WITH s AS (SELECT * FROM city_payments WHERE AnoMes =
             (SELECT MAX(AnoMes) FROM city_payments WHERE AnoMes BETWEEN {FIRST_MONTH} AND {LAST_MONTH})),
n AS (SELECT *, row_number() OVER (PARTITION BY cd_municipio ORDER BY _ingest_ts DESC) AS rn FROM s),
u AS (SELECT * FROM (VALUES {", ".join(f"('{n}', '{c}')" for n, c in STATE_CODES.items())}) AS v(state, uf)),
z AS (SELECT *, COALESCE(CASE WHEN isnan(VL_PagadorPF) THEN 0 ELSE VL_PagadorPF END, 0) AS a,
             COALESCE(CASE WHEN isnan(VL_PagadorPJ) THEN 0 ELSE VL_PagadorPJ END, 0) AS b,
             COALESCE(CASE WHEN isnan(VL_RecebedorPF) THEN 0 ELSE VL_RecebedorPF END, 0) AS c,
             COALESCE(CASE WHEN isnan(VL_RecebedorPJ) THEN 0 ELSE VL_RecebedorPJ END, 0) AS d FROM n WHERE rn = 1),
city AS (SELECT AnoMes AS anomes, uf, cd_municipio, trim(Municipio) AS city, ROUND(a + b, 2) AS paid,
                ROUND(c + d, 2) AS received FROM z JOIN u ON upper(trim(Estado)) = state)
"""

# Reference SQL (DuckDB) for the top cities per state.
PAYMENTS_CITY_RANKING_SQL = f"""{_CITIES_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY paid DESC, cd_municipio) AS rank,
             CAST(SUM(CAST(paid AS DECIMAL(20, 2))) OVER (PARTITION BY uf) AS DOUBLE) AS state_paid FROM city)
SELECT anomes, uf, CAST(rank AS INTEGER) AS rank, cd_municipio, city, paid, received, state_paid FROM r WHERE rank <= 8
"""

# Reference SQL (DuckDB) for payments per voter.
CITY_PAYMENTS_PER_VOTER_SQL = f"""{_CITIES_SQL},
v AS (SELECT cd_municipio, CAST(SUM(qt_eleitores) AS BIGINT) AS voters FROM voter_roll GROUP BY 1)
SELECT cd_municipio, uf, city, paid, voters, ROUND(paid / voters, 2) AS per_voter
FROM city JOIN v USING (cd_municipio) WHERE voters > 0
"""
