"""People-level operators: age profiles and dimension lookups with defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_AGE, MAX_AGE = 15, 55


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years between two dates: (yyyyMMdd(as_of) − yyyyMMdd(birth)) div 10000.

    Unlike ``months_between``, someone born on 29 February turns a year
    older on 1 March in common years.
    """
    def ymd(d: Column) -> Column:
        return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.floor((ymd(as_of) - ymd(birth)) / 10000).cast("int")


def age_profile(players: DataFrame, keys: Sequence[str], birth_col: str, as_of: str,
                min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Mean (2 decimals), median, youngest and oldest age per group; implausible or unparsed ages skipped.

    ``birth_col`` is text (ISO date); youngest and oldest carry the player's
    name (ties by name).  ``skipped`` counts players left out.
    """
    birth = F.try_to_date(F.col(birth_col), "yyyy-MM-dd")
    age = completed_years(birth, F.lit(as_of).cast("date"))
    ok = age.between(min_age, max_age)
    rows = players.withColumn("_age", F.when(ok, age))
    return rows.groupBy(*keys).agg(
        F.count("_age").alias("n"),
        F.count_if(F.col("_age").isNull()).alias("skipped"),
        F.round(F.avg("_age"), 2).alias("mean_age"),
        F.median("_age").alias("median_age"),
        F.min_by(F.struct(F.col("name"), F.col("_age").alias("age")),
                 F.when(F.col("_age").isNotNull(), F.struct(F.col("_age"), F.col("name")))).alias("youngest"),
        F.min_by(F.struct(F.col("name"), F.col("_age").alias("age")),
                 F.when(F.col("_age").isNotNull(), F.struct(-F.col("_age"), F.col("name")))).alias("oldest"))


def enrich(df: DataFrame, dim: DataFrame, on: Sequence[str], defaults: Mapping[str, object] | None = None,
           how: str = "left") -> DataFrame:
    """Dimension lookup: join ``dim`` on ``on`` and fill its columns with ``defaults`` where no row matched.

    With ``how='inner'`` unmatched rows are dropped instead.  The join lets
    AQE broadcast the dimension when its measured size is small.
    """
    j = df.join(dim, list(on), how)
    for col, value in (defaults or {}).items():
        j = j.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return j


def lookup_coverage(df: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """One row: how many rows of ``df`` find a match in ``dim``, out of how many."""
    matched = df.join(dim.select(*on).distinct().withColumn("_hit", F.lit(True)), list(on), "left")
    return matched.agg(F.count_if(F.col("_hit").isNotNull()).alias("matched"), F.count(F.lit(1)).alias("total"))
