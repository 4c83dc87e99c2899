"""How far polling firms lean: their readings against other firms' of the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.elections import poll_readings_clean

DAYS = 90
# Percentages are summed as decimals, so that taking a firm's own readings out of the total leaves no trace.
PERCENT = "decimal(38,14)"


def house_effects(readings: DataFrame, days: int = DAYS) -> DataFrame:
    """Mean distance of a firm's first-round readings from the mean of all others' in the ``days`` up to each reading.

    Readings become one row per candidate, firm and day first.  A window over
    these sums all firms' readings, another one the firm's own, and the
    difference is the others'; readings are never paired with each other.
    """
    who = ["uf", "cargo", "candidate"]
    daily = readings.filter("round = 1").groupBy(*who, F.regexp_replace("instituto", r"^\s+|\s+$", "").alias("firm"), "field_end").agg(
        F.sum(F.col("pct").cast(PERCENT)).alias("total"), F.count(F.lit(1)).alias("n"))
    day = F.datediff("field_end", F.lit("1970-01-01").cast("date"))
    everyone = Window.partitionBy(*who).orderBy("day").rangeBetween(1 - days, 0)
    firm = Window.partitionBy(*who, "firm").orderBy("day").rangeBetween(1 - days, 0)
    others = daily.withColumn("day", day).select(
        *who, "firm", "field_end", "total", "n", (F.sum("total").over(everyone) - F.sum("total").over(firm)).alias("others"),
        (F.sum("n").over(everyone) - F.sum("n").over(firm)).alias("n_others")).filter("n_others > 0")
    above = F.col("total").cast("double") - F.col("n") * F.col("others").cast("double") / F.col("n_others")
    return others.groupBy("uf", "cargo", "firm", "candidate").agg(
        F.sum("n").alias("n"), (F.sum(above) / F.sum("n")).alias("lean"), F.max("field_end").alias("last_date"))


def pollster_house_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_effects(poll_readings_clean(spark, base_dir))
