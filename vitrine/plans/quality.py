"""Data-quality checks that return findings as rows.

A check never raises or logs: it returns a DataFrame of findings that can be
written next to the data it describes and tested like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

# Brazil's five macro-regions and their federative units.
REGIONS = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}


def check_partition_cover(mapping: DataFrame, universe: DataFrame, group: str = "group",
                          member: str = "member") -> DataFrame:
    """Each member of ``universe`` must sit in exactly one group of ``mapping``.

    One row per member seen on either side: its groups, how many, and a
    status of ok, duplicated, missing (in the universe, in no group) or
    unknown (in a group, not in the universe).
    """
    per_member = mapping.groupBy(member).agg(
        F.array_sort(F.collect_set(group)).alias("groups"), F.count(F.lit(1)).cast("int").alias("n_groups"))
    known = universe.select(member).distinct().withColumn("_known", F.lit(True))
    j = per_member.join(known, member, "full_outer")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(F.col("n_groups").isNull(), F.lit("missing"))
              .when(F.col("n_groups") > 1, F.lit("duplicated")).otherwise(F.lit("ok")))
    return j.select(member, F.coalesce("groups", F.array().cast("array<string>")).alias("groups"),
                    F.coalesce("n_groups", F.lit(0)).alias("n_groups"), status.alias("status"))


def region_mapping(spark: SparkSession, regions: dict[str, list[str]] | None = None) -> DataFrame:
    rows = [(r, uf) for r, ufs in (regions or REGIONS).items() for uf in ufs]
    return spark.createDataFrame(rows, "region string, uf string")


def region_cover_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the region table against the states present in the voter roll."""
    roll = read_table(spark, base_dir, "voter_roll")
    states = roll.select(F.trim("uf").alias("uf")).filter(~F.col("uf").isin("ZZ", "VT") & (F.col("uf") != ""))
    return check_partition_cover(region_mapping(spark), states, group="region", member="uf")
