"""Generic DataFrame operators shared by the product jobs.

Each takes and returns a DataFrame, so jobs compose them with
``df.transform(...)``.  None of them collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               drop_copies: bool = True) -> DataFrame:
    """One row per key: the first row under ``order``.

    Exact copies are collapsed first with a hash aggregate that combines them
    map-side, so a row repeated millions of times never lands whole in one
    task; the window then only sorts the few distinct versions of a key.
    """
    base = df.dropDuplicates() if drop_copies else df
    w = Window.partitionBy(*keys).orderBy(*order)
    return (base.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def first_by_min(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (all ascending).

    Written as ``min(struct(...))`` so Spark does a partial aggregate before
    the shuffle: copies and hot keys are reduced on the map side.
    """
    fields = [c for c in order if c not in keys]
    fields += [c for c in payload if c not in fields and c not in keys]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return agg.select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` rows with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    only its own k best rows, so the final merge sees at most k rows per task.
    The rank is then assigned over those k rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "position") -> DataFrame:
    """First ``k`` rows per group with a 1-based position."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def add_rank(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
             rank_col: str = "rank") -> DataFrame:
    """Dense 1..n ordering column, within ``keys`` groups when given."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_in_parts(df: DataFrame, coarse: Sequence[str], fine: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank 1..n over all rows by ``coarse`` (ascending, never null), then ``fine``, without sorting them in one task.

    Rows are ranked within each combination of ``coarse``; only the sizes of
    these groups are summed up in order, so they should be few.
    """
    before = Window.orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    groups = df.groupBy(*coarse).agg(F.count("*").alias("_size")).select(
        *coarse, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*coarse).orderBy(*fine))
    return df.join(groups, list(coarse)).select(*df.columns, (F.col("_before") + within).alias(rank_col))


def union_sources(frames: Sequence[DataFrame | None]) -> DataFrame:
    """Bag union of the sources that exist, aligned by column name.

    Missing columns are added as nulls on either side.  Raises when no
    source exists, so a run with nothing landed fails loudly instead of
    publishing an empty table.
    """
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no source exists")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def wide_to_long(df: DataFrame, keys: Sequence[str], measures: Sequence[str], id_col: str = "series_id",
                 value_col: str = "value") -> DataFrame:
    """Wide measures become ``(keys, series_id, value)`` rows; null values are dropped."""
    long = df.unpivot(list(keys), list(measures), id_col, value_col)
    return long.filter(F.col(value_col).isNotNull())
