"""Exact quantiles by selection from a histogram.

``percentile`` / ``median`` buffer every value of a group in one task.  Here each
group is first reduced to (value, count) pairs with a partial aggregate, so
repeated values collapse map-side.  A coarse histogram over ranges of values,
each about one percent wide, then tells in which range every wanted rank lies.
Only the values of these ranges are sorted, so no task handles all distinct
values of a group.  The linear interpolation between the two neighbours gives
the same answer as ``percentile`` (position q·(n − 1) in ascending order).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

# Ranges per factor of e, on either side of zero.
RANGES = 100


def value_range(value: Column) -> Column:
    """Number of the range that holds ``value``; it never falls as the value grows, and null and NaN have their own."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * RANGES)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value_col: str | None = None,
                    quantiles: Mapping[str, float] | None = None,
                    specs: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Exact interpolated quantiles per group.

    Either ``value_col`` with ``quantiles`` ({output name: q}) or ``specs``
    ({value column: {output name: q}}).  Returns the keys, ``n`` (non-null
    values of the first value column) and one column per output name.
    Null values are ignored; groups with no values get null quantiles.
    """
    if specs is None:
        specs = {value_col: quantiles}
    cols = list(specs)
    stacked = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in cols])))
    hist = stored(stacked.groupBy(*keys, "_c", "_v").agg(F.count(F.lit(1)).alias("_k")).withColumn(
        "_range", value_range(F.col("_v"))), "value-counts")

    group, valued = [*keys, "_c"], F.col("_range").isNotNull()
    n = F.when(valued, F.col("_k")).otherwise(0)
    lower = Window.partitionBy(*group).orderBy(F.col("_range").asc_nulls_first())
    ranges = hist.groupBy(*group, "_range").agg(F.sum("_k").alias("_k")).select(
        *group, "_range", (F.sum(n).over(lower) - n).alias("_before"), n.alias("_size"),
        F.sum(n).over(Window.partitionBy(*group)).alias("_n"))

    def ranks(q: float) -> tuple[Column, Column, Column]:
        at = F.lit(float(q)) * (F.col("_n") - 1)
        return at, F.floor(at), F.ceil(at)

    def within(k: Column, size: str) -> Column:
        return (F.col("_before") <= k) & (k < F.col("_before") + F.col(size))

    wanted = [(F.col("_c") == c) & within(k, "_size") for c in cols for q in specs[c].values() for k in ranks(q)[1:]]
    # The range of the null values stays, so that a group without any other keeps its row.
    held = ranges.filter(~valued | reduce(lambda a, b: a | b, wanted)).alias("r")
    same = reduce(lambda a, b: a & b, [F.expr(f"h.`{k}` <=> r.`{k}`") for k in [*group, "_range"]])
    inside = Window.partitionBy(*group, "_range").orderBy("_v")
    values = hist.alias("h").join(held, same).select("h.*", "r._before", "r._n").withColumn(
        "_before", F.col("_before") + F.sum("_k").over(inside) - F.col("_k"))

    aggs, finals = [F.max(F.when(F.col("_c") == cols[0], F.col("_n"))).alias("n")], []
    for c in cols:
        for name, q in specs[c].items():
            at, low, high = ranks(q)
            mine = (F.col("_c") == c) & valued
            aggs += [F.max(F.when(mine & within(low, "_k"), F.col("_v"))).alias(f"_{name}_lo"),
                     F.max(F.when(mine & within(high, "_k"), F.col("_v"))).alias(f"_{name}_hi"),
                     F.max(F.when(mine, at - low)).alias(f"_{name}_f")]
            finals.append((F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")))
                          .alias(name))
    out = values.groupBy(*keys).agg(*aggs)
    return out.select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), *finals)
