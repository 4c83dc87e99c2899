"""Properties: results do not depend on partitioning and equal a brute-force computation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators.core import first_by_min, keep_first
from vitrine.operators.quantiles import exact_quantiles

ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_first_by_min_is_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v int").repartition(parts)
    got = sorted(tuple(r) for r in first_by_min(df, ["k"], ["o", "v"], []).select("k", "o", "v").collect())
    best = {}
    for k, o, v in rows:
        key = (o, (v is not None, v if v is not None else 0))
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, o, v))
    assert got == sorted(b[1] for b in best.values())
    again = sorted(tuple(r) for r in keep_first(df.repartition(1), ["k"], [F.col("o"), F.col("v").asc_nulls_first()])
                   .select("k", "o", "v").collect())
    assert again == got


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 20))), min_size=1,
                max_size=40), st.integers(1, 4))
def test_exact_quantiles_match_interpolation(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int").repartition(parts)
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5}).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert out[g]["n"] == len(vals)
        for name, q in (("q25", 0.25), ("q50", 0.5)):
            if not vals:
                assert out[g][name] is None
                continue
            pos = q * (len(vals) - 1)
            lo, hi = int(pos // 1), int(-(-pos // 1))
            want = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert abs(out[g][name] - want) < 1e-9
