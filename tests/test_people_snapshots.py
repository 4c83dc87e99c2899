"""Age profiles, dimension lookups and snapshot scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitrine.operators import people as P
from vitrine.sources.snapshots import scan_snapshots


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame([("2000-02-29", "2025-02-28"), ("2000-02-29", "2025-03-01")], "b string, a string")
    got = [r[0] for r in df.select(P.completed_years(F.to_date("b"), F.to_date("a"))).collect()]
    assert got == [24, 25]


def test_age_profile_skips_implausible(spark):
    # Made-up squad for the test.
    squad = spark.createDataFrame([("T", "Ana", "2000-01-01"), ("T", "Bia", "1990-06-30"), ("T", "Caio", "1950-01-01"),
                                   ("T", "Davi", "bad")], "team string, name string, born string")
    r = P.age_profile(squad, ["team"], "born", "2026-08-31").first()
    assert (r["n"], r["skipped"], r["mean_age"], r["median_age"]) == (2, 2, 31.0, 31.0)
    assert r["youngest"]["name"] == "Ana" and r["oldest"]["name"] == "Bia"


def test_enrich_defaults_and_coverage(spark):
    facts = spark.createDataFrame([("p1",), ("p2",)], "player string")
    dim = spark.createDataFrame([("p1", "GK")], "player string, position string")
    out = {r["player"]: r["position"] for r in P.enrich(facts, dim, ["player"], {"position": "FW"}).collect()}
    assert out == {"p1": "GK", "p2": "FW"}
    assert tuple(P.lookup_coverage(facts, dim, ["player"]).first()) == (1, 2)


def test_scan_snapshots_tags_periods(spark, tmp_path):
    root = str(tmp_path)
    for name in ["jobs_2026_W27", "payments_daily_2024_01", "dict_2024_01_31"]:
        spark.createDataFrame([(1,)], "v int").coalesce(1).write.parquet(os.path.join(root, name))
    got = sorted(r["_period"] for r in scan_snapshots(spark, root).collect())
    assert got == ["2024-01", "2024-01-31", "2026-W27"]
    named = scan_snapshots(spark, root, "v int", "period", "board").select("v", "period", "board").collect()
    assert sorted((r["board"], r["period"]) for r in named) == [
        ("dict", "2024-01-31"), ("jobs", "2026-W27"), ("payments_daily", "2024-01")]
