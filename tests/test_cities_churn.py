"""Municipal payments, posting churn and player leaderboards on rows made up for the tests."""

from __future__ import annotations

from vitrine.plans import churn, cities


def test_newest_snapshot_of_cities(spark):
    rows = [(202608, 1, " Alfa ", "são paulo ", 1.005, None, 2.0, float("nan"), "t1"),
            (202608, 1, " Alfa ", "são paulo ", 10.0, 5.0, 2.0, 1.0, "t2"),
            (202608, 1, " Alfa ", "são paulo ", 10.0, 5.0, 2.0, 1.0, "t2"),
            (202608, 2, "Beta", "SAO PAULO", 9.0, 9.0, 9.0, 9.0, "t1"),
            (202607, 3, "Gama", "BAHIA", 1.0, 1.0, 1.0, 1.0, "t1"), (202609, 4, "Delta", "BAHIA", 1.0, 1.0, 1.0, 1.0, "t1")]
    table = spark.createDataFrame(rows, "AnoMes int, cd_municipio long, Municipio string, Estado string, VL_PagadorPF double, "
                                        "VL_PagadorPJ double, VL_RecebedorPF double, VL_RecebedorPJ double, _ingest_ts string")
    assert [tuple(r) for r in cities.newest_snapshot(table).collect()] == [(202608, "SP", 1, "Alfa", 15.0, 3.0)]
    assert cities.newest_snapshot(table.filter("AnoMes = 202609")).count() == 0


def test_churn_counts_gaps_and_returns(spark):
    # Board a has no snapshot in week 3; posting 1 stays, 2 leaves and returns, 3 opens late and closes.
    seen = {"1": [1, 2, 4, 5], "2": [1, 4], "3": [4]}
    rows = [("a", "c", job, f"2026-W0{w}") for job, weeks in seen.items() for w in weeks] + [("a", "c", "1", "2026-W01"),
                                                                                             ("b", "c", "1", "2026-W03")]
    got = churn.churn(spark.createDataFrame(rows, "source string, company_slug string, job_id string, snapshot_week string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "2026-W01", 2, 2, 0, 0), ("a", "2026-W02", 1, 0, 0, 1), ("a", "2026-W04", 3, 1, 1, 0),
        ("a", "2026-W05", 1, 0, 0, 2), ("b", "2026-W03", 1, 1, 0, 0)]
