"""Snapshot sinks: weekly partitions, upserts and publish-only-when-changed."""

from __future__ import annotations

from vitrine.sources import snapshots as S


def test_week_snapshots_replace_only_written_weeks(spark, tmp_path):
    path = str(tmp_path / "weeks")
    a = spark.createDataFrame([("w1", 1), ("w1", 1), ("w2", 2)], "snapshot_week string, v int")
    S.write_week_snapshots(a, path)
    b = spark.createDataFrame([("w2", 3)], "snapshot_week string, v int")
    back = S.write_week_snapshots(b, path)
    got = sorted((r["snapshot_week"], r["v"], r["_written_week"]) for r in back.collect())
    assert got == [("w1", 1, "w1"), ("w1", 1, "w1"), ("w2", 3, "w2")]


def test_merge_newest_week(spark):
    cols = "source string, company_slug string, job_id string, company string, title string, " \
           "snapshot_week string, _ingest_ts string, matched_term string, description string, url string"
    rows = [("s", "c", "1", "Acme", "Old", "2026-W01", "t1", None, None, None),
            ("s", "c", "1", "  ", "New", "2026-W02", "t2", None, None, None),
            ("s", "c", "1", "  ", "New", "2026-W02", "t2", None, None, None),
            ("s", "c", "2", "Beta", "Gone", "2026-W01", "t1", None, None, None),
            ("s", "c", "3", None, "Fresh", "2026-W02", "t2", None, None, None)]
    out = {r["job_id"]: r for r in S.merge_newest_week(spark.createDataFrame(rows, cols)).collect()}
    assert out["1"]["status"] == "updated" and out["1"]["company"] == "Acme" and out["1"]["title"] == "New"
    assert out["2"]["status"] == "kept" and out["3"]["status"] == "inserted" and len(out) == 3


def test_publish_if_changed(spark, tmp_path):
    root = str(tmp_path / "report")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert tuple(S.publish_if_changed(df, root, "t1").first()) == (True, "new", 1)
    assert tuple(S.publish_if_changed(df, root, "t2").first()) == (False, "unchanged", 1)
    empty = df.limit(0)
    assert tuple(S.publish_if_changed(empty, root, "t3").first()) == (False, "empty", 0)
    changed = spark.createDataFrame([(1, "b")], "k int, v string")
    assert tuple(S.publish_if_changed(changed, root, "t4").first()) == (True, "changed", 1)
