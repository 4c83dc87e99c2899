"""Streams equal their batch twins, across micro-batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

from vitrine.plans import activity
from vitrine.sources.tables import SCHEMAS
from vitrine.streaming import payments as PS
from vitrine.streaming import sessions as SS


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_stream_equals_batch_with_restart(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    m = dt.timedelta(minutes=1)
    rows1 = [(1, t0, 7, "view"), (2, t0 + 10 * m, 7, "click"), (3, t0 + 40 * m, 7, "view"),
             (4, t0 + 5 * m, 8, "view")]
    # Gap of exactly 30 minutes stays in the session; 31 minutes starts a new one.
    rows2 = [(5, t0 + 70 * m, 7, "view"), (6, t0 + 101 * m, 7, "view"), (6, t0 + 101 * m, 7, "view"),
             (7, t0 + 200 * m, 8, "signup")]
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    full = [r + (0.0, "{}") for r in rows1 + rows2]
    sch = SCHEMAS["events"]
    _land(spark, [r + (0.0, "{}") for r in rows1], sch, land, "f1")
    SS.run_sessions(spark, os.path.join(land, "*"), out, ck)
    _land(spark, [r + (0.0, "{}") for r in rows2], sch, land, "f2")
    SS.run_sessions(spark, os.path.join(land, "*"), out, ck)
    got = _bag(SS.read_sessions(spark, out))
    want = _bag(activity.sessions(spark.createDataFrame(full, sch).selectExpr(
        "event_id", "cast(ts as timestamp) ts", "user_id", "event_type", "value", "props")))
    assert got == want
    assert [(r[0], r[3]) for r in got] == [(7, 4), (7, 1), (8, 1), (8, 1)]


def test_late_events_open_extend_and_join_sessions(spark, tmp_path):
    t0, m = dt.datetime(2024, 1, 1, 10, 0), dt.timedelta(minutes=1)
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    # The second file holds an earlier event, one that joins two sessions, one days late and an earlier version of event 1.
    files = [[(1, t0 + 10 * m, 7, "view"), (2, t0 + 65 * m, 7, None), (3, dt.datetime(2024, 2, 1), 7, "view"), (4, None, 7, "view")],
             [(5, t0, 7, "click"), (6, t0 + 38 * m, 7, "view"), (7, t0 - 5000 * m, 7, "view"), (1, t0 + 9 * m, 7, "view"),
              (8, t0, None, "view")]]
    for i, rows in enumerate(files):
        _land(spark, [r + (0.0, "{}") for r in rows], SCHEMAS["events"], land, f"f{i}")
        SS.run_sessions(spark, os.path.join(land, "*"), out, ck)
    assert [(r[1], *r[3:]) for r in _bag(SS.read_sessions(spark, out))] == [
        (t0 - 5000 * m, 1, 1, 1), (t0, 4, 2, 2), (dt.datetime(2024, 2, 1), 1, 1, 1)]


def test_earlier_versions_of_events_correct_stored_sessions(spark, tmp_path):
    rng, t0 = random.Random(6), dt.datetime(2024, 1, 1)
    # Made-up events with ids that come again: at other times, for other users, without a type.
    files = [[(rng.randrange(120), t0 + dt.timedelta(minutes=rng.randrange(900)), rng.randrange(4), rng.choice(["view", "click", None]))
              for _ in range(60)] for _ in range(5)]
    store = str(tmp_path / "store")
    columns = "event_id bigint, ts timestamp, user_id bigint, event_type string"
    for i, rows in enumerate(files):
        batch = spark.createDataFrame(rows, columns)
        SS.add_events(batch, i, store)
        if i % 2:  # as after a restart that repeats the batch
            SS.add_events(batch, i, store)
        so_far = spark.createDataFrame(sum(files[:i + 1], []), columns)
        assert _bag(SS.read_sessions(spark, store)) == _bag(activity.sessions(so_far))
    read = {f.split("/store/")[1].split("/")[0] for f in SS.read_sessions(spark, store).inputFiles()}
    assert read == {"pieces", "corrections"}


def test_first_landed_stream_with_restart(spark, tmp_path):
    sch = SCHEMAS["pay_daily"]
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    f1 = [("00000001", d1, 10, 5, 5, 1.0, 0.1, "payments_daily_2024_01.parquet", "t1")]
    f2 = [("00000001", d1, 99, 5, 5, 9.0, 0.1, "payments_daily_2024_02.parquet", "t2"),
          ("00000001", d2, 20, 5, 5, 2.0, 0.1, "payments_daily_2024_02.parquet", "t2"),
          ("00000001", d2, 20, 5, 5, 2.0, 0.1, "payments_daily_2024_02.parquet", "t2")]
    land, table, ck = str(tmp_path / "land"), str(tmp_path / "table"), str(tmp_path / "ck")
    _land(spark, f1, sch, land, "m1")
    PS.run_first_landed(spark, os.path.join(land, "*"), table, ck)
    _land(spark, f2, sch, land, "m2")
    PS.run_first_landed(spark, os.path.join(land, "*"), table, ck)
    PS.run_first_landed(spark, os.path.join(land, "*"), table, ck)
    got = _bag(PS.read_first_landed(spark, table))
    want = _bag(PS.first_landed_batch_answer(spark.createDataFrame(f1 + f2, sch)))
    assert got == want and len(got) == 2 and got[0][2] == 10
