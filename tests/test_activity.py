"""Activity mix and visit sessions on hand-made events."""

from __future__ import annotations

import datetime as dt

from vitrine.plans import activity as A

SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"


def test_sessions_cross_midnight_and_exact_gap(spark):
    t = dt.datetime(2024, 1, 1, 23, 50)
    m = dt.timedelta(minutes=1)
    rows = [(1, t, 1, "view", 0.0, None), (2, t + 20 * m, 1, "click", 0.0, None),   # crosses midnight
            (3, t + 50 * m, 1, "view", 0.0, None),                                  # gap of exactly 30 minutes
            (4, t + 81 * m, 1, "view", 0.0, None),                                  # gap of 31 minutes
            (4, t + 81 * m, 1, "view", 0.0, None), (5, None, 1, "view", 0.0, None)]
    out = sorted(tuple(r) for r in A.sessions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [(r[3], r[4], r[5]) for r in out] == [(3, 2, 2), (1, 1, 1)]
    assert out[0][1] == t and out[0][2] == t + 50 * m


def test_activity_mix_counts_repeated_ids_once(spark):
    rows = [(1, dt.datetime(2024, 5, 1), 1, "view", 0.0, None), (1, dt.datetime(2024, 5, 2), 1, "click", 0.0, None),
            (2, dt.datetime(2025, 1, 1), 2, "click", 0.0, None), (3, dt.datetime(2025, 1, 2), 2, None, 0.0, None)]
    out = {(r["period"], r["event_type"]): (r["n"], r["pct"], r["users"])
           for r in A.mix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[("2024", "view")] == (1, 100, 1) and ("2024", "click") not in out
    assert out[("all", "click")] == (1, 33, 1) and out[("2025", None)] == (1, 50, 1)
