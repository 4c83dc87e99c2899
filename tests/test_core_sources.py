"""Source union, wide-to-long reshaping and the history report document."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from vitrine.operators.core import union_sources, wide_to_long
from vitrine.plans import macro


def test_union_sources(spark):
    a = spark.createDataFrame([("x", 1.0)], "id string, v double")
    b = spark.createDataFrame([("y", "s")], "id string, src string")
    out = sorted(tuple(r) for r in union_sources([a, None, b]).select("id", "v", "src").collect())
    assert out == [("x", 1.0, None), ("y", None, "s")]
    with pytest.raises(ValueError):
        union_sources([None])


def test_wide_to_long_drops_nulls(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0, None)], "d date, a double, b double")
    assert [tuple(r) for r in wide_to_long(df, ["d"], ["a", "b"]).collect()] == [(dt.date(2024, 1, 1), "a", 1.0)]


def test_history_json_document(spark, tmp_path):
    silver = spark.createDataFrame([("k", "BR", dt.date(2026, 1, 1), 1.0), ("k", "BR", dt.date(2025, 1, 1), None)],
                                   "kpi_id string, area string, data_referencia date, value double")
    path = str(tmp_path / "hist")
    macro.write_history_json(macro.history(silver), path, "2026-08-31T00:00:00Z")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    lines = [ln for f in files for ln in open(os.path.join(path, f)) if ln.strip()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert doc["generated_at"] == "2026-08-31T00:00:00Z"
    assert doc["series"]["k:BR"] == [{"date": "2025-01-01", "value": None}, {"date": "2026-01-01", "value": 1.0}]
