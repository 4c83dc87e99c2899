"""JSON documents in parts, and editions of the job radar that appear whole or not at all."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vitrine.plans import radar
from vitrine.sources.exports import write_json_document


def read_document(folder: str) -> dict:
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    return json.loads("".join(open(os.path.join(folder, name), encoding="utf-8").read() for name in parts))


def test_document_parts_join_to_one_object(spark, tmp_path):
    rows = [(f'k"{i:03}é', [(i, None), (None, 'a "}\n')]) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, points array<struct<x: int, y: string>>").repartition(7)
    # Small parts are not merged here, so that the document has several.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        write_json_document(df, "id", F.col("points"), str(tmp_path / "doc"), "series", {"at": "now", "n": None})
    finally:
        spark.conf.set(merging, "true")
    got = read_document(str(tmp_path / "doc"))
    assert got == {"at": "now", "n": None, "series": {k: [{"x": x, "y": y} for x, y in points] for k, points in rows}}
    assert list(got["series"]) == sorted(got["series"]) and len(os.listdir(tmp_path / "doc")) > 6
    write_json_document(df.limit(0), "id", F.col("points"), str(tmp_path / "none"), "series")
    assert read_document(str(tmp_path / "none")) == {"series": {}}
