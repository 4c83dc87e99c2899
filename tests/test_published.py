"""Publishing jobs store what their queries compute, with the reports beside it."""

from __future__ import annotations

import os

import pytest
from vitrine.plans import macro
from vitrine.sources.snapshots import latest_version


def _newest(spark, root):
    return spark.read.parquet(latest_version(spark, str(root)))


def test_a_second_run_adds_a_version(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "silver")
    first = macro.publish_silver_series(spark, base, root)
    second = macro.publish_silver_series(spark, base, root)
    assert latest_version(spark, root).endswith("version=2") and first.count() == second.count()
