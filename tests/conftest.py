"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from vitrine.session import build_session

TABLES = ["pay_daily", "key_stock", "indicator_points", "indicator_catalog", "job_postings", "skill_rules",
          "tool_signals", "poll_registry", "poll_readings", "voter_roll", "fixtures", "match_events",
          "events", "documents", "pages", "city_payments", "dispute_stats"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", 8)
    # Tests run locally, where no shared checkpoint folder is configured.
    if not s.conf.get("spark.checkpoint.dir", None):
        path = str(tmp_path_factory.mktemp("checkpoints"))
        s.conf.set("spark.checkpoint.dir", path)
        s.sparkContext.setCheckpointDir(path)
    yield s


def duck(base_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """Comparable form of one value: floats to 6 places, dates as text, lists as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same_bag(spark_rows: list[tuple], sql_rows: list[tuple]) -> bool:
    return spark_rows == sorted((tuple(norm(x) for x in r) for r in sql_rows), key=repr)
