"""United series, revisions, pollster effects, player profiles and state totals against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from tests.conftest import duck, rows_of, same_bag
from vitrine.plans import players, pollsters, series
from vitrine.streaming import cities


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(series.all_series_table, series.ALL_SERIES_TABLE_SQL), (series.figure_revisions, series.FIGURE_REVISIONS_SQL),
                                     (series.institution_risk_panel, series.INSTITUTION_RISK_PANEL_SQL)], ids=["series", "revisions", "risk"])
def test_series_jobs_equal_reference_sql(spark, data_root, tables, job, sql):
    base = os.path.join(data_root, tables)
    assert same_bag(rows_of(job(spark, base)), duck(base, sql))


def test_revisions_compare_first_and_last_landing(spark):
    day = dt.date(2026, 1, 1)
    # Landing time and value of four figures; the third goes back to its first value.
    landed = {"a": [("1", 10.0), ("2", 12.0), ("2", 11.0)], "b": [("1", 0.0), ("3", -4.0)], "c": [("1", 5.0), ("2", 6.0), ("3", 5.0)],
              "d": [("1", -8.0), ("1", -9.0), ("2", -9.0)]}
    rows = [("t", s, "e", day, v, ts) for s, points in landed.items() for ts, v in points]
    got = series.revisions(spark.createDataFrame(rows, "source string, series string, entity string, date date, value double, _ingest_ts string"))
    assert {r["series"]: tuple(r)[4:] for r in got.collect()} == {"a": (2, 10.0, 12.0, 20.0), "b": (2, 0.0, -4.0, None), "d": (2, -8.0, -9.0, -12.5)}


POINTS = "source string, series string, entity string, date date, value double, _ingest_ts string"


def test_revisions_of_odd_rows(spark):
    day = dt.date(2026, 1, 1)
    # Made-up figures: no entity, no date, a landing without a time, repeated rows, and zeros of either sign.
    rows = [("t", "a", None, day, 1.0, "1"), ("t", "a", None, day, 3.0, "2"), ("t", "b", "e", None, 4.0, "1"), ("t", "b", "e", None, 2.0, "2"),
            ("t", "c", "e", day, 1.0, None), ("t", "c", "e", day, 2.0, "1"), ("t", "d", "e", day, -0.0, "1"), ("t", "d", "e", day, 0.0, "2"),
            ("t", "f", "e", day, -0.0, "1"), ("t", "f", "e", day, 7.0, "2"), ("t", "g", "e", day, 5.0, "1")]
    got = series.revisions(spark.createDataFrame(rows * 3, POINTS)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [("a", None, day, 2, 1.0, 3.0, 200.0), ("b", "e", None, 2, 4.0, 2.0, -50.0),
                                                 ("c", "e", day, 1, 1.0, 2.0, 100.0), ("f", "e", day, 2, 0.0, 7.0, None)]
    assert series.revisions(spark.createDataFrame([], POINTS)).count() == 0


def test_revisions_shuffle_one_value_per_landing(spark):
    points = spark.createDataFrame([("t", "a", "e", dt.date(2026, 1, 1), 1.0, "1")], POINTS)
    plan = series.revisions(points)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = [line for line in plan.splitlines() if "functions=[partial_" in line][-1]
    assert "partial_max" in before_shuffle and "partial_min" not in before_shuffle, plan
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_house_effects_equal_pairwise_comparison(spark):
    rng = random.Random(3)
    rows = [("BR", "presidente", rng.choice(["A", " A ", "B", "C"]), dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(300)), rng.choice("XY"),
             rng.randrange(1000) / 10, rng.choice([1, 1, 1, 2])) for _ in range(150)]
    got = pollsters.house_effects(spark.createDataFrame(
        rows, "uf string, cargo string, instituto string, field_end date, candidate string, pct double, round int"))
    leans = defaultdict(list)
    first = [(r[2].strip(), r[3], r[4], r[5]) for r in rows if r[6] == 1]
    for firm, day, candidate, pct in first:
        others = [p for f, d, c, p in first if f != firm and c == candidate and 0 <= (day - d).days < 90]
        if others:
            leans[firm, candidate].append((pct - sum(others) / len(others), day))
    want = {k: (len(v), round(sum(x for x, _ in v) / len(v), 9), max(d for _, d in v)) for k, v in leans.items()}
    assert {(r["firm"], r["candidate"]): (r["n"], round(r["lean"], 9), r["last_date"]) for r in got.collect()} == want


def test_players_are_measured_within_their_position(spark):
    event = "match_id long, period int, team string, player string, type string, shot_outcome string, pass_outcome string"
    # Made-up events: match, period, team, player, type, outcomes.
    rows = [(1, 1, "ÁGUIA", "Zé", "Pass", None, None)] * 4 + [(1, 1, "ÁGUIA", "Zé", "Pass", None, "Out"), (1, 5, "ÁGUIA", "Zé", "Pass", None, None),
            (1, 2, "Leão", "Rui", "Pass", None, None), (1, 2, "Leão", "Rui", "Shot", "Goal", None), (1, 2, "Leão", "New", "Pressure", None, None),
            (1, 2, "Leão", None, "Pass", None, None), (9, 1, "Leão", "Rui", "Shot", "Goal", None)]
    fixtures = spark.createDataFrame([(1, "Cup", "Águia", "Leão")], "match_id long, competition string, team1 string, team2 string")
    squads = spark.createDataFrame([(1, "Cup", "Águia", [(" ze ", " mf"), ("Zé", "GK")]), (2, "Cup", "Leão", [("RUI", "MF"), (None, "DF"), ("x", None)])],
                                   "squad_id long, competition string, team string, players array<struct<name: string, pos: string>>")
    got = {r["player"]: tuple(r) for r in players.position_profiles(spark.createDataFrame(rows, event), fixtures, squads).collect()}
    assert got == {"Zé": ("Cup", "Águia", "Zé", True, "MF", 0, 4, 0, 0.0, 1.0, None), "Rui": ("Cup", "Leão", "Rui", True, "MF", 1, 1, 0, 1.0, 0.25, None),
                   "New": ("Cup", "Leão", "New", False, "FW", 0, 0, 1, None, None, 1.0)}


def test_state_totals_follow_corrections_in_any_order(spark, tmp_path):
    rng, store = random.Random(5), str(tmp_path / "store")
    batches = [[(202601 + rng.randrange(3), rng.randrange(6), "x", rng.choice(["BAHIA", "ACRE", "EXTERIOR"]), "", float(rng.randrange(100)), None,
                 1.0, 1.0, str(rng.randrange(10**6))) for _ in range(8)] for _ in range(5)]
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, cities.ROWS)
        cities.add_cities(batch, i, store)
        if i == 2:  # as after a restart that repeats the batch
            cities.add_cities(batch, i, store)
        so_far = cities.state_totals(spark.createDataFrame(sum(batches[:i + 1], []), cities.ROWS))
        assert rows_of(cities.read_state_totals(spark, store)) == rows_of(so_far)


def test_state_totals_stream_equals_the_whole_table(spark, sf01):
    whole = cities.state_totals(spark.read.schema(cities.ROWS).parquet(os.path.join(sf01, "city_payments.parquet")))
    assert rows_of(cities.state_payments_stream(spark, sf01)) == rows_of(whole)
