"""Fixture rules: match normalisation, minutes, standings, Elo, timelines."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.plans import football as FB

FIXTURES = ("match_id bigint, competition string, num int, round string, date string, time string, "
            "group_name string, team1 string, team2 string, "
            "score struct<ft: array<int>, ht: array<int>, et: array<int>, p: array<int>>, "
            "goals1 array<struct<name: string, minute: string, penalty: boolean, owngoal: boolean>>, "
            "goals2 array<struct<name: string, minute: string, penalty: boolean, owngoal: boolean>>")


def g(name, minute, pen=False, own=False):
    return (name, minute, pen, own)


def fixtures(spark):
    # Made-up competition with two groups' worth of teams.
    return spark.createDataFrame([
        (1, "Cup", 1, "Matchday 1", "2026-08-01", "10:00", "Group A", "A", "B", ([2, 0], [1, 0], None, None),
         [g("x", "10"), g("y", "45+2", pen=True)], []),
        (2, "Cup", 2, "Matchday 1", "Sun Aug 02 2026", None, "Group A", "C", "D", ([1, 1], [0, 0], None, None),
         [g("z", "90+5")], [g("w", "??", own=True)]),
        (3, "Cup", 3, "Final", "2026-08-10", "20:00", None, "A", "C", ([1, 1], [0, 0], [1, 1], [3, 4]), [], []),
        (4, "Cup", 4, "Matchday 2", "2026-08-31", None, "Group A", "A", "D", None, None, None),
        (5, "Cup", 5, "Semi-final", "2026-09-05", None, None, "W1", "W2", None, None, None),
    ], FIXTURES)


def test_minutes(spark):
    df = spark.createDataFrame([("45+2",), ("90",), ("??",), ("",), (None,)], "m string")
    assert [r[0] for r in df.select(FB.minute_added(F.col("m"))).collect()] == [47, 90, None, None, None]
    assert [r[0] for r in df.select(FB.minute_base(F.col("m"))).collect()] == [45, 90, 90, 0, 0]


def test_normalize_status_and_winner(spark):
    m = {r["match_id"]: r for r in FB.normalize_matches(fixtures(spark)).collect()}
    assert m[2]["match_date"].isoformat() == "2026-08-02"
    assert m[3]["winner"] == "C" and m[3]["went_extra"] and m[3]["shootout"]
    assert m[1]["winner"] is None
    assert m[4]["status"] == "today" and m[5]["status"] == "scheduled" and m[5]["placeholder"]


def test_standings_list_teams_without_finished_matches(spark):
    st = {r["team"]: r for r in FB.standings(FB.normalize_matches(fixtures(spark))).collect()}
    assert set(st) == {"A", "B", "C", "D"}
    assert st["A"]["points"] == 3 and st["A"]["position"] == 1 and st["D"]["played"] == 1


def test_scorers_credit_own_goals_to_the_other_side(spark):
    sc = {(r["player"], r["team"]): r for r in FB.scorers(FB.normalize_matches(fixtures(spark))).collect()}
    assert sc[("w", "C")]["own_goals"] == 1 and sc[("w", "C")]["goals"] == 0
    assert sc[("w", "C")]["latest_minute"] == 999
    assert sc[("y", "A")]["penalties"] == 1 and sc[("y", "A")]["latest_minute"] == 47


def test_elo_is_zero_sum(spark):
    r = FB.elo(FB.normalize_matches(fixtures(spark))).collect()
    assert abs(sum(x["rating"] for x in r) - 1500 * len(r)) < 1e-6
    by = {x["team"]: x for x in r}
    assert by["A"]["matches"] == 2 and by["A"]["rating"] > 1500


def test_timeline_counts_goals_by_minute(spark):
    t = {(r["match_id"], r["t"]): (r["goals1"], r["goals2"])
         for r in FB.timeline(FB.normalize_matches(fixtures(spark))).collect()}
    assert t[(1, 10)] == (1, 0) and t[(1, 45)] == (2, 0) and t[(2, 90)] == (1, 1) and (3, 0) not in t


def test_lineup_selection(spark):
    # Made-up records, scorers and squads for the test.
    rec = spark.createDataFrame([("C", "A", 3, 0.33, 2, 1), ("C", "B", 3, 1.0, 1, 3), ("C", "D", 1, 0.0, 1, 0)],
                                "competition string, team string, played int, conceded_per_match double, "
                                "clean_sheets int, goals_against int")
    sc = spark.createDataFrame([("C", "a9", "A", 3, 1), ("C", "b8", "B", 2, 2), ("C", "a8", "A", 1, 3),
                                ("C", "b10", "B", 1, 4)],
                               "competition string, player string, team string, goals int, rank int")
    sq = spark.createDataFrame([("C", "A", "a1", "GK", 1), ("C", "A", "a2", "DF", 2), ("C", "A", "a3", "DF", 3),
                                ("C", "A", "a8", "MF", 8), ("C", "A", "a9", "FW", 9), ("C", "B", "b1", "GK", 1),
                                ("C", "B", "b2", "DF", 2), ("C", "B", "b8", "MF", 8), ("C", "B", "b10", "MF", 10),
                                ("C", "D", "d1", "GK", 1)],
                               "competition string, team string, player string, position string, listed int")
    out = {(r["role"], r["pick"]): r["player"] for r in FB.select_lineup(rec, sc, sq, strikers=2).collect()}
    assert out[("keeper", 1)] == "a1" and out[("keeper_list", 2)] == "b1" and ("keeper_list", 3) not in out
    assert out[("defender", 1)] == "a2" and out[("defender", 2)] == "b2"
    assert out[("striker", 1)] == "a9" and out[("striker", 2)] == "b8"
    assert out[("midfielder", 1)] == "a8" and out[("midfielder", 2)] == "b10"
