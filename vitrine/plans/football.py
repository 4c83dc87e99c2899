"""Cup competition jobs over fixtures: match rows, records, tables, scorers and ratings.

Every job takes many competitions at once and groups by ``competition``.
Fixture rows are one per match; goal lists are arrays inside the row, so
per-match work (score timelines, goal minutes) is a row-local expression
with no shuffle.  Aggregations group by competition and team.

Elo ratings are order dependent inside a competition (each match changes
the ratings the next one reads), so that one job replays each competition's
finished matches in a grouped pandas function; the group is one
competition's fixture list, whose size is fixed by the competition format.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.operators.core import add_rank
from vitrine.sources.tables import read_table

AS_OF = "2026-08-31"

# Placeholder team codes: winner / loser of match n, group position.
PLACEHOLDER = r"^[WL]\d+$|^[12][A-Z]$"

# Tournament phases in order; group rounds are named 'Matchday n'.
PHASES = ["group", "Quarter-final", "Semi-final", "Match for third place", "Final"]

ELO_START = 1500.0
ELO_K = 40.0


def is_placeholder(team: Column) -> Column:
    return F.coalesce(team.rlike(PLACEHOLDER), F.lit(False))


def match_date(text: Column) -> Column:
    """ISO date, else ``Www Mmm dd yyyy`` with the weekday ignored."""
    t = F.trim(text)
    long_form = F.regexp_extract(t, r"^[A-Za-z]{3}\s+([A-Za-z]{3}\s+\d{1,2}\s+\d{4})$", 1)
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(long_form != "", F.try_to_date(F.regexp_replace(long_form, r"\s+", " "), "MMM d yyyy")))


def _side_winner(a: Column, b: Column, t1: Column, t2: Column) -> Column:
    return F.when(a > b, t1).when(b > a, t2)


def normalize_matches(fixtures: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per fixture with status, placeholder flag, final score and knockout winner."""
    s = F.col("score")
    final = F.coalesce(s["ft"], s["et"])
    ft1, ft2 = F.get(s["ft"], 0), F.get(s["ft"], 1)
    et1, et2 = F.get(s["et"], 0), F.get(s["et"], 1)
    p1, p2 = F.get(s["p"], 0), F.get(s["p"], 1)
    t1, t2 = F.col("team1"), F.col("team2")
    d = match_date(F.col("date"))
    status = (F.when(s.isNotNull(), F.lit("finished"))
              .when(d == F.lit(as_of).cast("date"), F.lit("today"))
              .otherwise(F.lit("scheduled")))
    knockout_winner = F.coalesce(_side_winner(ft1, ft2, t1, t2), _side_winner(et1, et2, t1, t2),
                                 _side_winner(p1, p2, t1, t2), t1)
    return fixtures.select(
        "match_id", "competition", "num", "round",
        d.alias("match_date"),
        status.alias("status"),
        (is_placeholder(t1) | is_placeholder(t2)).alias("placeholder"),
        "team1", "team2",
        F.get(final, 0).alias("goals1"), F.get(final, 1).alias("goals2"),
        F.when(s.isNotNull() & F.col("group_name").isNull(), knockout_winner).alias("winner"),
        F.coalesce(s["et"].isNotNull(), F.lit(False)).alias("went_extra"),
        F.coalesce(s["p"].isNotNull(), F.lit(False)).alias("shootout"),
        # Kept for the jobs below; dropped from the public projection.
        F.col("group_name"), F.col("time"), ft1.alias("ft1"), ft2.alias("ft2"),
        F.col("goals1").alias("goal_list1"), F.col("goals2").alias("goal_list2"))


MATCH_COLUMNS = ["match_id", "competition", "num", "round", "match_date", "status", "placeholder",
                 "team1", "team2", "goals1", "goals2", "winner", "went_extra", "shootout"]


def matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_matches(read_table(spark, base_dir, "fixtures"))


def match_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches(spark, base_dir).select(*MATCH_COLUMNS)


def _team_rows(m: DataFrame) -> DataFrame:
    """Two rows per match, one per side: team, goals for and against, full-time outcome."""
    sides = F.array(
        F.struct(F.col("team1").alias("team"), F.col("goals1").alias("gf"), F.col("goals2").alias("ga"),
                 F.col("ft1").alias("ftf"), F.col("ft2").alias("fta")),
        F.struct(F.col("team2").alias("team"), F.col("goals2").alias("gf"), F.col("goals1").alias("ga"),
                 F.col("ft2").alias("ftf"), F.col("ft1").alias("fta")))
    return m.select("competition", "group_name", "match_id", "status", F.inline(sides))


def _record_aggs() -> list[Column]:
    fin = F.col("status") == "finished"
    return [
        F.count_if(fin).cast("int").alias("played"),
        F.count_if(fin & (F.col("ftf") > F.col("fta"))).cast("int").alias("won"),
        F.count_if(fin & (F.col("ftf") == F.col("fta"))).cast("int").alias("drawn"),
        F.count_if(fin & (F.col("ftf") < F.col("fta"))).cast("int").alias("lost"),
        F.coalesce(F.sum(F.when(fin, F.col("gf"))), F.lit(0)).cast("int").alias("goals_for"),
        F.coalesce(F.sum(F.when(fin, F.col("ga"))), F.lit(0)).cast("int").alias("goals_against"),
        F.count_if(fin & (F.col("ga") == 0)).cast("int").alias("clean_sheets"),
    ]


def records(m: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and clean sheets per (competition, team)."""
    rows = _team_rows(m.filter(F.col("status") == "finished"))
    agg = rows.groupBy("competition", "team").agg(*_record_aggs())
    return agg.select(
        "competition", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        round_half_away(F.col("goals_against") / F.col("played").cast("double"), 2).alias("conceded_per_match"),
        "clean_sheets")


def team_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(matches(spark, base_dir))


def standings(m: DataFrame, points: tuple[int, int, int] = (3, 1, 0), qualify: int = 3) -> DataFrame:
    """Group tables: every team named in a group, ordered by points, difference, goals, name."""
    rows = _team_rows(m.filter(F.col("group_name").isNotNull()))
    agg = rows.groupBy("competition", "group_name", "team").agg(*_record_aggs())
    win, draw, loss = points
    table = agg.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", (F.col("won") * win + F.col("drawn") * draw + F.col("lost") * loss).cast("int"))
    w = Window.partitionBy("competition", "group_name").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc())
    ranked = table.withColumn("position", F.row_number().over(w))
    return ranked.select("competition", "group_name", "team", "position", "played", "won", "drawn", "lost",
                         "goals_for", "goals_against", "goal_diff", "points",
                         (F.col("position") <= qualify).alias("qualified"))


def group_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return standings(matches(spark, base_dir))


def minute_added(text: Column) -> Column:
    """'b+e' → b + e; a plain number → itself; anything else null."""
    t = F.trim(text)
    plus = r"^(\d+)\s*\+\s*(\d+)$"
    return (F.when(t.rlike(plus), F.regexp_extract(t, plus, 1).cast("int") + F.regexp_extract(t, plus, 2).cast("int"))
            .when(t.rlike(r"^\d+$"), t.cast("int")))


def minute_base(text: Column) -> Column:
    """'b+e' → b; a plain number → itself; missing or blank → 0; anything else 90."""
    t = F.trim(text)
    plus = r"^(\d+)\s*\+\s*(\d+)$"
    return (F.when(t.isNull() | (t == ""), F.lit(0))
            .when(t.rlike(plus), F.regexp_extract(t, plus, 1).cast("int"))
            .when(t.rlike(r"^\d+$"), t.cast("int"))
            .otherwise(F.lit(90)))


def goal_rows(m: DataFrame) -> DataFrame:
    """Every goal-list element of finished matches, credited to the scorer's team.

    Own goals sit in the list of the side that benefits and belong to the
    other side's player.
    """
    fin = m.filter(F.col("status") == "finished")
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("team1").alias("listed_for"), F.col("team2").alias("other"),
                 F.col("goal_list1").alias("goals")),
        F.struct(F.lit(2).alias("side"), F.col("team2").alias("listed_for"), F.col("team1").alias("other"),
                 F.col("goal_list2").alias("goals")))
    per_side = fin.select("competition", "match_id", "num", F.inline(sides))
    g = per_side.select("competition", "match_id", "num", "side", "listed_for", "other",
                        F.explode("goals").alias("g"))
    own = F.coalesce(F.col("g.owngoal"), F.lit(False))
    return g.select(
        "competition", "match_id", "num", "side", "listed_for",
        F.col("g.name").alias("player"),
        F.when(own, F.col("other")).otherwise(F.col("listed_for")).alias("team"),
        own.alias("own_goal"),
        F.coalesce(F.col("g.penalty"), F.lit(False)).alias("penalty"),
        minute_added(F.col("g.minute")).alias("minute"),
        F.col("g.minute").alias("minute_text"))


def scorers(m: DataFrame) -> DataFrame:
    """Goals, penalties, own goals and latest minute per (competition, player, team), ranked."""
    g = goal_rows(m)
    scored = ~F.col("own_goal")
    agg = g.groupBy("competition", "player", "team").agg(
        F.count_if(scored).cast("int").alias("goals"),
        F.count_if(scored & F.col("penalty")).cast("int").alias("penalties"),
        F.count_if(F.col("own_goal")).cast("int").alias("own_goals"),
        F.coalesce(F.max(F.when(scored, F.col("minute"))), F.lit(999)).cast("int").alias("latest_minute"))
    return add_rank(agg, [F.col("goals").desc(), F.col("penalties").asc(), F.col("latest_minute").asc(),
                          F.col("player").asc_nulls_last(), F.col("team").asc_nulls_last()],
                    keys=["competition"]).withColumn("rank", F.col("rank").cast("int"))


def top_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorers(matches(spark, base_dir))


def scoring(m: DataFrame) -> DataFrame:
    """Goals per competition: totals, mean, halves and fifteen-minute bins."""
    fin = m.filter(F.col("status") == "finished")
    totals = fin.groupBy("competition").agg(
        F.count(F.lit(1)).cast("int").alias("matches"),
        F.coalesce(F.sum(F.col("goals1") + F.col("goals2")), F.lit(0)).cast("int").alias("goals"))
    g = goal_rows(m).filter(~F.col("own_goal") & F.col("minute").isNotNull())
    b = F.floor(F.least(F.greatest(F.col("minute"), F.lit(0)), F.lit(120)) / 15)
    b = F.least(b, F.lit(8))
    splits = g.groupBy("competition").agg(
        F.count_if(F.col("minute") <= 45).alias("first_half"),
        F.count_if(F.col("minute").between(46, 90)).alias("second_half"),
        F.count_if(F.col("minute") > 90).alias("extra"),
        *[F.count_if(b == i).alias(f"bin_{i}") for i in range(9)])
    out = totals.join(splits, "competition", "left")
    counts = ["first_half", "second_half", "extra"] + [f"bin_{i}" for i in range(9)]
    return out.select(
        "competition", "matches", "goals",
        round_half_away(F.col("goals") / F.col("matches").cast("double"), 2).alias("mean"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts])


def scoring_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring(matches(spark, base_dir))


def phase_of(round_name: Column) -> Column:
    r = F.trim(round_name)
    return F.when(r.startswith("Matchday"), F.lit("group")).when(r.isin(*PHASES[1:]), r)


def progress(m: DataFrame) -> DataFrame:
    """Finished and scheduled matches per phase, the current phase and its next match."""
    order = F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("phase"))
    rows = m.withColumn("phase", phase_of(F.col("round"))).filter(F.col("phase").isNotNull())
    fin = F.col("status") == "finished"
    per = rows.groupBy("competition", "phase").agg(
        F.count(F.lit(1)).cast("int").alias("total"),
        F.count_if(fin).cast("int").alias("finished"),
        F.min_by(F.when(~fin, F.col("match_id")),
                 F.when(~fin, F.struct(F.col("match_date").isNull(), F.col("match_date"), F.col("num"),
                                       F.col("match_id")))).alias("_next"))
    per = per.withColumn("scheduled", F.col("total") - F.col("finished")).withColumn("_order", order)
    first_open = F.min(F.when(F.col("scheduled") > 0, F.col("_order"))).over(Window.partitionBy("competition"))
    current = F.coalesce(F.col("_order") == first_open, F.lit(False))
    return per.select(
        "competition", "phase", "total", "finished", "scheduled",
        round_half_away(F.col("finished") / F.col("total").cast("double") * 100.0, 1).alias("pct"),
        current.alias("current"),
        F.when(current, F.col("_next")).cast("bigint").alias("next_match_id"))


def stage_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress(matches(spark, base_dir))


ELO_SCHEMA = "competition string, team string, rating double, matches int"


def _replay_elo(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one competition's matches in order (already sorted) with margin-weighted Elo."""
    ratings: dict[str, float] = {}
    played: dict[str, int] = {}
    pdf = pdf.sort_values(["_d_null", "match_date", "_t_set", "time", "num", "match_id"], kind="mergesort")
    for a, b, ga, gb in zip(pdf["team1"], pdf["team2"], pdf["ft1"], pdf["ft2"]):
        ra, rb = ratings.get(a, ELO_START), ratings.get(b, ELO_START)
        d = max(-400.0, min(400.0, rb - ra))
        expected = 1.0 / (1.0 + math.pow(10.0, d / 400.0))
        score = 1.0 if ga > gb else 0.5 if ga == gb else 0.0
        margin = abs(int(ga) - int(gb))
        k = ELO_K * (1.0 if margin <= 1 else 1.25 if margin == 2 else 1.5)
        change = k * (score - expected)
        ratings[a] = ra + change
        ratings[b] = rb - change
        played[a] = played.get(a, 0) + 1
        played[b] = played.get(b, 0) + 1
    comp = pdf["competition"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"competition": [comp] * len(ratings), "team": list(ratings),
                         "rating": [ratings[t] for t in ratings], "matches": [played[t] for t in ratings]})


def elo(m: DataFrame) -> DataFrame:
    """Elo rating per (competition, team) after replaying finished matches in order."""
    fin = m.filter((F.col("status") == "finished") & ~F.col("placeholder")
                   & F.col("ft1").isNotNull() & F.col("ft2").isNotNull())
    slim = fin.select("competition", "match_id", "num", "team1", "team2", "ft1", "ft2",
                      F.col("match_date").isNull().alias("_d_null"), "match_date",
                      F.col("time").isNotNull().alias("_t_set"), "time")
    rated = slim.groupBy("competition").applyInPandas(_replay_elo, ELO_SCHEMA)
    return add_rank(rated, [F.col("rating").desc(), F.col("team").asc()], keys=["competition"]).withColumn(
        "rank", F.col("rank").cast("int"))


def elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo(matches(spark, base_dir))


def softmax_chances(ratings: DataFrame, temperature: float = 180.0) -> DataFrame:
    """Title chance per team: softmax of ratings at ``temperature``, in percent."""
    w = Window.partitionBy("competition")
    shifted = F.exp((F.col("rating") - F.max("rating").over(w)) / temperature)
    out = ratings.withColumn("_e", shifted).withColumn("_z", F.sum("_e").over(w))
    return out.select("competition", "team", "rating",
                      round_half_away(F.col("_e") / F.col("_z") * 100.0, 2).alias("chance"), "rank")


def title_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    return softmax_chances(elo_ratings(spark, base_dir))


def participants(fixtures: DataFrame) -> DataFrame:
    """Distinct real team names per competition, placeholders and blanks excluded."""
    names = fixtures.select("competition", F.explode(F.array("team1", "team2")).alias("team"))
    real = names.filter(F.col("team").isNotNull() & (F.trim("team") != "") & ~is_placeholder(F.col("team")))
    distinct = real.distinct()
    return distinct.groupBy("competition").agg(
        F.count(F.lit(1)).cast("int").alias("n_teams"),
        F.array_sort(F.collect_list("team")).alias("teams"))


def competition_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    return participants(read_table(spark, base_dir, "fixtures"))


COMPARISON_METRICS = ["goals_per_match", "goals_per_team_match", "draw_share", "extra_time_share",
                      "penalty_goal_share", "own_goal_share"]


def comparison(m: DataFrame) -> DataFrame:
    """Scoring and result metrics per competition against the pooled value of all competitions."""
    fin = m.filter(F.col("status") == "finished")
    per_match = fin.select(
        "competition",
        (F.col("goals1") + F.col("goals2")).alias("goals"),
        (F.col("ft1") == F.col("ft2")).alias("draw"),
        F.col("went_extra"),
        F.concat(F.coalesce("goal_list1", F.array()), F.coalesce("goal_list2", F.array())).alias("gl"))
    per_match = per_match.select(
        "competition", "goals", "draw", "went_extra",
        F.size("gl").alias("listed"),
        F.size(F.filter("gl", lambda g: F.coalesce(g["penalty"], F.lit(False)))).alias("pens"),
        F.size(F.filter("gl", lambda g: F.coalesce(g["owngoal"], F.lit(False)))).alias("owns"))
    sums = per_match.rollup("competition").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("matches"), F.sum("goals").alias("goals"),
        F.count_if(F.col("draw")).alias("draws"), F.count_if(F.col("went_extra")).alias("extra"),
        F.sum("listed").alias("listed"), F.sum("pens").alias("pens"), F.sum("owns").alias("owns"))
    n = F.col("matches").cast("double")
    listed = F.col("listed").cast("double")
    values = sums.select(
        "competition", "_gid",
        F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), round_half_away(expr, 2).alias("value"))
                           for name, expr in [
                               ("goals_per_match", F.col("goals") / n),
                               ("goals_per_team_match", F.col("goals") / (2 * n)),
                               ("draw_share", F.col("draws") / n * 100.0),
                               ("extra_time_share", F.col("extra") / n * 100.0),
                               ("penalty_goal_share", F.when(listed > 0, F.col("pens") / listed * 100.0)),
                               ("own_goal_share", F.when(listed > 0, F.col("owns") / listed * 100.0))]])))
    per_comp = values.filter(F.col("_gid") == 0).drop("_gid")
    pooled = values.filter(F.col("_gid") == 1).select("metric", F.col("value").alias("pooled"))
    out = per_comp.join(pooled, "metric")
    return out.select("competition", "metric", "value", "pooled",
                      round_half_away(F.col("value") - F.col("pooled"), 2).alias("delta"),
                      (F.col("value").isNull() & F.col("pooled").isNotNull()).alias("one_sided"))


def competition_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparison(matches(spark, base_dir))


def superlatives(m: DataFrame) -> DataFrame:
    """Biggest win, best attack, best defence, top scorer and perfect records per competition."""
    fin = m.filter((F.col("status") == "finished") & F.col("ft1").isNotNull())
    margin = F.abs(F.col("ft1") - F.col("ft2"))
    biggest = fin.filter(margin > 0).groupBy("competition").agg(F.min_by(
        F.struct(F.when(F.col("ft1") > F.col("ft2"), F.col("team1")).otherwise(F.col("team2")).alias("subject"),
                 margin.cast("double").alias("value")),
        F.struct(-margin, -(F.col("ft1") + F.col("ft2")), F.col("num"), F.col("match_id"))).alias("h"))
    biggest = biggest.select("competition", F.lit("biggest_win").alias("highlight"), "h.subject", "h.value")
    rec = records(m)
    attack = rec.groupBy("competition").agg(F.min_by(
        F.struct(F.col("team").alias("subject"), F.col("goals_for").cast("double").alias("value")),
        F.struct(-F.col("goals_for"), F.col("team"))).alias("h"))
    attack = attack.select("competition", F.lit("best_attack").alias("highlight"), "h.subject", "h.value")
    defence = rec.filter(F.col("played") >= 3).groupBy("competition").agg(F.min_by(
        F.struct(F.col("team").alias("subject"), F.col("conceded_per_match").alias("value")),
        F.struct(F.col("conceded_per_match"), -F.col("clean_sheets"), F.col("team"))).alias("h"))
    defence = defence.select("competition", F.lit("best_defence").alias("highlight"), "h.subject", "h.value")
    top = scorers(m).filter(F.col("rank") == 1).select(
        "competition", F.lit("top_scorer").alias("highlight"), F.col("player").alias("subject"),
        F.col("goals").cast("double").alias("value"))
    perfect = rec.filter((F.col("played") >= 3) & (F.col("won") == F.col("played"))).select(
        "competition", F.lit("perfect_record").alias("highlight"), F.col("team").alias("subject"),
        F.col("played").cast("double").alias("value"))
    return biggest.unionByName(attack).unionByName(defence).unionByName(top).unionByName(perfect)


def tournament_superlatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return superlatives(matches(spark, base_dir))


def timeline(m: DataFrame, step: int = 5, end: int = 90) -> DataFrame:
    """Cumulative score every ``step`` minutes per finished match with goals.

    Each match's goal lists live in its own row, so the grid is a row-local
    ``explode`` with no shuffle.
    """
    fin = m.filter((F.col("status") == "finished")
                   & ((F.size(F.coalesce("goal_list1", F.array())) + F.size(F.coalesce("goal_list2", F.array()))) > 0))
    mins1 = F.transform(F.coalesce("goal_list1", F.array()), lambda g: minute_base(g["minute"]))
    mins2 = F.transform(F.coalesce("goal_list2", F.array()), lambda g: minute_base(g["minute"]))
    grid = fin.select("match_id", mins1.alias("m1"), mins2.alias("m2"),
                      F.explode(F.sequence(F.lit(0), F.lit(end), F.lit(step))).alias("t"))
    return grid.select(
        "match_id", F.col("t").cast("int").alias("t"),
        F.size(F.filter("m1", lambda x: x <= F.col("t"))).cast("int").alias("goals1"),
        F.size(F.filter("m2", lambda x: x <= F.col("t"))).cast("int").alias("goals2"))


def goal_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline(matches(spark, base_dir))


# Reference SQL (DuckDB) for team records.
TEAM_RECORDS_SQL = """
WITH m AS (
  SELECT competition, team1, team2, COALESCE(score.ft, score.et) AS fin, score.ft AS ft
  FROM fixtures WHERE score IS NOT NULL),
s AS (
  SELECT competition, team1 AS team, fin[1] AS gf, fin[2] AS ga, ft[1] AS ftf, ft[2] AS fta FROM m
  UNION ALL
  SELECT competition, team2 AS team, fin[2] AS gf, fin[1] AS ga, ft[2] AS ftf, ft[1] AS fta FROM m),
a AS (
  SELECT competition, team, CAST(COUNT(*) AS INTEGER) AS played,
         CAST(COUNT(*) FILTER (WHERE ftf > fta) AS INTEGER) AS won,
         CAST(COUNT(*) FILTER (WHERE ftf = fta) AS INTEGER) AS drawn,
         CAST(COUNT(*) FILTER (WHERE ftf < fta) AS INTEGER) AS lost,
         CAST(COALESCE(SUM(gf), 0) AS INTEGER) AS goals_for,
         CAST(COALESCE(SUM(ga), 0) AS INTEGER) AS goals_against,
         CAST(COUNT(*) FILTER (WHERE ga = 0) AS INTEGER) AS clean_sheets
  FROM s GROUP BY competition, team)
SELECT competition, team, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_diff,
       ROUND(goals_against / CAST(played AS DOUBLE), 2) AS conceded_per_match, clean_sheets
FROM a
"""

# Reference SQL (DuckDB) for the distinct real teams per competition.
COMPETITION_PARTICIPANTS_SQL = """
WITH n AS (SELECT competition, team1 AS team FROM fixtures UNION SELECT competition, team2 FROM fixtures)
SELECT competition, CAST(COUNT(*) AS INTEGER) AS n_teams, list_sort(list(team)) AS teams
FROM n
WHERE team IS NOT NULL AND trim(team) <> '' AND NOT regexp_matches(team, '^[WL]\\d+$|^[12][A-Z]$')
GROUP BY competition
"""


# ---------------------------------------------------------------- predictions

def score_predictions(picks: DataFrame, m: DataFrame) -> DataFrame:
    """Points per user: 3 for the exact full-time score, 1 for the right outcome, else 0.

    ``picks`` has (user, match_id, pick1, pick2).  Only finished matches
    count; a user's total is a plain grouped sum.
    """
    fin = m.filter((F.col("status") == "finished") & F.col("ft1").isNotNull()).select("match_id", "ft1", "ft2")
    j = picks.join(fin, "match_id")
    exact = (F.col("pick1") == F.col("ft1")) & (F.col("pick2") == F.col("ft2"))
    outcome = F.signum(F.col("pick1") - F.col("pick2")) == F.signum(F.col("ft1") - F.col("ft2"))
    scored = j.withColumn("points", F.when(exact, 3).when(outcome, 1).otherwise(0))
    return scored.groupBy("user").agg(
        F.sum("points").cast("int").alias("points"),
        F.count(F.lit(1)).cast("int").alias("scored_picks"),
        F.count_if(exact).cast("int").alias("exact"),
        F.count_if(~exact & outcome).cast("int").alias("outcome_only"))


# ---------------------------------------------------------------- two feeds

def team_key(team: Column) -> Column:
    """Accent-, case- and punctuation-free team name for matching across feeds."""
    from vitrine.functions.text import slug
    return slug(team)


def reconcile_feeds(a: DataFrame, b: DataFrame, max_days: int = 1) -> DataFrame:
    """Match fixtures of two feeds on the team pair in either order and a date within ``max_days``.

    Each feed has (id, team1, team2, match_date).  A pair of rows is a match
    when both pick each other as the closest date (ties by smaller id), so a
    rematch never pairs twice.  Unmatched rows of both feeds are kept; so are
    fixtures whose teams are still placeholders, which name no pair yet.
    """
    def keyed(df: DataFrame, p: str) -> DataFrame:
        k1, k2 = team_key(F.col("team1")), team_key(F.col("team2"))
        known = ~(is_placeholder(F.col("team1")) | is_placeholder(F.col("team2")))
        return df.select(F.col("id").alias(f"{p}_id"), F.col("team1").alias(f"{p}_team1"),
                         F.col("team2").alias(f"{p}_team2"), F.col("match_date").alias(f"{p}_date"),
                         F.when(known, F.least(k1, k2)).alias("_lo"), F.when(known, F.greatest(k1, k2)).alias("_hi"))
    ka, kb = keyed(a, "a"), keyed(b, "b")
    # Each row of one feed stands on every date it may match, so the date is part of the join key.
    near = F.explode(F.sequence(F.date_sub("b_date", max_days), F.date_add("b_date", max_days)))
    cand = ka.withColumn("_on", F.col("a_date")).join(kb.withColumn("_on", near), ["_lo", "_hi", "_on"])
    gap = F.abs(F.datediff("a_date", "b_date"))
    best_a = Window.partitionBy("a_id").orderBy(gap, F.col("b_id"))
    best_b = Window.partitionBy("b_id").orderBy(gap, F.col("a_id"))
    mutual = (cand.withColumn("_ra", F.row_number().over(best_a)).withColumn("_rb", F.row_number().over(best_b))
              .filter((F.col("_ra") == 1) & (F.col("_rb") == 1))
              .select("a_id", "b_id", gap.alias("day_gap")))
    out = (ka.drop("_lo", "_hi").join(mutual, "a_id", "full_outer")
           .join(kb.drop("_lo", "_hi"), "b_id", "full_outer"))
    return out.select("a_id", "b_id", "a_team1", "a_team2", "a_date", "b_team1", "b_team2", "b_date", "day_gap",
                      F.col("a_id").isNotNull().alias("in_a"), F.col("b_id").isNotNull().alias("in_b"))


# Reference SQL (DuckDB) for group tables.
GROUP_STANDINGS_SQL = """
WITH m AS (
  SELECT competition, group_name, team1, team2, score IS NOT NULL AS fin,
         COALESCE(score.ft, score.et) AS g, score.ft AS ft
  FROM fixtures WHERE group_name IS NOT NULL),
s AS (
  SELECT competition, group_name, team1 AS team, fin, g[1] AS gf, g[2] AS ga, ft[1] AS ftf, ft[2] AS fta FROM m
  UNION ALL
  SELECT competition, group_name, team2 AS team, fin, g[2] AS gf, g[1] AS ga, ft[2] AS ftf, ft[1] AS fta FROM m),
a AS (
  SELECT competition, group_name, team,
         CAST(COUNT(*) FILTER (WHERE fin) AS INTEGER) AS played,
         CAST(COUNT(*) FILTER (WHERE fin AND ftf > fta) AS INTEGER) AS won,
         CAST(COUNT(*) FILTER (WHERE fin AND ftf = fta) AS INTEGER) AS drawn,
         CAST(COUNT(*) FILTER (WHERE fin AND ftf < fta) AS INTEGER) AS lost,
         CAST(COALESCE(SUM(gf) FILTER (WHERE fin), 0) AS INTEGER) AS goals_for,
         CAST(COALESCE(SUM(ga) FILTER (WHERE fin), 0) AS INTEGER) AS goals_against
  FROM s GROUP BY competition, group_name, team),
b AS (SELECT *, goals_for - goals_against AS goal_diff, CAST(won * 3 + drawn AS INTEGER) AS points FROM a),
c AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY competition, group_name
                                    ORDER BY points DESC, goal_diff DESC, goals_for DESC, team ASC) AS INTEGER) AS position
  FROM b)
SELECT competition, group_name, team, position, played, won, drawn, lost, goals_for, goals_against, goal_diff,
       points, position <= 3 AS qualified
FROM c
"""


# ---------------------------------------------------------------- line-up

def select_lineup(records_df: DataFrame, scorers_df: DataFrame, squads: DataFrame, min_played: int = 2,
                  defenders: int = 4, strikers: int = 3, midfielders: int = 3, keepers_listed: int = 5) -> DataFrame:
    """A tournament team per competition from team records, scorers and squads.

    ``squads`` has (competition, team, player, position, listed) with
    position GK, DF, MF or FW and ``listed`` the squad order.  Teams with at
    least ``min_played`` games are ranked as defences (conceded per match,
    then more clean sheets, fewer goals against, name).  The keeper is the
    first-listed GK of the best defence, with the first-listed GKs of the top
    ``keepers_listed`` defences as the keeper list; defenders are the
    first-listed DF of each of the next best defences in order; strikers are
    the top scorers; midfielders are the best-scoring MF players not already
    picked, each by their own squad position.  Every pick is a row ranked
    inside its role; all groups are one competition's teams or players.
    """
    defences = records_df.filter(F.col("played") >= min_played).withColumn("_d", F.row_number().over(
        Window.partitionBy("competition").orderBy(F.col("conceded_per_match").asc(), F.col("clean_sheets").desc(),
                                                  F.col("goals_against").asc(), F.col("team").asc())))
    first_listed = squads.withColumn("_f", F.row_number().over(
        Window.partitionBy("competition", "team", "position").orderBy("listed", "player"))).filter(F.col("_f") == 1)
    gk = (defences.join(first_listed.filter(F.col("position") == "GK"), ["competition", "team"])
          .filter(F.col("_d") <= keepers_listed)
          .select("competition", F.lit("keeper_list").alias("role"), F.col("_d").alias("pick"), "player", "team"))
    keeper = gk.filter(F.col("pick") == F.lit(1)).withColumn("role", F.lit("keeper"))
    dfs = defences.join(first_listed.filter(F.col("position") == "DF"), ["competition", "team"])
    dfs = dfs.withColumn("pick", F.row_number().over(Window.partitionBy("competition").orderBy("_d"))).filter(
        F.col("pick") <= defenders).select("competition", F.lit("defender").alias("role"), "pick", "player", "team")
    fw = scorers_df.filter((F.col("goals") > 0) & (F.col("rank") <= strikers)).select(
        "competition", F.lit("striker").alias("role"), F.col("rank").alias("pick"), "player", "team")
    with_pos = scorers_df.filter(F.col("goals") > 0).join(
        squads.select("competition", "team", "player", "position"), ["competition", "team", "player"])
    taken = fw.select("competition", "team", "player")
    mf = (with_pos.filter(F.col("position") == "MF").join(taken, ["competition", "team", "player"], "left_anti")
          .withColumn("pick", F.row_number().over(Window.partitionBy("competition").orderBy("rank")))
          .filter(F.col("pick") <= midfielders)
          .select("competition", F.lit("midfielder").alias("role"), "pick", "player", "team"))
    out = keeper.unionByName(gk).unionByName(dfs).unionByName(fw).unionByName(mf)
    return out.withColumn("pick", F.col("pick").cast("int"))


def lineup_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each competition's team of the tournament, from its matches and squads."""
    m = matches(spark, base_dir)
    listed = read_table(spark, base_dir, "squads").select("competition", "team", F.posexplode("players").alias("listed", "p"))
    squads = listed.groupBy("competition", "team", F.col("p.name").alias("player")).agg(
        F.min("listed").alias("listed"), F.min_by("p.pos", F.struct("listed", "p.pos")).alias("position"))
    return select_lineup(records(m), scorers(m), squads)


# Reference SQL (DuckDB) pieces: the two minute readings of a goal-list element.
_MINUTE_ADDED_SQL = (
    "CASE WHEN regexp_full_match(trim({m}), '(\\d+)\\s*\\+\\s*(\\d+)') "
    "THEN CAST(regexp_extract(trim({m}), '^(\\d+)', 1) AS INTEGER) + CAST(regexp_extract(trim({m}), '(\\d+)$', 1) AS INTEGER) "
    "WHEN regexp_full_match(trim({m}), '\\d+') THEN CAST(trim({m}) AS INTEGER) END")
_MINUTE_BASE_SQL = (
    "CASE WHEN {m} IS NULL OR trim({m}) = '' THEN 0 "
    "WHEN regexp_full_match(trim({m}), '(\\d+)\\s*\\+\\s*(\\d+)') THEN CAST(regexp_extract(trim({m}), '^(\\d+)', 1) AS INTEGER) "
    "WHEN regexp_full_match(trim({m}), '\\d+') THEN CAST(trim({m}) AS INTEGER) ELSE 90 END")

# Reference SQL (DuckDB) for normalised match rows.
MATCH_NORMALIZE_SQL = r"""
WITH f AS (
  SELECT *, COALESCE(
    CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(date) AS DATE) END,
    CAST(try_strptime(regexp_replace(regexp_extract(trim(date), '^[A-Za-z]{3}\s+([A-Za-z]{3}\s+\d{1,2}\s+\d{4})$', 1),
                                     '\s+', ' ', 'g'), '%b %d %Y') AS DATE)) AS match_date
  FROM fixtures)
SELECT match_id, competition, num, round, match_date,
  CASE WHEN score IS NOT NULL THEN 'finished' WHEN match_date = DATE '2026-08-31' THEN 'today' ELSE 'scheduled' END
    AS status,
  COALESCE(regexp_matches(team1, '^[WL]\d+$|^[12][A-Z]$'), false)
    OR COALESCE(regexp_matches(team2, '^[WL]\d+$|^[12][A-Z]$'), false) AS placeholder,
  team1, team2,
  COALESCE(score.ft, score.et)[1] AS goals1, COALESCE(score.ft, score.et)[2] AS goals2,
  CASE WHEN score IS NOT NULL AND group_name IS NULL THEN COALESCE(
    CASE WHEN score.ft[1] > score.ft[2] THEN team1 WHEN score.ft[2] > score.ft[1] THEN team2 END,
    CASE WHEN score.et[1] > score.et[2] THEN team1 WHEN score.et[2] > score.et[1] THEN team2 END,
    CASE WHEN score.p[1] > score.p[2] THEN team1 WHEN score.p[2] > score.p[1] THEN team2 END,
    team1) END AS winner,
  COALESCE(score.et IS NOT NULL, false) AS went_extra, COALESCE(score.p IS NOT NULL, false) AS shootout
FROM f
"""

# Reference SQL (DuckDB) for goals per competition, halves and fifteen-minute bins.
SCORING_SUMMARY_SQL = f"""
WITH m AS (SELECT * FROM fixtures WHERE score IS NOT NULL),
t AS (SELECT competition, CAST(COUNT(*) AS INTEGER) AS matches,
             CAST(COALESCE(SUM(COALESCE(score.ft, score.et)[1] + COALESCE(score.ft, score.et)[2]), 0) AS INTEGER)
               AS goals
      FROM m GROUP BY competition),
g AS (SELECT competition, unnest(goals1) AS g FROM m UNION ALL SELECT competition, unnest(goals2) AS g FROM m),
gm AS (SELECT competition, {_MINUTE_ADDED_SQL.format(m="g.minute")} AS minute
       FROM g WHERE NOT COALESCE(g.owngoal, false)),
b AS (SELECT competition, minute, LEAST(floor(LEAST(GREATEST(minute, 0), 120) / 15), 8) AS bin
      FROM gm WHERE minute IS NOT NULL),
s AS (SELECT competition,
             COUNT(*) FILTER (WHERE minute <= 45) AS first_half,
             COUNT(*) FILTER (WHERE minute BETWEEN 46 AND 90) AS second_half,
             COUNT(*) FILTER (WHERE minute > 90) AS extra,
             {", ".join(f"COUNT(*) FILTER (WHERE bin = {i}) AS bin_{i}" for i in range(9))}
      FROM b GROUP BY competition)
SELECT t.competition, matches, goals, ROUND(goals / CAST(matches AS DOUBLE), 2) AS mean,
       {", ".join(f"CAST(COALESCE(s.{c}, 0) AS INTEGER) AS {c}" for c in
                  ["first_half", "second_half", "extra"] + [f"bin_{i}" for i in range(9)])}
FROM t LEFT JOIN s ON s.competition = t.competition
"""

# Reference SQL (DuckDB) for the scorer table.
TOP_SCORERS_SQL = f"""
WITH m AS (SELECT * FROM fixtures WHERE score IS NOT NULL),
g AS (SELECT competition, team1 AS listed, team2 AS other, unnest(goals1) AS g FROM m
      UNION ALL SELECT competition, team2 AS listed, team1 AS other, unnest(goals2) AS g FROM m),
r AS (SELECT competition, g.name AS player,
             CASE WHEN COALESCE(g.owngoal, false) THEN other ELSE listed END AS team,
             COALESCE(g.owngoal, false) AS own, COALESCE(g.penalty, false) AS pen,
             {_MINUTE_ADDED_SQL.format(m="g.minute")} AS minute
      FROM g),
a AS (SELECT competition, player, team,
             CAST(COUNT(*) FILTER (WHERE NOT own) AS INTEGER) AS goals,
             CAST(COUNT(*) FILTER (WHERE NOT own AND pen) AS INTEGER) AS penalties,
             CAST(COUNT(*) FILTER (WHERE own) AS INTEGER) AS own_goals,
             CAST(COALESCE(MAX(minute) FILTER (WHERE NOT own), 999) AS INTEGER) AS latest_minute
      FROM r GROUP BY competition, player, team)
SELECT *, CAST(row_number() OVER (PARTITION BY competition ORDER BY goals DESC, penalties ASC, latest_minute ASC,
                                  player ASC NULLS LAST, team ASC NULLS LAST) AS INTEGER) AS rank
FROM a
"""

# Reference SQL (DuckDB) for the five-minute score timeline.
GOAL_TIMELINE_SQL = f"""
WITH m AS (SELECT match_id, goals1, goals2 FROM fixtures
           WHERE score IS NOT NULL AND COALESCE(len(goals1), 0) + COALESCE(len(goals2), 0) > 0),
g AS (SELECT match_id, 1 AS side, unnest(goals1) AS g FROM m UNION ALL SELECT match_id, 2 AS side, unnest(goals2) AS g FROM m),
b AS (SELECT match_id, side, {_MINUTE_BASE_SQL.format(m="g.minute")} AS mb FROM g),
t AS (SELECT unnest(range(0, 91, 5)) AS t)
SELECT m.match_id, CAST(t.t AS INTEGER) AS t,
       CAST(COUNT(b.side) FILTER (WHERE b.side = 1 AND b.mb <= t.t) AS INTEGER) AS goals1,
       CAST(COUNT(b.side) FILTER (WHERE b.side = 2 AND b.mb <= t.t) AS INTEGER) AS goals2
FROM m CROSS JOIN t LEFT JOIN b ON b.match_id = m.match_id
GROUP BY m.match_id, t.t
"""


# Reference SQL (DuckDB) for progress per phase.
STAGE_PROGRESS_SQL = f"""
WITH m AS ({MATCH_NORMALIZE_SQL}),
p AS (SELECT *, CASE WHEN starts_with(trim(round), 'Matchday') THEN 'group'
                     WHEN trim(round) IN ('Quarter-final', 'Semi-final', 'Match for third place', 'Final')
                     THEN trim(round) END AS phase FROM m),
a AS (SELECT competition, phase, CAST(COUNT(*) AS INTEGER) AS total,
             CAST(COUNT(*) FILTER (WHERE status = 'finished') AS INTEGER) AS finished,
             arg_min(match_id, (match_date IS NULL, match_date, num, match_id)) FILTER (WHERE status <> 'finished')
               AS next_id,
             list_position(['group', 'Quarter-final', 'Semi-final', 'Match for third place', 'Final'], phase) AS ord
      FROM p WHERE phase IS NOT NULL GROUP BY competition, phase),
b AS (SELECT *, total - finished AS scheduled,
             MIN(CASE WHEN total - finished > 0 THEN ord END) OVER (PARTITION BY competition) AS first_open FROM a)
SELECT competition, phase, total, finished, scheduled, ROUND(finished / CAST(total AS DOUBLE) * 100.0, 1) AS pct,
       COALESCE(ord = first_open, false) AS current,
       CASE WHEN COALESCE(ord = first_open, false) THEN next_id END AS next_match_id
FROM b
"""


# Reference SQL (DuckDB) for competitions against the pooled value of all of them.
COMPETITION_COMPARISON_SQL = """
WITH p AS (
  SELECT competition, COALESCE(score.ft, score.et)[1] + COALESCE(score.ft, score.et)[2] AS goals,
         score.ft[1] = score.ft[2] AS draw, score.et IS NOT NULL AS ext,
         COALESCE(len(goals1), 0) + COALESCE(len(goals2), 0) AS listed,
         COALESCE(len(list_filter(goals1, lambda x: COALESCE(x.penalty, false))), 0)
           + COALESCE(len(list_filter(goals2, lambda x: COALESCE(x.penalty, false))), 0) AS pens,
         COALESCE(len(list_filter(goals1, lambda x: COALESCE(x.owngoal, false))), 0)
           + COALESCE(len(list_filter(goals2, lambda x: COALESCE(x.owngoal, false))), 0) AS owns
  FROM fixtures WHERE score IS NOT NULL),
s AS (
  SELECT competition, COUNT(*) AS matches, SUM(goals) AS goals, COUNT(*) FILTER (WHERE draw) AS draws,
         COUNT(*) FILTER (WHERE ext) AS extra, SUM(listed) AS listed, SUM(pens) AS pens, SUM(owns) AS owns
  FROM p GROUP BY competition
  UNION ALL
  SELECT NULL, COUNT(*), SUM(goals), COUNT(*) FILTER (WHERE draw), COUNT(*) FILTER (WHERE ext), SUM(listed),
         SUM(pens), SUM(owns)
  FROM p),
v AS (
  SELECT competition, 'goals_per_match' AS metric, ROUND(goals / CAST(matches AS DOUBLE), 2) AS value FROM s
  UNION ALL SELECT competition, 'goals_per_team_match' AS metric, ROUND(goals / (2 * CAST(matches AS DOUBLE)), 2) AS value FROM s
  UNION ALL SELECT competition, 'draw_share' AS metric, ROUND(draws / CAST(matches AS DOUBLE) * 100.0, 2) AS value FROM s
  UNION ALL SELECT competition, 'extra_time_share' AS metric, ROUND(extra / CAST(matches AS DOUBLE) * 100.0, 2) AS value FROM s
  UNION ALL SELECT competition, 'penalty_goal_share' AS metric, ROUND(CASE WHEN listed > 0 THEN pens / CAST(listed AS DOUBLE) * 100.0 END, 2) AS value FROM s
  UNION ALL SELECT competition, 'own_goal_share' AS metric, ROUND(CASE WHEN listed > 0 THEN owns / CAST(listed AS DOUBLE) * 100.0 END, 2) AS value FROM s
)
SELECT v.competition, v.metric, v.value, o.value AS pooled, ROUND(v.value - o.value, 2) AS delta,
       v.value IS NULL AND o.value IS NOT NULL AS one_sided
FROM v JOIN v o ON o.metric = v.metric AND o.competition IS NULL
WHERE v.competition IS NOT NULL
"""
