"""Players of the event logs measured against the best of their own position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import strip_accents
from vitrine.operators.people import enrich
from vitrine.plans.match_events import flat_events, events_table, regular_play, resolve_team_names
from vitrine.sources.tables import read_table

# What players do, and the position of those whose squad entry names none.
FAMILIES = ["finishing", "creation", "defence"]
USUAL_POSITION = "FW"


def name_key(name: Column) -> Column:
    """Spelling of a name in which case, accents and outer white space don't matter."""
    return F.lower(strip_accents(F.regexp_replace(name, r"^\s+|\s+$", "")))


def squad_positions(squads: DataFrame) -> DataFrame:
    """``competition, team, name_key, position`` of the first player with that name in a team's squads."""
    players = squads.select("competition", "team", "squad_id", F.posexplode("players").alias("place", "player"))
    first = players.filter("player.name is not null").groupBy("competition", "team", name_key(F.col("player.name")).alias("name_key")).agg(
        F.min_by(F.struct("player.pos"), F.struct("squad_id", "place")).alias("entry"))
    position = F.upper(F.regexp_replace("entry.pos", r"^\s+|\s+$", ""))
    return first.select("competition", "team", "name_key", F.nullif(position, F.lit("")).alias("position"), F.lit(True).alias("listed"))


def position_profiles(flat: DataFrame, fixtures: DataFrame, squads: DataFrame) -> DataFrame:
    """Actions of every player and their share of the most by anyone of that competition and position.

    Events are counted per match and spelled team before anything is joined.
    """
    play = regular_play(flat).filter("player is not null")
    counts = play.groupBy("match_id", "team", "player").agg(
        F.count_if((F.col("type") == "Shot") & (F.col("shot_outcome") == "Goal")).alias("finishing"),
        F.count_if((F.col("type") == "Pass") & F.col("pass_outcome").isNull()).alias("creation"),
        F.count_if(F.col("type") == "Pressure").alias("defence"))
    names = resolve_team_names(flat, fixtures).select("match_id", F.col("event_team").alias("team"), "resolved")
    placed = counts.join(names, ["match_id", "team"], "left").join(fixtures.select("match_id", "competition"), "match_id")
    players = placed.groupBy("competition", F.coalesce("resolved", "team").alias("team"), "player").agg(
        *[F.sum(f).alias(f) for f in FAMILIES]).withColumn("name_key", name_key(F.col("player")))
    known = enrich(players, squad_positions(squads), ["competition", "team", "name_key"],
                   {"position": USUAL_POSITION, "listed": False})
    peers = Window.partitionBy("competition", "position")
    shares = [F.try_divide(F.col(f).cast("double"), F.max(f).over(peers).cast("double")).alias(f"{f}_share") for f in FAMILIES]
    return known.select("competition", "team", "player", "listed", "position", *FAMILIES, *shares)


def player_position_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return position_profiles(flat_events(events_table(spark, base_dir)), read_table(spark, base_dir, "fixtures"),
                             read_table(spark, base_dir, "squads"))
