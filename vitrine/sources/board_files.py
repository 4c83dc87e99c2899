"""Weekly snapshot files of six job boards, read into one posting table.

The boards state the same things in different fields; ``BOARDS`` says for each
where its place stands, what makes a posting remote, and which fields make up
its id.  Board and week are part of a file's name (``ats_green_2026_W27``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.core import keep_first
from vitrine.plans.radar import published_timestamp
from vitrine.sources.snapshots import scan_snapshots
from vitrine.sources.tables import SCHEMAS

REMOTE_LABELS = ["remoto", "remote", "remote-jobs", "trabalho-remoto"]


def says_remote(column: str) -> Column:
    return F.lower(column).contains("remot")


def named_remote() -> Column:
    """Boards without a flag say it in the place or the workplace type."""
    return F.coalesce(says_remote("location"), F.lit(False)) | F.coalesce(says_remote("workplace_type"), F.lit(False))


@dataclass(frozen=True)
class Board:
    id_fields: tuple[str, ...] = ("source", "company_slug", "job_id")
    place: str = "location"
    remote: Callable[[], Column] = named_remote


BOARDS = {
    "portal": Board(("source", "job_id"), "city", lambda: F.coalesce("is_remote", F.lit(False)) | F.coalesce(
        F.lower(F.trim("workplace_type")) == "remote", F.lit(False))),
    "ats_green": Board(),
    "ats_lever": Board(),
    "ats_ash": Board(remote=lambda: F.col("is_remote")),
    "ats_in": Board(),
    "issues": Board(remote=lambda: F.coalesce(F.exists("labels", lambda x: F.lower(x).isin(REMOTE_LABELS)), F.lit(False)) | says_remote("title")),
}

# Columns of a snapshot file: those of the postings but for what its name says.
FILE_SCHEMA = ", ".join(c for c in SCHEMAS["job_postings"].split(", ") if not c.startswith(("source ", "snapshot_week ")))


def by_board(choose: Callable[[Board], Column]) -> Column:
    """``choose`` for the board that a row is from; null for an unknown one."""
    out = F.lit(None)
    for name, board in BOARDS.items():
        out = F.when(F.col("source") == name, choose(board)).otherwise(out)
    return out


def unify_board_files(files: DataFrame) -> DataFrame:
    """One row per posting, its newest, with common id, place, publication time and remote flag.

    Pull requests are no postings.
    """
    postings = files.filter(~((F.col("source") == "issues") & F.coalesce("is_pull_request", F.lit(False)))).withColumn(
        "posting_id", by_board(lambda b: F.concat_ws("_", *b.id_fields)))
    newest = keep_first(postings, ["posting_id"], [
        F.col("_ingest_ts").desc(), F.col("week").desc(), F.col("matched_term").asc_nulls_last(),
        F.col("description").asc_nulls_first()], drop_copies=False)
    place = F.regexp_replace(by_board(lambda b: F.col(b.place)), r"^\s+|\s+$", "")
    return newest.select(
        "posting_id", "source", "week", "title", F.nullif(place, F.lit("")).alias("place"),
        F.coalesce(by_board(lambda b: b.remote()), F.lit(False)).alias("is_remote"),
        published_timestamp(F.col("published")).alias("published_ts"), "url")


def read_board_files(spark, path: str) -> DataFrame:
    """All snapshot files under ``path`` with the ``source`` and ``week`` that their names tell."""
    return scan_snapshots(spark, path, FILE_SCHEMA, "week", "source")
