"""Dispute payloads, proceedings, labels, translations, squads, and article and rating rules.  All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitrine.functions.json_docs import flatten_paths
from vitrine.plans import records as R
from vitrine.plans.documents import article_markdown
from vitrine.plans.football import elo
from vitrine.sources.feeds import curate, parse_feed_items


def test_dispute_payload_takes_the_last_landing(spark):
    rows = spark.createDataFrame([("1", 202401, 5, "a"), ("1", 202401, 7, "b"), ("1", 202401, 7, "b"), ("2", 202401, None, "a")],
                                 "ISPB string, AnoMes int, QtdeContestados long, _ingest_ts string")
    got = {r["ISPB"]: r for r in R.dispute_payload(rows).collect()}
    assert got["1"]["disputes"]["opened"] == 7 and got["2"]["disputes"]["opened"] == 0
    assert got["1"]["blocks"]["returned_value"] == 0.0


def test_proceedings_keep_known_stages(spark):
    body = '[{"estagio": "reu", "descricao": "x"}, {"estagio": "REU", "descricao": "x"}, {"estagio": "reu", "descricao": " "}]'
    rows = spark.createDataFrame([(1, body), (2, "["), (3, None), (4, "[]")], "record_id long, body string")
    assert [(r["record_id"], len(r["items"])) for r in R.proceeding_items(rows, R.STAGES).collect()] == [(1, 1)]


def test_squad_ages(spark):
    squads = spark.createDataFrame([("c", "t", [("A", "2000/09/01"), ("B", "1996-08-31"), ("C", "1900-01-01"), ("D", None)])],
                                   "competition string, team string, players array<struct<name: string, date_of_birth: string>>")
    row = R.squad_ages(squads).first()
    assert (row["n"], row["skipped"], row["mean_age"], row["youngest"]["name"]) == (2, 2, 27.5, "A")


def test_paths_of_deep_documents(spark):
    deep = '{"k": ' * 25 + "1" + "}" * 25
    rows = flatten_paths(spark.createDataFrame([(1, deep)], "id int, doc string"), ["id"], "doc").collect()
    assert [r["path"] for r in rows] == [".".join("k" * 25)]


def test_record_queries_read_their_tables(spark, data_root):
    for tables in ("sf0.001", "odd"):
        base = os.path.join(data_root, tables)
        labels = spark.read.parquet(os.path.join(base, "raw_records.parquet")).filter("feed = 'labels'").count()
        assert R.localized_label_pick(spark, base).count() == labels
        assert {r[0] for r in R.json_key_parity(spark, base).select("status").distinct().collect()} == {"missing", "extra"}
        assert R.integrity_items(spark, base).filter(F.size("items") == 0).count() == 0
        months = R.fraud_month_payload(spark, base)
        assert months.count() == months.select("ISPB", "AnoMes").distinct().count() > 0


def test_article_body_survives_common_markup():
    text = "A paragraph that is long enough to be kept as the body of an article."
    for page in (f'<body class="page has-sidebar"><article><p>{text}</p></article></body>',
                 f'<article class="post author-ana"><p>{text}</p></article>',
                 f"<article><p>Start of the text.</p></span><p>{text}</p></article>"):
        assert text in (article_markdown(page)[0] or "")


def test_keyword_late_in_a_feed_item(spark):
    body = "x " * 400 + "needle"
    item = f"<item><title>T</title><link>https://n.example/1</link><description>{body}</description></item>"
    feeds = spark.createDataFrame([("f", f"<rss><channel><title>f</title>{item}{item}</channel></rss>")], "feed_id string, xml string")
    assert curate(parse_feed_items(feeds), ["needle"]).count() == 1


def test_matches_without_a_time_are_replayed_first(spark):
    schema = ("competition string, match_id long, num int, team1 string, team2 string, ft1 int, ft2 int, match_date string, "
              "time string, status string, placeholder boolean")
    rows = [("c", 1, 1, "A", "B", 1, 0, "2026-01-01", "12:00", "finished", False),
            ("c", 2, 2, "A", "C", 1, 0, "2026-01-01", None, "finished", False)]
    got = {r["team"]: r["rating"] for r in elo(spark.createDataFrame(rows, schema)).collect()}
    # A beats C first, so it is the favourite against B, who loses less than C.
    assert got["B"] > got["C"]
