"""Feed parsing and curation, and the partition-cover check."""

from __future__ import annotations

import datetime as dt

from vitrine.plans import quality as Q
from vitrine.sources import feeds as FD

# Made-up feed for the test.
RSS = ("<rss><channel>"
       "<item><title><![CDATA[Rates rise again - Daily Post]]></title><link>https://x.org/a?utm=1</link>"
       "<pubDate>Sun, 03 May 2026 10:00:00 GMT</pubDate><description>&lt;b&gt;Rates&lt;/b&gt; up</description></item>"
       "<item><title>Rates rise again - Other</title><link>https://x.org/a?utm=1</link>"
       "<pubDate>Mon, 04 May 2026 09:30:00 -0300</pubDate><description>copy</description></item>"
       "<item><title>No source here</title><link></link><pubDate>bad date</pubDate><description>rates</description></item>"
       "<item><title>Football news - Sport</title><link>https://x.org/c</link>"
       "<pubDate>Tue, 05 May 2026 08:00:00 GMT</pubDate><description>goal</description></item>"
       "</channel></rss>")


def test_parse_feed_items(spark):
    feeds = spark.createDataFrame([("f", RSS)], "feed_id string, xml string")
    items = sorted(FD.parse_feed_items(feeds).collect(), key=lambda r: r["position"])
    assert [(r["title"], r["source"]) for r in items] == [
        ("Rates rise again", "Daily Post"), ("Rates rise again", "Other"), ("No source here", None),
        ("Football news", "Sport")]
    assert items[0]["published"] == dt.datetime(2026, 5, 3, 10, 0)
    assert items[1]["published"] == dt.datetime(2026, 5, 4, 12, 30)
    assert items[2]["published"] is None and items[0]["summary"] == "Rates up"


def test_feed_texts_are_decoded_once_per_step(spark):
    feeds = spark.createDataFrame([("f", RSS)], "feed_id string, xml string")
    plan = FD.parse_feed_items(feeds)._jdf.queryExecution().optimizedPlan().toString()
    # Title and summary are decoded twice each, for markup inside markup, and the link once.
    assert plan.count("unescapeHtml4") == 5


def test_curate_drops_repeats_and_sorts_by_date(spark):
    feeds = spark.createDataFrame([("f", RSS)], "feed_id string, xml string")
    out = sorted(FD.curate(FD.parse_feed_items(feeds), ["rates"]).collect(), key=lambda r: r["rank"])
    assert [(r["position"], r["rank"]) for r in out] == [(0, 1), (2, 2)]


def test_partition_cover(spark):
    mapping = spark.createDataFrame([("N", "AC"), ("N", "AM"), ("S", "AM"), ("S", "XX")], "region string, uf string")
    universe = spark.createDataFrame([("AC",), ("AM",), ("BA",)], "uf string")
    out = {r["uf"]: r["status"] for r in Q.check_partition_cover(mapping, universe, "region", "uf").collect()}
    assert out == {"AC": "ok", "AM": "duplicated", "BA": "missing", "XX": "unknown"}


def test_region_table_covers_the_states(spark):
    mapping = Q.region_mapping(spark)
    from vitrine.plans.elections import STATES
    universe = spark.createDataFrame([(s,) for s in STATES], "uf string")
    assert {r["status"] for r in Q.check_partition_cover(mapping, universe, "region", "uf").collect()} == {"ok"}
