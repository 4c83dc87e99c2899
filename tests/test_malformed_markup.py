"""Pages with broken markup, and character references in feeds and titles.  Pages and feeds are made up for the tests."""

from __future__ import annotations

import pytest

from vitrine.plans import documents
from vitrine.sources import feeds

BODY = "<article><p>First paragraph of the text.</p>{}<p>Last paragraph.</p></article>"


def test_a_comment_that_is_never_closed_takes_the_rest(spark):
    pages = spark.createDataFrame([(1, "u", BODY.format("<!-- x <p>hidden paragraph</p>"))], "page_id long, url string, html string")
    assert documents.extract_article_body(pages).first()["body"] == "First paragraph of the text."


def test_character_references_of_every_kind(spark):
    item = ("<item><title>S&atilde;o Paulo &#233; &#xE9; &apos;ok&apos; &amp; R&D - Di&aacute;rio</title><link>https://x.org/?a=1&amp;b=2</link>"
            "<description>&lt;b&gt;Infla&amp;ccedil;&amp;atilde;o&lt;/b&gt;&amp;nbsp;sobe &#99999999999; </description></item>")
    row = feeds.parse_feed_items(spark.createDataFrame([("f", item)], "feed_id string, xml string")).first()
    assert (row["title"], row["source"], row["link"]) == ("São Paulo é é 'ok' & R&D", "Diário", "https://x.org/?a=1&b=2")
    assert row["summary"].endswith("sobe &#99999999999;")
    page = spark.createDataFrame([(1, "u", "<h1>Ol&aacute;&nbsp;&mdash; <b>mundo</b></h1>")], "page_id long, url string, html string")
    assert documents.structured_metadata(page).first()["title"] == "Olá — mundo"
