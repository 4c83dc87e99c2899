"""Document and page jobs: chunks, summaries, links, article bodies."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.plans import documents as D


def test_chunks_rebuild_the_paragraphs(spark):
    long_para = "x" * 3500
    text = "a" * 1000 + "\n\n" + "b" * 1000 + "\n \n" + "c" * 997 + "\n\n\n" + long_para + "\n\nend"
    df = spark.createDataFrame([(1, text), (2, None), (3, "  \n\n ")], "doc_id bigint, text string")
    rows = sorted(D.chunk(df).collect(), key=lambda r: (r["doc_id"], r["chunk_no"]))
    assert [(r["doc_id"], r["chunk_no"], r["n_paragraphs"]) for r in rows] == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (1, 3, 1)]
    assert rows[0]["n_chars"] == 2002 and rows[2]["n_chars"] == 3500
    paras = ["a" * 1000, "b" * 1000, "c" * 997, long_para, "end"]
    assert "\n\n".join(r["chunk"] for r in rows) == "\n\n".join(paras)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab \n", min_size=0, max_size=40), min_size=0, max_size=8))
def test_chunks_never_exceed_limit_unless_one_paragraph(spark, parts):
    text = "\n\n".join(parts)
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    for r in D.chunk(df, max_chars=30).collect():
        assert r["n_chars"] <= 30 or r["n_paragraphs"] == 1


def test_summary(spark):
    text = "\n  \n  First line of the post #Data #data #ai #Spark_3\nsecond #x1"
    df = spark.createDataFrame([(1, text), (2, None), (3, " \n ")], "doc_id bigint, text string")
    out = {r["doc_id"]: r for r in D.summarize(df).collect()}
    assert out[1]["words"] == 11 and out[1]["read_minutes"] == 1
    assert out[1]["tags"] == ["data", "spark_3"]
    assert out[1]["excerpt"] == "First line of the post #Data #data #ai #Spark_3"
    assert out[2]["words"] == 0 and out[2]["read_minutes"] == 1 and out[2]["tags"] == [] and out[2]["excerpt"] is None
    assert out[3]["excerpt"] == ""


def test_excerpt_is_the_first_trimmed_line_that_is_not_blank(spark):
    # Made-up texts with blank lines, odd white space and line ends, and their excerpts.
    cases = [(None, None), ("", ""), (" \t\r\n\u00a0\n", ""), ("x", "x"), ("\r\n \u2003 a  b \u3000\r\nc", "a  b"), ("a\rb \r\r\nc", "a\rb"),
             ("\u2028a\u2028b\u0085\n", "a\u2028b"), ("\u200b \nc", "\u200b"), ("\n" + "é" * 199 + " " * 9 + "z", "é" * 199 + " "),
             ("😀" * 201, "😀" * 200)]
    df = spark.createDataFrame([(1, text) for text, _ in cases], "doc_id long, text string").coalesce(1)
    assert [r["excerpt"] for r in D.summarize(df).collect()] == [excerpt for _, excerpt in cases]


def test_summary_does_not_trim_every_line_of_a_text(spark):
    """Trimming a line takes time with the square of its longest gap, and only the first line is needed."""
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = D.summarize(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan and "regexp_replace(" not in plan, plan


def test_links(spark):
    html = '<a HREF="/a?x=1">a</a><a href="/a">b</a><a data-href="/no">c</a><a href="?q">d</a><a href="mail">e</a>'
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    assert sorted(tuple(r) for r in D.extract_links(df).collect()) == [(1, "/a", 2)]


def test_article_body_markdown():
    html = ("<html><body><nav><p>Menu entry that is long enough</p></nav><article><h1>Title</h1>"
            "<p>By Someone</p><p>ok</p><div class='ad'><p>Buy now, a long advert text</p></div>"
            "<p>Body paragraph one.</p><ul><li>item one</li></ul><blockquote>quoted text</blockquote>"
            "</article><footer><p>footer text here</p></footer></body></html>")
    text, n, found = D.article_markdown(html)
    assert found and n == 4
    assert text == "# Title\n\nBody paragraph one.\n\n- item one\n\n> quoted text"


def test_article_body_fallback_without_container():
    html = "<div><p>short</p><p>" + "long text " * 6 + "</p></div>"
    text, n, found = D.article_markdown(html)
    assert not found and n == 1 and text.startswith("long text")
