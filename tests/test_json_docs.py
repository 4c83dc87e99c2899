"""JSON path parity, item filtering, localized labels and record conforming."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.functions import json_docs as J
from vitrine.operators.conform import conform


def test_key_parity(spark):
    # Made-up translation documents for the test.
    docs = spark.createDataFrame([
        ("app", "pt", '{"nav": {"home": "Início", "about": "Sobre"}, "title": "Olá", "list": [1, 2]}'),
        ("app", "en", '{"nav": {"home": "Home"}, "title": "Hi", "list": [1], "extra": {"x": 1}}'),
        ("app", "es", '{"nav": {"home": "Inicio", "about": "Acerca"}, "title": "Hola", "list": []}')],
        "bundle string, lang string, doc string")
    got = sorted(tuple(r) for r in J.key_parity(docs, "bundle", "lang", "doc", "pt").collect())
    assert got == [("app", "en", "extra.x", "extra"), ("app", "en", "nav.about", "missing")]
    paths = sorted(r["path"] for r in J.flatten_paths(docs.filter("lang = 'pt'"), ["lang"], "doc").collect())
    assert paths == ["list", "nav.about", "nav.home", "title"]


def test_texts_that_look_like_objects_are_leaves(spark):
    # Made-up translation documents for the test; the last levels are deeper than one pass opens.
    deep = '{"k": ' * 11 + '"x"' + "}" * 11
    docs = spark.createDataFrame([
        ("app", "pt", '{"goal": "{name} marcou", "json": "{\\"a\\": 1}", "none": null, "empty": {}}'),
        ("app", "en", '{"goal": "Goal by {name}", "json": "x", "none": 1, "deep": ' + deep + "}"), ("app", "es", '{"cut": ')],
        "bundle string, lang string, doc string")
    got = sorted(tuple(r) for r in J.key_parity(docs, "bundle", "lang", "doc", "pt").collect())
    assert got == [("app", "en", "deep" + ".k" * 11, "extra"), *[("app", "es", p, "missing") for p in ("goal", "json", "none")]]


def test_filter_items(spark):
    df = spark.createDataFrame([("a", '[{"stage": "trial", "desc": "x"}, {"stage": "??", "desc": "y"}]'),
                                ("b", '[{"stage": "trial", "desc": ""}]'), ("c", "not json")],
                               "who string, raw string")
    out = J.filter_items(df, "raw", "struct<stage: string, desc: string>",
                         lambda i: i["stage"].isin("trial", "appeal") & (F.coalesce(i["desc"], F.lit("")) != ""))
    rows = out.collect()
    assert [(r["who"], len(r["items"])) for r in rows] == [("a", 1)]


def test_pick_localized(spark):
    df = spark.createDataFrame([([("en", "Goal"), ("pt", "Gol")],), ([("fr", " "), ("de", "Tor")],), ([],)],
                               "labels array<struct<locale: string, text: string>>")
    got = [r[0] for r in df.select(J.pick_localized(F.col("labels"), ["pt", "en"])).collect()]
    assert got == ["Gol", "Tor", ""]


def test_conform(spark):
    df = spark.createDataFrame([("2026-07", "12", None)], "anomes string, qtd string, valor string")
    out = conform(df, {"disputes": {"count": ("qtd", "bigint", 0), "amount": ("valor", "double", 0.0),
                                    "refunds": ("absent", "bigint", 0)}}, keep=("anomes",)).first()
    assert out["anomes"] == "2026-07" and tuple(out["disputes"]) == (12, 0.0, 0)
