"""Training-text operators against brute force, round trips and odd rows.

Texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import (article_text, bwt, exact_dedup, fingerprints, mixing, near_dedup, packing, quality, secrets,
                         substring_dedup, warc)
from vitrine.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, n int, kept int"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "rt", "l") for c in ("a", "o", "e", "ix")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, ties, repeated rows and copies; extra columns have clashing names."""
    base, passage = prose(1, 120), prose(2, 30)
    texts = [(1, base), (2, base), (3, base.replace(" ", "  \t", 3)), (4, None), (5, ""), (6, " \n"), (7, "word"), (8, "word"),
             (9, base + " tail"), (10, passage), (11, prose(3, 50) + "\n" + passage + "\n" + prose(4, 40)),
             (12, prose(5, 40_000)), (13, "é" * 60), (14, "ü" + "é" * 60), (15, prose(3, 50)), (15, prose(3, 50)),
             (None, base), (None, "only here, without an id"), (16, "a b c"), (17, "A B C")]
    return [(i, t, "en", s, 0, "x", 1, 2) for (i, t), s in zip(texts, [None, "a", "b", ""] * 5, strict=True)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(odd_docs, no_docs):
    groups: dict[str, list] = {}
    for i, text, *_ in odd_rows():
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        want += [(i, keep, len(ids), k == first, hashlib.sha256(text.encode()).hexdigest()) for k, i in enumerate(ids)]
    got = [tuple(r)[:5] for r in exact_dedup.find_exact_duplicates(odd_docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = exact_dedup.keep_first_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_exact_duplicates(no_docs).count() == 0


def test_directory_splits_only_full_buckets(spark):
    # Hashes 0..9 share all leading bits; one more lies in the other half.
    keys = spark.createDataFrame([(k,) for k in range(10)] + [(-1,)], "hash_key long")
    slots = {r["slot"]: r["depth"] for r in exact_dedup.bucket_directory(keys, capacity=10, bits=4).collect()}
    assert slots == {0: 1, 15: 1}
    slots = {r["slot"]: r["depth"] for r in exact_dedup.bucket_directory(keys, capacity=5, bits=4).collect()}
    assert slots == {0: 4, 15: 1}
    copies = spark.createDataFrame([(0,)] * 11 + [(-1,)], "hash_key long")
    pages = {r["slot"]: (r["depth"], r["pages"]) for r in exact_dedup.bucket_directory(copies, capacity=5, bits=4).collect()}
    assert pages == {0: (0, 3), 15: (0, 3)}


def test_copies_spread_over_pages_are_one_group(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "if(id % 5 = 0, concat('text ', id), 'same') as text")
    keys = docs.select(F.xxhash64("text").alias("hash_key"))
    index = exact_dedup.build_index(docs, exact_dedup.bucket_directory(keys, capacity=3)).collect()
    assert sorted((r["keep_id"], r["group_size"]) for r in index) == [(0, 1), (1, 40)] + [(i, 1) for i in range(5, 50, 5)]


def test_secret_spans(spark, no_docs):
    key, token = "AKIA" + "Q7" * 8, "q9Zx8Lk2Vb7Nm4Wc1Rt6Yp3H"
    text = f'é password = "abcd1234" token=short {key} {"0f" * 20} id {token} {"a1" * 30}x Api_Key:zzzz-9999'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "secret=token:abcdefgh12"), (4, "sample" + token)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.find_secrets(docs).collect()}
    spans = [(s["kind"], text[s["start"]:s["stop"]]) for s in found[1]["base"]]
    assert spans == [("assign", 'password = "abcd1234'), ("access", key), ("hex", "0f" * 20), ("hex", "a1" * 30),
                     ("assign", "Api_Key:zzzz-9999")]
    assert [text[s["start"]:s["stop"]] for s in found[1]["extra"]] == [token]
    assert found[2]["base"] == [] and found[4]["extra"] == []
    assert [s["kind"] for s in found[3]["base"]] == []  # "secret=token" is too short and uses up its text
    assert secrets.find_secrets(no_docs).count() == 0


def test_random_keys_of_every_alphabet_are_found(spark):
    rng, lower, upper = random.Random(5), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    kinds = [(lower + "0123456789", 16), (lower + "0123456789", 24), (lower + "0123456789", 32), (upper + "234567", 24),
             (upper + "234567", 32), ("0123456789abcdef", 20), (lower + upper + "0123456789", 20),
             (lower + upper + "0123456789+/", 40)]
    # Made-up keys, 300 of each kind.
    rows = [(k, "?id=" + "".join(rng.choices(letters, k=n)) + " end") for k, (letters, n) in enumerate(kinds) for _ in range(300)]
    words = ["/usr/local/share/python3/site-packages", "/src/main/java/MyClassName", "my-first-post-of-2024", "-" * 20_000,
             "4000-1234-5678-9010", "internationalisation", "/a" * 20_000]
    rows += [(-1, w) for w in words]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).groupBy("doc_id").agg(
        F.sum(F.size("extra"))).collect()
    found = dict(map(tuple, found))
    assert found.pop(-1) == 0 and min(found.values()) >= 0.97 * 300, found


def test_base_spans_equal_the_patterns_of_the_standard_library(spark):
    rng = random.Random(9)
    # Made-up snippets of credentials, joined at random.
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIA" + "Z9" * 6, "0f" * 16,
             "abcd1234", "x.y-z/", "é", "\n", "g", "0f" * 9]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(5, 60))) for _ in range(400)]
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, rule, group, least) in enumerate(rules)
                      for m in re.finditer(rule, texts[r["doc_id"]]) if len(m[group]) >= least)
        assert [tuple(s) for s in r["base"]] == want


def test_very_long_tokens_are_searched_in_slices(spark):
    rng = random.Random(3)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24))
    # Made-up tokens: a key of 24 characters at every place around a joint of slices, and tokens of a million characters.
    rows = [(n, "z_" * 230 + "z" * n + key + "z_" * 300) for n in range(60)]
    rows += [(100, "".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=1_000_000))), (101, "a1_" * 330_000)]
    found = {r["doc_id"]: len(r["extra"]) for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict.fromkeys(range(60), 1), 100: 1, 101: 0}


def test_window_entropy_equals_recount(spark):
    token = "abcabcabcabcabcabcabcabcq9Zx8Lk2Vb7Nm4Wc1Rt6Yp3Hzzzzzz"
    got = spark.range(1).select(secrets.window_entropy(F.lit(token), secrets.BASE64)).first()[0]
    best = 0.0
    for i in range(len(token) - secrets.WINDOW + 1):
        counts = np.unique(list(token[i:i + secrets.WINDOW]), return_counts=True)[1] / secrets.WINDOW
        best = max(best, float(-(counts * np.log2(counts)).sum()))
    assert abs(got - best) < 1e-9


def test_archives_store_payloads_once(spark, tmp_path):
    page = "<p>" + "text " * 40 + "\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "u3", page), (1, "u\r\n1", page), (2, "u2", page), (4, None, "short"), (5, "u5", "short"), (6, "u6", None)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert got[1]["payload"].decode() == page and got[3]["payload_digest"] == hashlib.sha256(page.encode()).hexdigest()
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "archives").glob("*.gz"))
    assert data.count(b"text text") * 2 < 3 * page.count("text text")


def test_article_text_keeps_the_article_only():
    html = """<body class="page has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use them</div>
    <div class="post has-sidebar"><h2>A &amp; B</h2><p>First <b>long</b> paragraph<br>of the text, with words.</span>
    <p>Second long paragraph of the text <a href=x>with a link</a>.<script>var a = "<p>";</script></div>
    <div class="comments"><p>A very long comment of a reader, which is longer than the whole article is, twice.</p></div>
    <form><p>Your mail</p></form><footer>(c)</footer></body>"""
    assert article_text.article_text(html) == ("A & B\n\nFirst long paragraph of the text, with words.\n\n"
                                               "Second long paragraph of the text with a link.")
    assert article_text.article_text(None) == article_text.article_text("<script>x</script>") == ""
    assert article_text.article_text("<article class='post author-ana'><p>a<p>b") == "a\n\nb"


def test_pages_with_broken_markup_have_a_text(spark):
    body = "<article><p>First paragraph of the text.</p>{}<p>Last paragraph.</p></article>"
    junk = ["<![foo]>", "<![>", "<!-->", "<!-- unclosed <p>hidden"]
    rows = [(i, "u", body.format(j), 1) for i, j in enumerate(junk)] + [(9, None, None, 1)]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in article_text.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    both = "First paragraph of the text.\n\nLast paragraph."
    assert got == {**dict.fromkeys(range(3), (both, len(both))), 3: ("First paragraph of the text.", 28), 9: ("", 0)}


def test_article_text_without_article_elements():
    words = "A paragraph that is long enough to count as text of the page. "
    body, menu = f"<p>{words * 2}</p>" * 3, "<ul>" + "<li><a href=x>Menu entry</a></li>" * 9 + "</ul>"
    want = "\n\n".join(["Title", *[(words * 2).strip()] * 3])
    for html in (f"<body><div>{menu}</div><div><h1>Title</h1>{body}</div><div>All rights reserved</div></body>",
                 f"<body><h1>Title</h1><div class=entry>{body}</div><section id=replies>{body * 4}</section></body>",
                 f"<div id=text><h1>Title</h1>{body}</div><div id=rightSidebar>{body * 4}</div><div class=adSlot>{words}</div>"):
        assert article_text.article_text(html) == want


def test_article_text_survives_markup_around_it():
    words = "A paragraph that is long enough to count as text of the page."
    body, want = f"<p>{words}</p>" * 3, "\n\n".join(["Title", *[words] * 3])
    widgets = "".join(f'<div class="elementor-element elementor-widget elementor-widget-text"><div class="elementor-widget-container">'
                      f"{part}</div></div>" for part in ("<h1>Title</h1>", *[f"<p>{words}</p>"] * 3))
    comments = f"<div class=comments><h3>Comments</h3>{body * 4}</div>"
    for html in (f"<body>{widgets}</body>", f"<body><article>{widgets}</article>{comments}</body>",
                 f"<body><form id=aspnetForm role=form><div><h1>Title</h1>{body}</div><div class=sidebar>{words}</div></form></body>",
                 f"<body><form><article><h1>Title</h1>{body}</article></form>{comments}</body>",
                 f"<body><div class='page menu-left'><h1>Title</h1>{body}</div></body>",
                 f"<html><head><title>Name</title><meta charset=utf-8><body><h1>Title</h1>{body}",
                 f"<html><head><title>Name</title><script>x</script><h1>Title</h1>{body}"):
        assert article_text.article_text(html) == want
    assert article_text.article_text("<head><title>Name</title>Only text") == "Only text"
    assert article_text.article_text(f"<div class=post>{body}</div><div class=comments>{body * 4}</div>") == want[7:]


@pytest.mark.parametrize("most_pieces", [5_000, 1])
def test_repeated_passages_equal_brute_force(odd_docs, no_docs, most_pieces):
    seen: dict[bytes, int] = {}
    want = []
    for i, text in sorted(((r[0], (r[1] or "").encode()) for r in odd_rows() if r[0] is not None)):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if seen.get(text[p:p + 50], i) < i:
                gone[p:p + 50] = True
        for p in range(len(text) - 49):
            seen.setdefault(text[p:p + 50], i)
        want.append((i, len(text), bytes(np.frombuffer(text, "uint8")[~gone])))
    got = substring_dedup.remove_repeats(odd_docs, most_pieces)
    assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got.filter("doc_id is not null").collect()) == want
    assert all(len(r["kept"]) == r["n_bytes"] for r in got.filter("doc_id is null").collect())
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_repeated_passages_in_long_runs_of_one_character(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 100)
    texts = ["x" * 30_000, "y" + "x" * 20_011 + "z" * 55, "z" * 60 + "x" * 49, "x" * 49, "ab" * 5_000, "b" + "ab" * 333 + "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in substring_dedup.remove_repeats(docs).collect()}
    # Of the third text, the string of 55 equal letters covers all but what no earlier text has.
    assert kept == {0: texts[0], 1: "y" + "z" * 55, 2: "x" * 49, 3: texts[3], 4: texts[4], 5: "c"}


def test_merged_transforms_find_equal_prefixes():
    rng = random.Random(7)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(12, 40))) for _ in range(60)]
    parts, offset = [], 0
    for k in range(0, 60, 20):
        parts.append(bwt.Transform(strings[k:k + 20], offset))
        offset += sum(len(s) + 1 for s in strings[k:k + 20])
    position, left, block = bwt.repeated_blocks(parts, 12)
    joined = b"$".join(strings) + b"$"
    rows = [(joined[p:p + 12], b) for p, n, b in zip(position, left, block, strict=True) if n >= 12]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert len(set(rows)) == len({r[0] for r in rows}) == len({r[1] for r in rows})


def test_packing_round_trip(odd_docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(odd_docs, folder, 64).cache()
    rows = pieces.orderBy("sequence_id", "offset").collect()
    at = 0
    for r in rows:
        assert (r["sequence_id"], r["offset"]) == divmod(at, 64) and len(r["ids"]) == 4 * r["length"]
        at += r["length"]
    slow = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in ((11, odd_rows()[10][1]), (13, "é" * 60)):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == [*slow.encode(text, add_special_tokens=False).ids, 0]
    texts = b"".join(bytes(r["ids"]) for r in rows)
    ids = np.frombuffer(texts, "<u4")
    vocabulary = packing.load_vocabulary(folder)
    got = [vocabulary.decode(part) for part in np.split(ids, np.flatnonzero(ids == 0))] if len(ids) else []
    assert sorted("".join(x.lstrip("!") for x in got)) == sorted("".join(r[1] or "" for r in odd_rows()))
    whole = packing.assemble(pieces, 64).collect()
    assert {len(r["ids"]) for r in whole if r["sequence_id"] < len(whole) - 1} == {256}
    assert packing.pack(no_docs, folder).count() == 0


def test_share_targets_and_subsets():
    assert mixing.share_targets([100, 100, 10], [5.0, 2.0, 1.0]) == [131.25, 52.5, 26.25]
    assert mixing.share_targets([10, 100, 0], [5.0, 2.0, 1.0]) == [30.0, 80.0, 0.0]
    assert mixing.share_targets([], []) == []
    for budget in range(0, 60):
        picks = mixing.closest_subset([13, 7, 5], [2, 3, 1], budget)
        best = max(s for s in (13 * a + 7 * b + 5 * c for a in range(3) for b in range(4) for c in range(2)) if s <= budget)
        assert 13 * picks[0] + 7 * picks[1] + 5 * picks[2] == best


def test_budgets_are_met_with_long_documents():
    for lengths, budget, best in (([120_000, 110_000, 100_000, 90_000, 80_000], 200_000, 200_000),
                                  ([185_000, 101_000, 99_000], 200_000, 200_000), ([110_000, 100_000, 90_000], 205_000, 200_000)):
        picks = mixing.fit_budget(lengths, [1] * len(lengths), budget)
        assert max(picks) == 1 and sum(a * b for a, b in zip(lengths, picks, strict=True)) == best
    rng = random.Random(4)
    lengths = sorted(rng.sample(range(50_000, 900_000), 3_000), reverse=True)
    picks = mixing.fit_budget(lengths, [2] * 3_000, 700_000_001)
    assert max(picks) <= 2 and 0 <= 700_000_001 - sum(a * b for a, b in zip(lengths, picks, strict=True)) < 1_000


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    docs = spark.range(3_000).selectExpr(
        "id as doc_id", "repeat('w ', cast(1 + pmod(hash(id), 40) as int)) as text",
        "case when id < 2000 then 'a' when id < 2900 then 'b' end as source")
    rows = mixing.mix_sources(docs).withColumn("taken", F.col("size") * F.col("repeats"))
    for r in rows.groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max("repeats").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 1 and r["most"] <= 3
    assert rows.exceptAll(mixing.mix_sources(docs.repartition(7)).withColumn(
        "taken", F.col("size") * F.col("repeats"))).count() == 0
    assert mixing.mix_sources(odd_docs).count() == len(odd_rows())
    assert mixing.mix_sources(no_docs).count() == 0


def test_quality_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    base = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{base}/labels.parquet")
    both = quality.document_quality(spark, base).join(truth, "doc_id").filter("held_out")
    right, n = both.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.97
    untrained = quality.fit_quality(no_docs, truth)
    assert {r["score"] for r in quality.score_quality(odd_docs, untrained).collect()} == {0.5}
    assert quality.score_quality(no_docs, untrained).count() == 0


def test_fingerprints_locate_edits():
    a = "One sentence. Two.\nNext line here.\n\nSection two, first line.\nLast line."
    b = a.replace("first", "other")
    pa, pb = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert pa == fingerprints.fingerprint(str(a)) and pa != pb
    assert fingerprints.changed_paragraphs(pa, pb) == [(1, 0)]
    assert 0.5 < fingerprints.likeness(pa, pb) < 1 == fingerprints.likeness(pa, pa)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != fingerprints.fingerprint(" ")
    assert fingerprints.likeness(fingerprints.fingerprint("x"), fingerprints.fingerprint("")) == 0


def test_inserted_words_change_few_leaves():
    spaced, unspaced = prose(21, 300), "".join(chr(0x4E00 + i * 37 % 5000) for i in range(400))
    for text in (spaced, unspaced, "a. b!\tc  d", "", " "):
        assert "".join(fingerprints.cut_leaves(text)) == text
    whole = fingerprints.fingerprint(spaced)
    assert fingerprints.likeness(whole, fingerprints.fingerprint("new " + spaced)) > 0.97
    assert 0.4 < fingerprints.likeness(fingerprints.fingerprint(unspaced), fingerprints.fingerprint(unspaced[:200] + "x" * 200)) < 0.8


@pytest.mark.parametrize("crowded, rare", [(1000, 50), (3, 2), (3, 1000)])
def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs, monkeypatch, crowded, rare):
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    monkeypatch.setattr(near_dedup, "RARE", rare)
    rng, rows = random.Random(3), []
    for i in range(300):  # one large family of edits, some at the edge of the limit, and single texts
        words = prose(11, 150).split() if i < 200 else prose(1000 + i, rng.randint(1, 200)).split()
        for _ in range(rng.randint(0, 6) if i < 200 else 0):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9999)}"
        rows.append((i, " ".join(words)))
    # Beginnings of one text, each linked with those of nearly its length only.
    long_text = prose(12, 400).split()
    rows += [(300 + k, " ".join(long_text[:n])) for k, n in enumerate(range(399, 10, -7))]
    # Pages from one template, most of them just under the limit, some with more of their own text in common.
    for i in range(150):
        own = prose(5000 + i, rng.randint(8, 50)) if i % 3 else prose(5000 + i // 9, 40) + " " + prose(6000 + i, rng.randint(0, 9))
        rows.append((len(rows), prose(13, 150) + " " + own))

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    got = near_dedup.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), top(i)) for i in sets}
    found = near_dedup.link_documents(odd_docs).filter("doc_id is not null").collect()
    named = {r["doc_id"]: r["component_id"] for r in found}
    assert named[2] == named[3] == named[9] == 1 and named[8] == 7 and named[17] == 16 and named[4] == 4
    assert near_dedup.link_documents(no_docs).count() == 0


def test_near_copies_without_an_id_are_linked(spark):
    text, other = prose(21, 150), prose(22, 150)
    rows = [(None, text + " one"), (5, text), (None, other), (None, other + " two"), (None, other), (7, prose(23, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_dedup.link_documents(docs).collect()), key=repr)
    assert got == [(5, 5), (7, 7), (None, 5), (None, None), (None, None), (None, None)]
    kept = [tuple(r) for r in near_dedup.keep_one_per_component(docs).collect()]
    assert len(kept) == 3 and {rows[1], rows[5]} < set(kept)


def test_components_of_a_long_path(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 500L, 400L"))
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_pipeline_stages_take_effect(spark, data_root, odd_docs, no_docs):
    base = os.path.join(data_root, "sf0.001")
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, base).cache()
            assert docs.columns == odd_docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, base).count() >= docs.count()
    assert corpus_pipeline.run(spark, base).count() > 0
