"""Periodic runs against a search of every period.  Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from vitrine.llm import periodic


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start) + 1
    return sorted(found)


def looping_text(rng: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < rng.randint(0, 150):
        cycle = [rng.choice("ab" if rng.random() < 0.6 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 13, 14, 22, 30]))]
        words += cycle * rng.randint(1, 6) + cycle[:rng.randint(0, len(cycle))]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(8)
    texts = [looping_text(rng) for _ in range(800)]
    docs = spark.createDataFrame([(i, " \t".join(t), 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in periodic.periodic_runs(docs.repartition(4)).collect():
        words = texts[row["doc_id"]]
        runs = every_run(words)
        assert [tuple(r) for r in row["runs"]] == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_report_on_odd_texts(spark):
    long_cycle = [str(i) for i in range(30_000)]
    texts = [None, "", " \n", "a b c", "a " * 5, "a " * 6, "x " + "a b " * 4 + "a", "c c c c c c " + "a b " * 3 + "a b",
             " ".join(long_cycle * 4), "a " * 6, "é b " * 6]
    got = {r["doc_id"]: tuple(r)[1:6] for r in periodic.run_report(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    none = (0, None, None, None, None)
    assert got == {0: none, 1: none, 2: none, 3: none, 4: none, 5: (1, 0, 6, 1, 6000), 6: (1, 1, 9, 2, 4500),
                   7: (2, 0, 6, 1, 6000), 8: (1, 0, 120_000, 30_000, 4000), 9: (1, 0, 6, 1, 6000), 10: (1, 0, 6, 1, 6000)}
    row = periodic.run_report(spark.createDataFrame([(1, "a b " * 4 + "z z z z z z")], "doc_id long, text string")).first()
    assert row["runs_sha256"] == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b z").hexdigest()
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
