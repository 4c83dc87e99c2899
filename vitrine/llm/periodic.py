"""Periodic runs: words that repeat in a cycle, as in looping generations or tables of filler.

A run is a stretch of at least ``LEAST_WORDS`` words that goes through a
cycle at least ``LEAST_CYCLES`` times, that no neighbouring word prolongs,
with its shortest possible period.  Runs are found by seed and extend.  Words
one period apart are equal over a run's whole length but its last cycle, so a
run with a period of ``low`` or more shares at least ``3 * low`` words with
itself.  Sequences of that many words are the seeds: where one comes back
within the same document, the distance is the period, and the match is
extended both ways along that distance.  A table holds how far each distance
has been covered, so that the other seeds of a run aren't extended again.

Periods are searched in classes.  Within a class a seed is at least twice as
long as the periods, less two words; it then can't come back sooner than after
one period, so its next occurrence is enough and the pairs never outnumber the
words, whatever a text repeats.

Only words inside a repeated sequence of five take part at all: every run
consists of such words, and prose has few.

Defined results for odd input: a null text counts as empty and has no runs;
repeated rows each get their own row; an empty table gives an empty result;
texts of any length are read whole; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_CYCLES = 4
# Words that the shortest run shares with itself one period on.
FIRST_SEED = 5
# Text that one pass works on; a longer document has a pass of its own.
PASS_BYTES = 4_000_000

FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def period_classes(longest: int) -> Iterator[tuple[int, int, int]]:
    """``(lowest period, highest period, words of a seed)`` for runs of up to ``longest`` words."""
    low, seed = 1, FIRST_SEED
    while LEAST_CYCLES * low <= longest:
        high = (seed + 2) // 2
        yield low, high, seed
        low = high + 1
        seed = (LEAST_CYCLES - 1) * low


def joint_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number per pair of numbers, equal where the pairs are."""
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values[i + by]`` at place ``i``; 0 beyond the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def repeated_words(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which words lie in a sequence of ``FIRST_SEED`` words that occurs twice in their document.

    Sequences are compared by hash: one that is taken for another by chance only adds words to look at.
    """
    n = len(words) - FIRST_SEED + 1
    if n < 2:
        return np.zeros(len(words), bool)
    key = document[:n].astype("uint64")
    for k in range(FIRST_SEED):
        key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k].astype("uint64")
    key = (key ^ key >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    inside = np.flatnonzero(document[:n] == document[FIRST_SEED - 1:])
    order = inside[np.argsort(key[inside])]
    same = key[order[1:]] == key[order[:-1]]
    starts = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(words) + 1, "int64")
    change[starts] += 1
    change[starts + FIRST_SEED] -= 1
    return change[:-1].cumsum() > 0


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal leading values."""
    at, step = 0, 64
    while at < len(left):
        other = np.flatnonzero(left[at:at + step] != right[at:at + step])
        if len(other):
            return at + int(other[0])
        at, step = at + step, step * 4
    return len(left)


def find_runs(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` in numbered words; ``document`` tells which words belong together."""
    place = np.flatnonzero(repeated_words(words, document))
    if not len(place):
        return []
    # Stretches of neighbouring words, each closed by a number that occurs nowhere else.
    first = np.flatnonzero(np.r_[True, (np.diff(place) > 1) | (np.diff(document[place]) != 0)])
    stretch = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(place)]))
    ends = np.r_[first[1:], len(place)]
    text = np.insert(words[place], ends, words.max() + 1 + np.arange(len(first)))
    place, stretch = np.insert(place, ends, -1), np.insert(stretch, ends, np.arange(len(first)))
    names, named, found = text, 1, []
    for low, high, seed in period_classes(int(np.bincount(stretch).max()) - 1):
        long_enough = (np.bincount(stretch) > max(LEAST_WORDS, LEAST_CYCLES * low))[stretch]
        text, place, stretch, names = (x[long_enough] for x in (text, place, stretch, names))
        if not len(text):
            break
        while 2 * named <= seed:
            names, named = joint_names(names, ahead(names, named)), 2 * named
        seeds = names if named == seed else joint_names(names, ahead(names, seed - named))
        order = np.argsort(seeds, kind="stable")
        one, two = order[:-1], order[1:]
        pair = (seeds[one] == seeds[two]) & (two - one >= low) & (two - one <= high) & (stretch[one] == stretch[two])
        starts, lags = one[pair], (two - one)[pair]
        covered: dict[int, int] = {}
        for k in np.lexsort((starts, lags)):
            start, lag = int(starts[k]), int(lags[k])
            if start < covered.get(lag, 0):
                continue
            stop = start + matching(text[start:len(text) - lag], text[start + lag:])
            start -= matching(text[:start][::-1], text[lag:start + lag][::-1])
            covered[lag] = stop
            if stop - start + lag >= max(LEAST_WORDS, LEAST_CYCLES * lag):
                found.append((int(place[start]), stop - start + lag, lag))
    return sorted(found)


def search(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs and collapsed texts of a batch with ``doc_id`` and ``text``."""
    lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
    flat, document = lists.flatten(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    real = pc.not_equal(flat, "")
    flat, document = flat.filter(real), document[real.to_numpy(zero_copy_only=False)]
    begins = np.searchsorted(document, np.arange(len(lists) + 1))
    found = find_runs(flat.dictionary_encode().indices.to_numpy().astype("int64"), document) if len(flat) else []
    kept = np.ones(len(flat), bool)
    for start, length, period in found:
        kept[start + period:start + length] = False
    owner = document[[start for start, _, _ in found]] if found else np.zeros(0, "int64")
    table = np.array(found, "int64").reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(table[:, 0] - begins[owner]), pa.array(table[:, 1]), pa.array(table[:, 2])],
                                      fields=list(RUN))
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, kept.cumsum()][begins], pa.int32()), flat.filter(pa.array(kept)))
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(lists) + 1)), pa.int32()), runs),
        pc.binary_join(left, " ")], ["doc_id", "runs", "collapsed"])


def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype("int64").cumsum()
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + PASS_BYTES, side="right")))
            yield search(batch.slice(at, stop - at))
            at = stop


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, runs, collapsed``.

    ``runs`` holds ``start, length, period`` in words, by start, then period.
    ``collapsed`` is the text, its words joined by one space, without those
    that any run holds after its first cycle.
    """
    return docs.select("doc_id", "text").mapInArrow(search_batches, FOUND)


def most_repeated(runs: Column) -> Column:
    """The run with most cycles, as an exact fraction; of equals the first."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its most repeated run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("most", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
