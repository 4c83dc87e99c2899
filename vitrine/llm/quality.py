"""Document quality from a small boosted-tree model over text statistics.

Each document becomes a fixed row of statistics: shares of character classes
from one byte histogram, word lengths, and how much words and lines repeat.
Gradient-boosted trees of fixed depth are grown on histograms of binned
statistics and stored as flat arrays, so scoring a batch is ``DEPTH`` rounds
of numpy indexing per tree.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, picked by a
hash of their id; that bound is what reaches the driver.  Scoring covers every
whole text and shuffles nothing.  A fifth of the ids is never learnt from.

Defined results for odd input: a null text counts as empty and is scored like
any other; repeated rows get equal scores; a null id is never held out and
never learnt from; with no labels every score is 0.5; an empty table gives an
empty result; other columns, and the language, source and id, are not inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

SAMPLE_ROWS = 16_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
SMOOTH = 5.0
ACCEPTED = 0.3

SCORES = "doc_id long, score double"

_BYTES = np.arange(256)
_CLASSES = np.stack([np.isin(_BYTES, list(group)) for group in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:", b"!?", b"|", b"#$%&*@^~=+<>\\/_{}[]",
    b"()'\"-", range(128, 192))]).astype("float64").T


def statistics(text: str | None) -> list[float]:
    """Statistics of one text; all are shares or means, apart from its length."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), "uint8")
    words, lines = text.split(), text.split("\n")
    n, n_words = max(len(raw), 1), max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [*(np.bincount(raw, minlength=256) @ _CLASSES / n), np.log1p(len(raw)), len(raw) / n_words,
            len(set(words)) / n_words, again / n_words, pairs / n_words, len(set(lines)) / len(lines),
            max(map(len, words), default=0) / n_words]


@dataclass
class Trees:
    """Boosted trees as arrays: inner node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), "int64")
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit boosted trees by logistic loss; each level is split on histograms of gradients."""
    inner, leaves, width = 2 ** DEPTH - 1, 2 ** DEPTH, x.shape[1] if x.ndim == 2 else 0
    if not len(y):
        return Trees(0.0, np.zeros((0, inner), "int64"), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate / (1 - rate)))
    total, grown = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, cut = np.zeros(inner, "int64"), np.full(inner, np.inf), np.full(inner, BINS)
        node = np.zeros(len(y), "int64")
        for level in range(DEPTH):
            first, n = 2 ** level - 1, 2 ** level
            best = np.full(n, 1e-6)
            for f in range(width):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, n * BINS).reshape(n, BINS)
                h = np.bincount(cell, weight, n * BINS).reshape(n, BINS)
                left, low, all_g, all_h = g.cumsum(1), h.cumsum(1), g.sum(1)[:, None], h.sum(1)[:, None]
                gain = left ** 2 / (low + SMOOTH) + (all_g - left) ** 2 / (all_h - low + SMOOTH) - all_g ** 2 / (
                    all_h + SMOOTH)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                for k in np.flatnonzero(gain.max(1) > best):
                    best[k], i = gain[k, at[k]], first + k
                    feature[i], threshold[i], cut[i] = f, edges[f][at[k]], at[k]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + SMOOTH)
        total += value[leaf]
        grown.append((feature, threshold, value))
    return Trees(base, *(np.stack(a) for a in zip(*grown, strict=True)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the model on a bounded sample of labelled documents that are not held out."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [statistics(t) for t in batch["text"]]})

    known = labels.select("doc_id", "quality").dropna().filter(~held_out(F.col("doc_id")))
    # At most sample_rows pairs of numbers, so every task can hold them.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("quality", "text").mapInPandas(
        measure, "quality double, x array<double>").toPandas()
    return fit_trees(np.array(rows["x"].tolist()), rows["quality"].to_numpy("float64"))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """Per document ``doc_id, score``."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(
                    np.array([statistics(t) for t in batch["text"]]))})

    return docs.select("doc_id", "text").mapInPandas(score, SCORES)


def keep_accepted(docs: DataFrame, model: Trees) -> DataFrame:
    """Rows of ``docs``, with all their columns, that the model accepts."""
    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([statistics(t) for t in batch.column("text").to_pylist()])
                yield batch.filter(pa.array(model.score(x) >= ACCEPTED))

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
