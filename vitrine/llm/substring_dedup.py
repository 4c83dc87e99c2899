"""Remove passages of 50 bytes or more that an earlier document already has.

A byte goes if any 50-byte string over it also starts in a document with a
smaller id.  Whole copies of an earlier text are found by hash and need no further search.
For the others it takes four steps:

1. Every 50-byte window has an anchor, the smallest hash of the 20-byte
   strings inside it.  Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so a document has about one anchor per 16
   bytes.  Anchors that occur in one text only are done with.
2. Around the others the text is cut into pieces, one per run of windows with
   the same anchor.  Equal pieces are combined; only the first document of a
   piece can have anything new in it.
3. Different pieces with the same anchor meet in one task.  Their suffixes are
   sorted in shards of bounded size and the shards' Burrows-Wheeler transforms
   are merged by interleave refinement, which yields the repeated windows and,
   with them, the first document of each.  An anchor with more pieces than a
   task should hold is cut into single windows, which are grouped by content.
4. The spans go back to their documents, where they are united and removed.

Texts cross the network twice, compressed.

Defined results for odd input: a null text counts as empty; a text under 50
bytes stays whole; rows that share an id are never matched with each other, and
what is removed from one of them goes from all, as an id stands for one text; a
null id is neither earlier nor later than any other, so its text stays whole;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.bwt import Transform, repeated_blocks, words_at
from vitrine.session import stored
from vitrine.sources.tables import read_table

LENGTH = 50
GRAM = 20
# Bytes of pieces that are merged together, in shards of a quarter: little enough for the processor's cache.
TASK_BYTES = 1 << 18
SHARDS = 4
# An anchor with more different pieces, or more bytes in them than are merged together, is cut into single windows.
MOST_PIECES = 5_000
# Windows of one piece.  A long run, as of one character, is cut into pieces that are mostly equal and so combine.
MOST_WINDOWS = 4_000

PIECES = "doc_id long, start long, windows long, anchor long, piece_key long, piece binary"
REPEATS = "anchor long, piece_key long, doc_id long, first long, last long"

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_KEPT = np.uint64((1 << 48) - 1)  # shorter hashes compress better in shuffles


def anchor_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first start, number of windows, anchor."""
    if len(data) < LENGTH:
        return (np.empty(0, "int64"),) * 3
    words = words_at(np.frombuffer(data, "uint8"))
    n = len(data) - GRAM + 1
    low = (words[:n] * _A) ^ (words[8:n + 8] * _B) ^ (words[GRAM - 8:n + GRAM - 8] * _C)
    low = ((low ^ low >> np.uint64(31)) * _B) >> np.uint64(16) & _KEPT
    span, wanted = 1, LENGTH - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.concatenate([[0], 1 + np.flatnonzero(low[1:] != low[:-1])])
    return starts, np.diff(np.append(starts, len(low))), low[starts].astype("int64")


def pack_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as compressed UTF-8, for ``mapInPandas``."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "packed": [
            pack((t or "").encode("utf-8", "replace")) for t in batch["text"]]})


def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct anchors of each document, for ``mapInPandas``."""
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "anchors": [
            np.unique(anchor_runs((t or "").encode("utf-8", "replace"))[2]) for t in batch["text"]]})


def split_runs(starts: np.ndarray, windows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same runs with at most ``MOST_WINDOWS`` windows each."""
    parts = -(-windows // MOST_WINDOWS)
    run = np.repeat(np.arange(len(parts)), parts)
    done = (np.arange(len(run)) - np.repeat(parts.cumsum() - parts, parts)) * MOST_WINDOWS
    return starts[run] + done, np.minimum(windows[run] - done, MOST_WINDOWS), anchors[run]


def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of each document around its ``anchors``, for ``mapInPandas``."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        found, pieces = [], []
        for doc_id, packed, wanted in zip(batch["doc_id"], batch["packed"], batch["anchors"], strict=True):
            data = unpack(packed)
            starts, windows, anchors = anchor_runs(data)
            chosen = np.isin(anchors, wanted)
            starts, windows, anchors = split_runs(starts[chosen], windows[chosen], anchors[chosen])
            found.append(np.stack([np.full(len(starts), doc_id), starts, windows, anchors]))
            pieces += [data[a:a + n + LENGTH - 1] for a, n in zip(starts.tolist(), windows.tolist(), strict=True)]
        if pieces:
            yield pd.DataFrame(np.concatenate(found, 1).T, columns=["doc_id", "start", "windows", "anchor"]).assign(
                piece_key=np.array([xxhash.xxh3_64_intdigest(p) for p in pieces], "uint64").view("int64"), piece=pieces)


def find_repeats(pieces: pd.DataFrame) -> pd.DataFrame:
    """Windows of each piece that an earlier document's piece has too, as runs ``first`` to ``last``."""
    strings = pieces["piece"].tolist()
    sizes = np.array([len(s) + 1 for s in strings])
    shard = (sizes.cumsum() - 1) * SHARDS // sizes.sum()
    parts, offset = [], 0
    for k in np.unique(shard):
        chosen = np.flatnonzero(shard == k)
        parts.append(Transform(strings[chosen[0]:chosen[-1] + 1], offset))
        offset += int(sizes[chosen].sum())
    position, left, block = repeated_blocks(parts, LENGTH)
    whole = left >= LENGTH
    position, block = position[whole], block[whole]
    owner = np.repeat(np.arange(len(strings)), sizes)[position]
    doc = pieces["doc_id"].to_numpy("int64")[owner]
    starts = np.concatenate([[0], 1 + np.flatnonzero(block[1:] != block[:-1])])
    earliest = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(block))))
    again = np.sort(position[earliest < doc])
    if not len(again):
        return pd.DataFrame({c: np.empty(0, "int64") for c in ("anchor", "piece_key", "doc_id", "first", "last")})
    # Windows of different pieces are never neighbours: a terminator and short suffixes lie between.
    breaks = np.flatnonzero(np.diff(again) > 1)
    first, last = again[np.append(0, breaks + 1)], again[np.append(breaks, len(again) - 1)]
    owner = np.searchsorted(sizes.cumsum(), first, "right")
    begin = (sizes.cumsum() - sizes)[owner]
    return pieces[["anchor", "piece_key", "doc_id"]].iloc[owner].assign(first=first - begin, last=last - begin)


def repeats_by_window(pieces: DataFrame) -> DataFrame:
    """The same runs for anchors with very many pieces, each window on its own, grouped by its bytes."""
    windows = pieces.select("anchor", "piece_key", "doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("piece") - LENGTH + 1),
        lambda i: F.substring("piece", i, F.lit(LENGTH)))).alias("first", "window"))
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    again = windows.join(earliest, "window").filter("earliest < doc_id")
    # Neighbouring windows become one run; a piece has at most MOST_WINDOWS.
    piece = ["anchor", "piece_key", "doc_id"]
    run = F.col("first") - F.row_number().over(Window.partitionBy(*piece).orderBy("first"))
    return again.withColumn("run", run).groupBy(*piece, "run").agg(
        F.min("first").cast("long").alias("first"), F.max("first").cast("long").alias("last")).drop("run")


def repeated_spans(docs: DataFrame, packed: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Byte spans ``doc_id, start, stop`` covered by windows of earlier documents; spans may overlap.

    ``packed`` holds the same documents' compressed texts.
    """
    texts = docs.select("doc_id", "text").filter("doc_id is not null").withColumn("text_key", F.xxhash64("text"))
    keys = stored(texts.select("doc_id", "text_key", F.xxhash64(F.lit(1), "text").alias("second_key"), F.octet_length(
        "text").cast("long").alias("n")), "text-keys")
    earliest = keys.groupBy("text_key", "second_key").agg(F.min("doc_id").alias("earliest"), F.count("*").alias(
        "copies")).filter("copies > 1")
    whole = stored(keys.join(earliest, ["text_key", "second_key"]).filter(f"doc_id > earliest and n >= {LENGTH}").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("n").alias("stop")), "whole-copies")

    listed = texts.mapInPandas(list_anchors, "doc_id long, text_key long, anchors array<long>").select(
        F.explode("anchors").alias("anchor"), "doc_id", "text_key")
    same = Window.partitionBy("anchor")
    shared = stored(listed.withColumns({"low": F.min("text_key").over(same), "high": F.max("text_key").over(same)}).filter(
        "low < high").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    pieces = stored(packed.join(shared.join(whole, "doc_id", "left_anti"), "doc_id").mapInPandas(
        cut_pieces, PIECES), "pieces", "zstd")

    firsts = pieces.groupBy("anchor", "piece_key").agg(F.min("doc_id").alias("doc_id"), F.first("piece").alias("piece"))
    length = F.octet_length("piece")
    meeting = stored(firsts.withColumns({"n": F.count("*").over(same), "size": F.sum(length).over(same)}), "distinct-pieces", "zstd")
    few = (F.col("n") <= most_pieces) & (F.col("size") <= TASK_BYTES)
    mergeable = meeting.filter((F.col("n") > 1) & few)
    size = mergeable.agg(F.sum(length)).first()[0] or 0
    merged = mergeable.select("anchor", "piece_key", "doc_id", "piece").groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(size // TASK_BYTES + 1))).applyInPandas(find_repeats, REPEATS)
    repeats = stored(merged.union(repeats_by_window(meeting.filter((F.col("n") > 1) & ~few))), "repeats")

    places = pieces.select("anchor", "piece_key", "doc_id", "start", "windows")
    first_docs = meeting.select("anchor", "piece_key", F.col("doc_id").alias("first_doc"))
    copies = places.join(first_docs, ["anchor", "piece_key"]).filter("doc_id > first_doc").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("stop"))
    partly = places.join(repeats, ["anchor", "piece_key", "doc_id"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("stop"))
    return whole.union(copies).union(partly)


def unite(spans: list | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Per document ``doc_id, n_bytes, spans, kept``: the removed byte spans and the bytes that stay."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts, spans = [unpack(t) for t in batch["packed"]], [unite(s) for s in batch["found"]]
            kept = []
            for data, gone in zip(texts, spans, strict=True):
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts], "spans": [
                [{"start": a, "stop": b} for a, b in s] for s in spans], "kept": kept})

    packed = docs.select("doc_id", "text").mapInPandas(pack_texts, "doc_id long, packed binary")
    found = stored(repeated_spans(docs, packed, most_pieces).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("found")), "spans")
    return packed.join(found, "doc_id", "left").select("doc_id", "packed", "found").mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
