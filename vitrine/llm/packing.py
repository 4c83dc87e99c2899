"""Pack documents into fixed-length token sequences by concatenating and cutting.

Pass one tokenizes every document once and stores the ids together with the
document's place inside its partition.  The partition totals, one number per
task, are summed up in partition order and give every document its global
offset.  Pass two cuts at multiples of the sequence length: a document that
crosses a boundary yields one piece on each side, and only the last sequence
can be short.

Documents keep the order in which they are read.  Defined results for odd
input: a null or empty text is the end marker alone; repeated rows are packed
as often as they occur; an empty table gives no pieces; a text of any length
is cut, never shortened; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import stored
from vitrine.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
END_OF_TEXT = "<|endoftext|>"
# Split pattern of the byte-level vocabulary files.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Documents handed back to Spark at once, so that a batch of long documents stays small.
ROWS_AT_ONCE = 500

TOKENS = "part int, doc_id long, before long, doc_tokens long, ids binary"


def load_vocabulary(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level vocabulary ``name`` of ``folder``; its end-of-text marker is the id after the last rank."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenizer_of(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function for ``mapInPandas`` that turns documents into token ids (little-endian, 4 bytes each)."""
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, part, before = load_vocabulary(folder), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[first:first + ROWS_AT_ONCE]
                ids = [np.array([*vocabulary.encode(text or "", allowed_special="all", disallowed_special=()),
                                 END_OF_DOCUMENT], "<u4") for text in rows["text"]]
                lengths = np.array([len(x) for x in ids], "int64")
                ends = before + lengths.cumsum()
                yield pd.DataFrame({"part": part, "doc_id": rows["doc_id"].array, "before": ends - lengths,
                                    "doc_tokens": lengths, "ids": [x.tobytes() for x in ids]})
                before = int(ends[-1])
    return tokenize


def pack(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; every id lies in exactly one."""
    tokens = stored(docs.select("doc_id", "text").mapInPandas(tokenizer_of(tokenizer_dir), TOKENS), "tokens", "zstd")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    # One row per task of the first pass.
    bases = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence):
        begin = F.greatest(sequence * length, F.col("at"))
        stop = F.least((sequence + 1) * length, F.col("at") + F.col("doc_tokens"))
        start = begin - F.col("at")
        return F.struct(
            start.alias("start"), (stop - begin).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - begin) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (begin - sequence * length).alias("offset"))

    pieces = F.transform(F.sequence(F.floor(F.col("at") / length), last), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces)).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def assemble(pieces: DataFrame, length: int = SEQUENCE_TOKENS, padding: int = 0) -> DataFrame:
    """Whole sequences ``sequence_id, ids`` from their pieces.

    A short last sequence is padded to ``length`` unless its own length is a
    power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("hex"))))
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), F.array_join(F.transform(parts, lambda p: p["hex"]), "").alias("hex"))
    whole = F.when(F.bit_count("n") == 1, F.col("hex")).otherwise(
        F.rpad("hex", length * 8, int(padding).to_bytes(4, "little").hex()))
    return joined.select("sequence_id", F.unhex(whole).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with a checksum of their ids.

    ``tokenizer_dir`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``.
    """
    pieces = pack(read_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
