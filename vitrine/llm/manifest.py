"""Merkle manifest of a document table: one root that covers every row, and a proof per row.

A leaf is the digest of a row's fields.  The leaves of a source, by id, form a
tree in which every ``FANOUT`` neighbours become the digest of their joined
digests; a last group may be smaller.  The tops of these trees, in order of
source, form the tree of the whole table.

A tree is cut into aligned blocks of ``FANOUT ** BLOCK_LEVELS`` leaves.  A block
holds each of its levels as one string of hex digests, so a parent is the
digest of a substring at a fixed place and the siblings of a node are the two
substrings beside it.  The blocks' tops are the leaves of the next round, which
is smaller by the size of a block, until one is left.  Proofs then come down the
same way: a block's own proof is joined to it and put behind those of its leaves.

No task holds more than one block of one source at a time.  Rows are numbered
by a range partitioning and the row counts of its parts, so one source may hold
any share of the table.

Defined results for odd input: null fields are part of a leaf as ``-``; rows with
one id follow each other in order of their digests; null ids come first; the null
source is the first of the sources; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored

FANOUT = 3
BLOCK_LEVELS = 6
BLOCK = FANOUT ** BLOCK_LEVELS
DIGEST = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: binary, right: binary>>"


def digest(data: Column) -> Column:
    """Lower-case hex SHA-256, as bytes: substrings of bytes are found without counting characters."""
    return F.sha2(data, 256).cast("binary")


def leaf(fields: list[Column]) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its text, or ``-`` where it is null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(F.concat(*parts))


def nodes(level: Column) -> Column:
    """Number of digests in a level."""
    return (F.octet_length(level) / DIGEST).cast("int")


def part(level: Column, start: Column, stop: Column) -> Column:
    """Digests ``start`` to ``stop``, end exclusive."""
    return F.substring(level, (start * DIGEST + 1).cast("int"), ((stop - start) * DIGEST).cast("int"))


def parents(level: Column) -> Column:
    """The next level of a tree."""
    groups = F.sequence(F.lit(0), F.ceil(nodes(level) / FANOUT).cast("int") - 1)
    return F.array_join(F.transform(groups, lambda g: F.sha2(part(level, g * FANOUT, (g + 1) * FANOUT), 256)), "").cast("binary")


def block_levels(leaves: Column, alone: Column) -> Column:
    """All levels of a block, leaves first.

    A block that is ``alone`` in its tree ends with one node; the others end at
    the level where all blocks of the tree meet.
    """
    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when(alone & (nodes(last) == 1), levels).otherwise(F.array_append(levels, parents(last)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(leaves), climb)


def path_inside(levels: Column, place: Column) -> Column:
    """Siblings left and right of the node above leaf ``place`` (from 0), on every level but the last."""
    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FANOUT), height)).cast("int")
        first = node - node % FANOUT
        return F.struct(part(level, first, node).alias("left"), part(level, node + 1, first + FANOUT).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def fold(node: Column, path: Column) -> Column:
    """The root that ``node`` and its siblings lead to."""
    return F.aggregate(path, node, lambda below, beside: digest(F.concat(beside["left"], below, beside["right"])))


def siblings(path: Column) -> Column:
    """All digests of a path in one string, lowest level first, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"]).cast("string")), "")


def number_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 in every ``tree`` by ``keys``, and ``total``, the tree's rows, without sorting a tree in one task."""
    dealt = stored(rows.repartitionByRange("tree", *keys).sortWithinPartitions("tree", *keys).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "manifest-ranges")
    ranges = dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shifts = ranges.select("tree", "range", F.sum("n").over(tree).alias("total"), (
        F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return dealt.join(shifts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def build_blocks(leaves: DataFrame, carried: list[str]) -> DataFrame:
    """Blocks ``tree, block, total, rows, levels`` of numbered leaves; ``rows`` holds ``place`` and the ``carried`` columns."""
    found = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "leaf", *carried))).alias("found"))
    digests = F.array_join(F.transform("found", lambda r: r["leaf"].cast("string")), "").cast("binary")
    rows = F.transform("found", lambda r: F.struct(r["place"].alias("place"), *[r[c].alias(c) for c in carried]))
    return stored(found.select("tree", "block", "total", rows.alias("rows"), digests.alias("leaves")).select(
        "tree", "block", "total", "rows", block_levels(F.col("leaves"), F.col("total") <= BLOCK).alias("levels")), "manifest-blocks")


def climb(blocks: DataFrame) -> DataFrame:
    """For every block ``tree, block, onward, top``: the path from its last node to the top of its tree."""
    last = F.element_at("levels", -1)
    alone = blocks.filter(F.col("total") <= BLOCK).select("tree", "block", F.array().cast(PATH).alias("onward"), last.alias("top"))
    others = blocks.filter(F.col("total") > BLOCK)
    if others.isEmpty():
        return alone
    tops = others.select("tree", F.col("block").alias("place"), last.alias("leaf"), F.ceil(F.col("total") / BLOCK).alias("total"))
    above = build_blocks(tops, [])
    found = leaf_paths(above, climb(above))
    return alone.union(found.select("tree", F.col("place").alias("block"), "path", "top"))


def leaf_paths(blocks: DataFrame, onward: DataFrame) -> DataFrame:
    """``leaf``, ``path``, ``place`` and carried columns of every row, and what else ``onward`` has on its block."""
    inside = F.col("r.place") % BLOCK
    others = [c for c in onward.columns if c not in ("block", "onward")]
    joined = blocks.drop("total").join(onward, ["tree", "block"])
    return joined.select(*others, "levels", "onward", F.explode("rows").alias("r")).select(
        *others, "r.*", part(F.col("levels")[0], inside, inside + 1).alias("leaf"),
        F.concat(path_inside(F.col("levels"), inside), "onward").alias("path"))


def build_manifest(rows: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Per row ``doc_id, source, leaf, subroot, root, path`` and the ``carried`` columns.

    ``rows`` has ``doc_id``, ``source`` and ``leaf``.  ``path`` leads from the
    leaf over the ``subroot`` of its source to the ``root`` of the table.
    """
    kept = ["doc_id", "source", *(carried or [])]
    # Sources in order of their bytes, null first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    blocks = build_blocks(number_rows(rows.select(*kept, "leaf", tree.alias("tree")), ["doc_id", "leaf"]), kept)
    to_subroot = stored(climb(blocks), "manifest-paths")
    subroots = to_subroot.groupBy("tree").agg(F.first("top").alias("leaf"))
    sources = build_blocks(number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf"), ["name"]), ["name"])
    to_root = leaf_paths(sources, climb(sources)).select(F.col("name").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    onward = to_subroot.join(to_root, "tree").select(
        "tree", "block", F.col("top").alias("subroot"), "root", F.concat("onward", "last").alias("onward"))
    return leaf_paths(blocks, onward).select(*kept, "leaf", "subroot", "root", "path")


def audit_copies(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``docs`` has the columns of documents and ``received``, the text that
    arrived.  Per document: its leaf, the roots, the digest of its proof, the
    root that the received text leads to and whether that is the manifest's.
    """
    fields = [F.col(name) for name in FIELDS]
    leaves = docs.select("doc_id", "source", leaf(fields).alias("leaf"), leaf([*fields[:-1], F.col("received")]).alias("arrived"))
    found = build_manifest(stored(leaves, "manifest-leaves"), ["arrived"])
    return found.withColumn("folded", fold(F.col("arrived"), F.col("path"))).select(
        "doc_id", *[F.col(c).cast("string").alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), F.col("folded").cast("string").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
