"""Near duplicates: documents whose five-word shingle sets have a Jaccard similarity of at least 0.8.

Documents with identical sets are collapsed first.  The rest meet in tiles: a
tile holds the documents that agree on three minimum hashes.  With 32 tiles a
document, a pair at the limit of 0.8 meets in none with a probability of
1e-10; closer pairs even less.  Tiles are banded by set size: a set is compared
with those of its own band and the next larger one, since the smaller of two
linked sets has at least 0.8 times the elements of the larger.  A 512-bit
parity signature bounds the overlap from above: every shingle that only one
side has flips one bit.  What passes is decided by the exact intersection of
the two sorted shingle arrays.

A tile never lists all its pairs.  First each document is compared with the
one of the smallest id, which is linear and settles groups of copies of any
size.  All tiles of such a group tend to agree on that document, so few pairs
are read.  Then only documents of one tile that are still in different
components are compared with each other.

Pages from one template can fill a tile without ever linking.  In such crowded
tiles two documents are compared only if they share a rare shingle.  In any
fixed order of all shingles, the first one that two linked sets share is among
the first ninth of the smaller set and the first fifth of the larger.  With
rare shingles in front, a pair that shares none there can link only if both
sets run out of rare shingles before that point; those are compared in their
tile as usual, so no link is lost.

Defined results for odd input: a document without words has an empty set and
no links; with fewer than five words the whole sequence is its one shingle;
repeated rows are identical sets; a null id links like any other but never
names a component, so one without any id has a null name; equal texts without
an id count as one document; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.session import stored
from vitrine.sources.tables import read_table

SHINGLE_WORDS = 5
TILES = 32
AGREE = 3
SIGNATURE_BITS = 512
# Largest set of a band over its smallest: a little more than two linked sets can differ by.
BAND_WIDTH = 1.26
# Documents that make a tile crowded, and documents that a rare shingle occurs in at most.
CROWDED = 1000
RARE = 50
# Shingles hashed together: small enough for the processor's cache.
HASHED_TOGETHER = 1 << 16

SIGNATURES = "doc_id long, n long, set_key binary, tiles array<long>, bits array<long>"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, TILES * AGREE), "uint64")
_SEEDS[1] |= np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, "uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, "uint64")
    for i in range(width):
        out = (out ^ hashes[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def tile_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each set (none empty) the keys of its tiles, each made of ``AGREE`` minimum hashes."""
    keys = np.empty((len(sets), TILES), "uint64")
    sizes = np.array([len(s) for s in sets])
    chunk = (sizes.cumsum() - 1) // HASHED_TOGETHER
    for c in np.unique(chunk):
        rows = np.flatnonzero(chunk == c)
        values = np.concatenate([sets[i] for i in rows])
        starts = sizes[rows].cumsum() - sizes[rows]
        for tile in range(TILES):
            key = np.full(len(rows), tile, "uint64")
            for k in range(tile * AGREE, (tile + 1) * AGREE):
                key = (key ^ np.minimum.reduceat((values ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)) * _MIX
                key ^= key >> np.uint64(29)
            keys[rows, tile] = key
    return keys


def signature(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles per hash bucket, as 64-bit integers."""
    counts = np.bincount((shingles % np.uint64(SIGNATURE_BITS)).astype("int64"), minlength=SIGNATURE_BITS)
    return np.packbits(counts.astype("uint8") & 1).view("int64")


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signatures of documents, for ``mapInPandas``."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            rows = batch.iloc[first:first + 1000]
            sets = [shingle_set(t) for t in rows["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            tiles = [[] for _ in sets]
            if full:
                for i, keys in zip(full, tile_keys([sets[i] for i in full]).view("int64"), strict=True):
                    tiles[i] = keys
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].array, "n": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "tiles": tiles,
                "bits": [signature(s) for s in sets]})


def shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingle sets of documents as bytes, for ``mapInPandas``."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            rows = batch.iloc[first:first + 1000]
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "shingles": [shingle_set(t).tobytes() for t in rows["text"]]})


def may_link(a: str, b: str) -> Column:
    """Whether two signed documents can reach the limit, by set size and by signature."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
                  for i in range(SIGNATURE_BITS // 64)), F.lit(0))
    band = 10 * F.least(F.col(f"{a}.n"), F.col(f"{b}.n")) >= 8 * F.greatest(F.col(f"{a}.n"), F.col(f"{b}.n"))
    # Jaccard 0.8 leaves at most a ninth of both sizes to shingles that only one side has.
    return band & (9 * differ <= sizes)


def exact_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough."""
    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= 80 * (len(x) + len(y) - shared))
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(decide, "a long, b long")


def in_order(x: str, y: str) -> Column:
    """Whether ``x`` is the smaller set of two that are in different components and may link."""
    return F.expr(f"{x}.root != {y}.root and ({x}.n < {y}.n or {x}.n = {y}.n and {x}.id < {y}.id)") & may_link(x, y)


def pairs_in_tiles(rows: DataFrame, also: str = "true") -> DataFrame:
    """Pairs ``a, b`` of one tile that may link, smaller set first; ``also`` is one more condition on both sides ``x, y``."""
    band = F.floor(F.log("n") / math.log(BAND_WIDTH))
    smaller, larger = rows.withColumn("band", band), rows.withColumn("band", F.explode(F.array(band, band - 1)))
    return smaller.alias("x").join(larger.alias("y"), F.expr(
        f"x.tile = y.tile and x.band = y.band and x.id != x.hub and y.id != y.hub and {also}") & in_order("x", "y")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def single_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document and shingle, for ``mapInPandas``."""
    for batch in batches:
        for number, shingles in zip(batch["doc_id"], batch["shingles"], strict=True):
            yield pd.DataFrame({"id": number, "shingle": np.frombuffer(shingles, "int64")})


def pairs_in_crowds(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of crowded tiles that may link: those that share a rare shingle, and those of too few rare ones."""
    docs = rows.groupBy("id").agg(*[F.first(c).alias(c) for c in ("root", "n", "bits")])
    shingles = stored(sets.join(docs, sets["doc_id"] == docs["id"], "left_semi").mapInPandas(
        single_shingles, "id long, shingle long"), "shingles")
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("found")).filter(F.col("found") <= RARE)
    own = shingles.join(rare, "shingle").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("found", "shingle"))).alias("rare"))
    # How far into the smaller and the larger of two linked sets their first common shingle can be.
    signed = stored(docs.join(own, "id", "left").select(
        "id", "root", "n", "bits", F.coalesce(F.col("rare.shingle"), F.array().cast("array<long>")).alias("rare"),
        F.expr("int(n div 9 + 1)").alias("as_smaller"), F.expr("int(n div 5 + 1)").alias("as_larger")), "rare-shingles")

    def leading(length: str) -> DataFrame:
        return signed.select("id", "root", "n", "bits", F.explode(F.slice("rare", F.lit(1), F.col(length))).alias("shingle"))

    sharing = leading("as_smaller").alias("x").join(leading("as_larger").alias("y"), F.expr(
        "x.shingle = y.shingle") & in_order("x", "y")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    few = signed.select("id", (F.size("rare") < F.col("as_smaller")).alias("few_as_smaller"),
                        (F.size("rare") < F.col("as_larger")).alias("few_as_larger")).filter("few_as_larger")
    return sharing.union(pairs_in_tiles(rows.join(few, "id"), "x.few_as_smaller"))


def stand_in_ids(docs: DataFrame) -> tuple[Column, int]:
    """Ids without nulls, and the highest real one: a row without an id gets a higher one from its text."""
    highest = max(docs.agg(F.max("doc_id")).first()[0] or 0, 0)
    room = F.lit((1 << 63) - 1 - highest).cast("long")
    return F.coalesce("doc_id", F.pmod(F.xxhash64("text"), room) + F.lit(highest + 1).cast("long")), highest


def link_documents(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``; the smallest id that links reach names the component."""
    number, highest = stand_in_ids(docs)

    def real(name: str) -> Column:
        return F.when(F.col(name) <= highest, F.col(name)).alias(name)

    return link_numbered(docs.select(number.alias("doc_id"), "text")).select(real("doc_id"), "n_shingles", real("component_id"))


def link_numbered(docs: DataFrame) -> DataFrame:
    """The same for documents that all have an id."""
    signed = stored(docs.select("doc_id", "text").mapInPandas(sign, SIGNATURES), "signatures")
    # One document stands for all with the same shingle set.
    one_each = stored(signed.filter("n > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("tiles").alias("tiles"),
        F.first("bits").alias("bits")), "distinct-sets")
    facts = one_each.groupBy("id").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    members = one_each.select("id", F.explode("tiles").alias("tile"))
    hubs = members.groupBy("tile").agg(F.min("id").alias("hub"), F.count("*").alias("size")).filter("size > 1")
    shared = stored(members.join(hubs, "tile").select("tile", "id", "hub"), "tiles")
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInPandas(
        shingle_rows, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")

    def bounded(pairs: DataFrame) -> DataFrame:
        a, b = facts.alias("x"), facts.alias("y")
        return pairs.join(a, F.col("a") == F.col("x.id")).join(b, F.col("b") == F.col("y.id")).filter(
            may_link("x", "y")).select("a", "b")

    to_hub = shared.filter("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    first = stored(exact_links(bounded(to_hub), sets), "links")
    roots = connected_components(first)

    # Tiles that still hold several components: compare across them, except what was just compared.
    placed = shared.join(roots, shared["id"] == roots["node"], "left").select(
        "tile", "id", "hub", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).filter(
        "low < high and size > 2").select("tile", (F.col("size") > CROWDED).alias("crowded"))
    rest = stored(placed.join(mixed, "tile").join(facts, "id").select(
        "tile", "id", "hub", "root", "n", "bits", "crowded"), "tiles")
    pairs = pairs_in_tiles(rest.filter("not crowded"))
    crowded = rest.filter("crowded")
    if not crowded.isEmpty():
        pairs = pairs.union(pairs_in_crowds(crowded, sets))
    second = exact_links(pairs.distinct(), sets)
    roots = connected_components(first.union(second))

    named = one_each.join(roots, one_each["id"] == roots["node"], "left").select(
        "set_key", F.coalesce("root", "id").alias("component"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose id names their component; of those without an id, one if no other has."""
    number, _ = stand_in_ids(docs)
    key = "number"
    while key in docs.columns:
        key += "_"
    others = link_numbered(docs.select(number.alias("doc_id"), "text")).filter("component_id != doc_id").select(
        F.col("doc_id").alias(key)).distinct()
    kept = docs.withColumn(key, number).join(others, key, "left_anti")
    return kept.filter("doc_id is not null").union(kept.filter("doc_id is null").dropDuplicates([key])).select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near duplicates for every document."""
    return link_documents(read_table(spark, base_dir, "documents"))
