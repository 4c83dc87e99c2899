"""Exact duplicates found through an extendible-hash index kept on shared storage.

The index maps the 64-bit hash of a normalised text to the document that
stays.  Its directory is indexed by the leading hash bits and doubles (one
more bit) wherever a bucket would hold more than ``capacity`` hashes.  The
texts are dealt to owner tasks by bucket.  An owner chains the texts that share
a hash and compares their bytes, so a hash collision never merges different
texts.  Every document is then looked up in its bucket.

A bucket with more rows than its capacity, as one with very many copies of a
text, is dealt in pages by document.  Each page has its own chains, and those of
one bucket are joined by digest, so no task gets a whole group of copies.

Defined results for odd input: a null text counts as empty; all empty texts
are equal; rows that repeat with the same ``doc_id`` and text are copies, of
which one stays; a null ``doc_id`` stays only where its text has no other
id; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import stored
from vitrine.sources.tables import read_table

# The directory never has more than 2**DIRECTORY_BITS slots, which bounds its broadcast to about 2 MB.
DIRECTORY_BITS = 16
BUCKET_CAPACITY = 2_000


def normalised_text(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty.

    Single spaces, by far the commonest run, are left alone instead of being
    replaced by themselves.
    """
    runs = r"\x20*[\x09-\x0D][\x20\x09-\x0D]*|\x20{2,}"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def slot_of(hash_key: Column, bits: int = DIRECTORY_BITS) -> Column:
    return F.shiftrightunsigned(hash_key, 64 - bits)


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Directory ``(slot, depth, bucket, pages)`` over the hashes in column ``hash_key``, one row per document.

    Slot = leading ``bits`` bits of a hash.  Starting from one bucket, every
    bucket with more than ``capacity`` different hashes splits on its next bit;
    ``depth`` is the number of bits a slot's bucket ended with.  What a split
    can't part (copies, and all of a bucket at full depth) is spread over
    ``pages`` of about ``capacity`` rows.
    """
    slots = keys.groupBy(slot_of(F.col("hash_key"), bits).alias("slot")).agg(
        F.count_distinct("hash_key").alias("n"), F.count("*").alias("documents"))
    levels = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("load"), F.sum("documents").alias("rows")).filter(
        (F.col("load") <= capacity) | (F.col("depth") == bits))
    found = levels.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min(F.struct("depth", "rows")).alias("found"))
    return found.select("slot", "found.depth", F.expr(f"shiftleft(1L, found.depth) + shiftright(slot, {bits} - found.depth)").alias(
        "bucket"), F.ceil(F.col("found.rows") / capacity).alias("pages"))


def build_index(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per distinct text: ``bucket, hash_key, text_sha256, keep_id, group_size``, stored by bucket."""
    texts = docs.select("doc_id", normalised_text(F.col("text")).alias("body")).withColumn("hash_key", F.xxhash64("body"))
    dealt = texts.withColumn("slot", slot_of(F.col("hash_key"))).join(F.broadcast(directory), "slot").select(
        "bucket", F.pmod(F.xxhash64("doc_id"), "pages").alias("page"), "hash_key", "body", "doc_id").repartition("bucket", "page")
    # Both groupings happen where the rows already are: owners hold whole pages, then whole buckets.
    chains = dealt.groupBy("bucket", "page", "hash_key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    entries = chains.select("bucket", "hash_key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "copies").repartition(
        "bucket").groupBy("bucket", "hash_key", "text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return stored(entries.sortWithinPartitions("bucket", "hash_key"), "exact-index")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256, hash_key``.

    ``keep_id`` is the smallest ``doc_id`` with an equal normalised text.
    """
    body = normalised_text(F.col("text"))
    rows = stored(docs.select("doc_id", body.alias("body")).select(
        "doc_id", F.xxhash64("body").alias("hash_key"), F.sha2("body", 256).alias("text_sha256")).groupBy(
        "doc_id", "hash_key", "text_sha256").agg(F.count("*").alias("copies")), "exact-rows")
    directory = stored(bucket_directory(rows), "exact-directory")
    index = build_index(docs, directory)
    placed = rows.withColumn("slot", slot_of(F.col("hash_key"))).join(F.broadcast(directory.select("slot", "bucket")), "slot")
    found = placed.join(index, ["bucket", "hash_key", "text_sha256"])
    one_each = found.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return one_each.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("pos") == 0)).alias("kept"),
        "text_sha256", "hash_key")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, of which one stays per distinct text."""
    found = find_exact_duplicates(docs).filter("not kept")
    key = "text_key"
    while key in docs.columns:
        key += "_"
    rows = docs.withColumn(key, F.xxhash64(normalised_text(F.col("text")))).alias("d")
    same_row = F.expr(f"d.doc_id <=> x.doc_id and d.{key} = x.hash_key")
    others = found.filter("not doc_id <=> keep_id").select("doc_id", "hash_key")
    # Rows that repeat with their id: all are removed with the others, then one comes back.
    again = found.filter("doc_id <=> keep_id").select("doc_id", "hash_key").distinct()
    kept = rows.join(others.union(again).alias("x"), same_row, "left_anti")
    one_each = rows.join(again.alias("x"), same_row, "left_semi").dropDuplicates(["doc_id", key])
    return kept.union(one_each).drop(key)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-duplicate decision for every row of ``documents``."""
    return find_exact_duplicates(read_table(spark, base_dir, "documents")).drop("hash_key")
