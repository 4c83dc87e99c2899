"""Web archives that store every payload once.

Pages become WARC records.  Their headers (id, size, digest) are shuffled by
payload digest; the smallest page id of a digest keeps the payload as a
``response`` and the others become ``revisit`` records that refer to it.
Payloads under ``LEAST_SHARED`` bytes are always stored.  Archives are
gzip-compressed text files of whole records, written and read through Spark's
file system, so they can live in any store.

Reading back checks nothing by position: records are cut by their
``Content-Length``, so a payload may itself contain archive text.  Revisits
are joined to the responses they refer to.

Defined results for odd input: a null html is an empty payload; repeated rows
of the page that keeps the payload are all responses; a null page id keeps a
payload only where no page with an id has it; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import scratch_path
from vitrine.sources.tables import read_table

LEAST_SHARED = 100
# Uncompressed bytes an archive file holds on average; a reader keeps one file in memory.
ARCHIVE_BYTES = 32 << 20
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def resolve_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Pages with ``payload, payload_bytes, payload_digest`` and ``original``, the page that keeps the payload."""
    body = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", body.alias("payload"), F.octet_length(body).cast("long").alias(
        "payload_bytes"), F.sha2(body, 256).alias("payload_digest"))
    headers = records.select("page_id", "payload_bytes", "payload_digest").filter(F.col("payload_bytes") >= least)
    shared = headers.groupBy("payload_digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return records.join(shared, "payload_digest", "left")


def archive_records(records: DataFrame, date: str) -> DataFrame:
    """Resolved pages as the text of WARC records, headers and block, in column ``value``."""
    def lines(*parts):
        return F.concat(*[F.concat(F.coalesce(p, F.lit("")) if not isinstance(p, str) else F.lit(p), F.lit(BREAK))
                          for p in parts])

    def urn(page_id):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                 F.concat(F.lit("Content-Length: "), F.col("payload_bytes")), "")
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    common = [F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))), f"WARC-Date: {date}",
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
              F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
              "Content-Type: application/http; msgtype=response"]
    revisit = lines("WARC/1.1", "WARC-Type: revisit", *common, f"WARC-Profile: {PROFILE}",
                    F.concat(F.lit("WARC-Refers-To: "), urn(F.col("original"))), "Content-Length: 0", "")
    size = F.octet_length(http) + F.col("payload_bytes")
    response = F.concat(lines("WARC/1.1", "WARC-Type: response", *common, F.concat(
        F.lit("Content-Length: "), size), ""), http, F.col("payload"))
    return records.select(F.when(again, revisit).otherwise(response).alias("value"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` as deduplicated archives under ``path``; ``date`` is the capture time for the headers."""
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    archive_records(resolve_revisits(pages), date).write.option("lineSep", BREAK * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 500)))).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one uncompressed archive."""
    at, gap = 0, BREAK.encode() * 2
    while at < len(data):
        end = data.index(gap, at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(BREAK)[1:])
        begin = end + len(gap)
        at = begin + int(fields["Content-Length"])
        block, at = data[begin:at], at + len(gap)
        refers = fields.get("WARC-Refers-To", "<urn:page:>")[10:-1]
        page_id = fields["WARC-Record-ID"][10:-1]
        yield {"page_id": int(page_id) if page_id else None, "record_type": fields["WARC-Type"],
               "refers_to": int(refers) if refers else None, "payload_digest": fields["WARC-Payload-Digest"][7:],
               "payload": block.partition(gap)[2]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; a response's digest and size are taken from its payload."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = list(parse_archive(gzip.decompress(content)))
                for row in rows:
                    row["payload_bytes"] = len(row["payload"])
                    if row["record_type"] == "response":
                        row["payload_digest"] = hashlib.sha256(row["payload"]).hexdigest()
                if rows:
                    out = pd.DataFrame(rows)
                    yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe every record by its full payload."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    records = read_archives(spark, path).drop("payload")
    originals = records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("original_bytes"))
    return records.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("original_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")
