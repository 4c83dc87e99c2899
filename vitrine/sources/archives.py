"""CSV members of ZIP archives, aggregated without unpacking to disk.

Archives come as rows, for instance from Spark's ``binaryFile`` source, so they
are spread across tasks.  Inside a task the CSV member is streamed out of the
in-memory archive in chunks; each chunk is reduced to partial sums per key
right away, so only partial aggregates leave the task.  Spark then shuffles
those partials by key and finishes the sums.  A row holds one archive, which
limits an archive to 2 GB.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_KEY = "—"


def _partial_sums(keys: list[str], measures: list[str], member_suffix: str, sep: str, encoding: str,
                  chunk_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        if not member.lower().endswith(member_suffix):
                            continue
                        with zf.open(member) as fh:
                            reader = pd.read_csv(io.TextIOWrapper(fh, encoding=encoding), sep=sep, dtype=str,
                                                 keep_default_na=False, chunksize=chunk_rows)
                            for chunk in reader:
                                chunk.columns = [c.strip() for c in chunk.columns]
                                for k in keys:
                                    col = chunk[k] if k in chunk else pd.Series([""] * len(chunk))
                                    col = col.fillna("").astype(str).str.strip()
                                    chunk[k] = col.where(col != "", MISSING_KEY)
                                for m in measures:
                                    col = chunk[m] if m in chunk else pd.Series([None] * len(chunk))
                                    chunk[m] = pd.to_numeric(col, errors="coerce").fillna(0).astype("int64")
                                yield chunk.groupby(keys, as_index=False)[measures].sum()
    return run


def aggregate_zipped_csv(files: DataFrame, keys: list[str], measures: list[str],
                         member_suffix: str = ".csv", sep: str = ";", encoding: str = "latin-1",
                         chunk_rows: int = 500_000) -> DataFrame:
    """Sums of ``measures`` per ``keys`` over the CSV members of every archive in ``content``.

    Keys are trimmed text with missing or empty values shown as ``—``;
    unreadable or empty measures count as 0.
    """
    schema = ", ".join([f"`{k}` string" for k in keys] + [f"`{m}` bigint" for m in measures])
    partial = files.select("content").mapInPandas(_partial_sums(keys, measures, member_suffix, sep, encoding, chunk_rows), schema)
    return partial.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


VOTER_KEYS = ["uf", "genero", "faixa_etaria", "grau_instrucao", "cor_raca", "obrigatoriedade"]
VOTER_MEASURES = ["qt_eleitores", "qt_biometria", "qt_deficiencia"]


def voter_totals_from_archives(files: DataFrame) -> DataFrame:
    """Voter-roll totals per state and profile from zipped CSV extracts."""
    return aggregate_zipped_csv(files, VOTER_KEYS, VOTER_MEASURES)
