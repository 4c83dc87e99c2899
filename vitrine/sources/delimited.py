"""Delimited text extracts read as typed text columns.

Registry extracts arrive as ``;``-separated Latin-1 CSV with upper-case
headers.  The reader keeps the catalog's columns under their clean names,
trims every value and turns missing or empty fields into ``''``, leaving
typing to the clean layer.  Spark splits the files across tasks; nothing is
read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Registry extract header names and the column names the jobs use.
REGISTRY_COLUMNS = {
    "PROTOCOLO": "protocolo",
    "DT_DIVULGACAO": "dt_divulgacao",
    "SG_UF": "uf",
    "NM_EMPRESA": "empresa",
    "DS_CARGO": "cargo",
    "ST_PROPRIA": "propria",
    "QT_ENTREVISTADO": "qt_entrevistado",
    "VR_PESQUISA": "vr_pesquisa",
}


def read_delimited(spark: SparkSession, path: str, columns: dict[str, str], sep: str = ";",
                   encoding: str = "ISO-8859-1") -> DataFrame:
    """Read delimited files as text, keeping and renaming the catalog ``columns``."""
    raw = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
           .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    present = {c.strip().upper(): c for c in raw.columns}
    out = []
    for header, name in columns.items():
        if header in present:
            out.append(F.coalesce(F.trim(F.col(f"`{present[header]}`")), F.lit("")).alias(name))
        else:
            out.append(F.lit("").alias(name))
    return raw.select(*out)


def read_registry_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, REGISTRY_COLUMNS)
