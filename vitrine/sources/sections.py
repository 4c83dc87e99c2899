"""Plain-text documents with section headers, parsed into records.

Rosters and similar lists are delivered as text where a header line
(``== Team ==``) names the group of the records below it.  Each document is
split into numbered lines; every record line takes the last header above it
through a window over that one document's lines (a bounded group).  Lines
before any header, and lines that match neither pattern, are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER = r"^\s*==+\s*(.+?)\s*==+\s*$"
# A roster line: optional shirt number, a name, optional (position).
ROW = r"^\s*(?:(\d+)[.)]?\s+)?([^()=]+?)\s*(?:\(([^)]*)\))?\s*$"


def parse_sections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   header: str = HEADER, row: str = ROW) -> DataFrame:
    """One row per record line: document, line number, section, number, name and note."""
    lines = docs.select(id_col, F.posexplode(F.split(F.col(text_col), r"\r?\n")).alias("line_no", "line"))
    is_header = F.col("line").rlike(header)
    tagged = lines.withColumn("_section", F.when(is_header, F.regexp_extract("line", header, 1)))
    w = Window.partitionBy(id_col).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.withColumn("section", F.last("_section", ignorenulls=True).over(w))
    records = filled.filter(~is_header & F.col("section").isNotNull() & F.col("line").rlike(row)
                            & (F.trim("line") != ""))
    return records.select(
        id_col, F.col("line_no").cast("int"), "section",
        F.nullif(F.regexp_extract("line", row, 1), F.lit("")).cast("int").alias("number"),
        F.trim(F.regexp_extract("line", row, 2)).alias("name"),
        F.nullif(F.regexp_extract("line", row, 3), F.lit("")).alias("note"))
