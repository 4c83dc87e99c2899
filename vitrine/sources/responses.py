"""Raw API responses of job boards, unwrapped into one posting table.

Every board wraps its postings differently and has its own field names; both
are stated in ``BOARDS``, and one pass over the responses reads them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["job_id", "title", "url", "description"]

# Per board: the key that holds the list of postings (None: a bare list or object), and its names for FIELDS.
BOARDS = {
    "portal": ("data", ["id", "name", "jobUrl", "description"]),
    "ats_green": ("jobs", ["id", "title", "absolute_url", "content"]),
    "ats_ash": ("jobs", ["id", "title", "jobUrl", "descriptionPlain"]),
    "ats_lever": (None, ["id", "text", "hostedUrl", "descriptionPlain"]),
    "ats_in": (None, ["jobId", "displayName", "url", "description"]),
    "issues": (None, ["id", "title", "html_url", "body"]),
}


def unwrap_postings(responses: DataFrame) -> DataFrame:
    """One row per posting in ``body``, keyed by the response's source, company_slug and snapshot_week.

    A body that does not parse, or a board without a layout, gives no rows.
    """
    names = sorted({n for _, fields in BOARDS.values() for n in fields})
    posting = f"array<struct<{', '.join(f'{n}: string' for n in names)}>>"
    source, items = F.col("source"), F.lit(None).cast(posting)
    for key in sorted({k for k, _ in BOARDS.values() if k}):
        boards = [b for b, (k, _) in BOARDS.items() if k == key]
        items = F.when(source.isin(boards), F.from_json("body", f"struct<{key}: {posting}>")[key]).otherwise(items)
    bare = [b for b, (k, _) in BOARDS.items() if k is None]
    items = F.when(source.isin(bare), F.from_json("body", posting)).otherwise(items)

    def field(at: int) -> Column:
        out = F.lit(None).cast("string")
        for board, (_, fields) in BOARDS.items():
            out = F.when(source == board, F.col("p")[fields[at]]).otherwise(out)
        return out.alias(FIELDS[at])

    keys = ["source", "company_slug", "snapshot_week"]
    return responses.select(*keys, F.explode(items).alias("p")).select(*keys, *[field(i) for i in range(len(FIELDS))])
