"""Job-board responses, series with named periods and feeds with placeholders; all rows are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from vitrine.plans.football import reconcile_feeds
from vitrine.sources.archives import aggregate_zipped_csv
from vitrine.sources.responses import unwrap_postings


def test_each_board_has_its_own_envelope(spark):
    bodies = [("portal", '{"data": [{"id": 1, "name": "T", "jobUrl": "u", "description": null}], "pagination": {"total": 1}}'),
              ("ats_green", '{"jobs": [{"id": "2", "title": "T", "content": "a\\nb"}, {"id": "3"}]}'),
              ("ats_in", '{"jobId": "4", "displayName": "T"}'), ("issues", '[{"id": "5", "body": "x"}]'),
              ("issues", "[{"), ("unknown", "[]"), ("portal", None)]
    rows = unwrap_postings(spark.createDataFrame([(s, "c", "w", b) for s, b in bodies],
                                                 "source string, company_slug string, snapshot_week string, body string"))
    got = {r["job_id"]: (r["source"], r["title"], r["description"]) for r in rows.filter("job_id is not null").collect()}
    assert got == {"1": ("portal", "T", None), "2": ("ats_green", "T", "a\nb"), "3": ("ats_green", None, None),
                   "4": ("ats_in", "T", None), "5": ("issues", None, "x")}


def test_placeholders_of_two_feeds_stay_apart(spark):
    day, one = dt.date(2026, 6, 1), dt.timedelta(days=1)
    schema = "id long, team1 string, team2 string, match_date date"
    a = spark.createDataFrame([(1, "São X", "Y", day), (2, "1A", "2B", day), (3, "P", "Q", day), (4, "R", "S", None)], schema)
    b = spark.createDataFrame([(7, "Y", "SAO X", day + one), (8, "1A", "2B", day), (9, "P", "Q", day + 2 * one)], schema)
    got = reconcile_feeds(a, b).collect()
    assert [(r["a_id"], r["b_id"], r["day_gap"]) for r in got if r["in_a"] and r["in_b"]] == [(1, 7, 1)]
    assert len(got) == 6


def test_zipped_csv_from_rows(spark):
    def archive(text: str) -> bytearray:
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("a.csv", text.encode("latin-1"))
            z.writestr("b.txt", "other")
        return bytearray(data.getvalue())

    files = spark.createDataFrame([(archive("k;n\n é ;1\n;x\n"),), (archive("k;n\né;2\n"),)], "content binary")
    assert sorted(map(tuple, aggregate_zipped_csv(files, ["k"], ["n"]).collect())) == [("é", 3), ("—", 0)]
