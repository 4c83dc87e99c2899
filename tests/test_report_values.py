"""Expected report values worked out by hand, with ties, nulls and repeats.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from vitrine.plans import documents, elections, football, macro, radar

D = dt.date


def _rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


# ---------------------------------------------------------------- postings

RULES = [("python", "Python"), ("py", "Python"), ("sql", "SQL"), ("dbt", "dbt"), ("english", None)]


def _rules(spark):
    return spark.createDataFrame(RULES, "tag string, tool string")


def test_tool_scores(spark):
    weekly = spark.createDataFrame([("w2", "python", 3), ("w2", "py", 2), ("w2", "sql", 5), ("w1", "dbt", 99)],
                                   "week string, tag string, postings long")
    signals = spark.createDataFrame([("s2", "repos_ytd", "dbt", 7), ("s2", "repos_ytd", "dbt", 9), ("s1", "repos_ytd", "SQL", 99),
                                     ("s1", "downloads_month", "SQL", 4), ("s1", "downloads_month", "Python", None)],
                                    "snapshot string, signal string, tool string, value long")
    # Ties share the smallest rank: two tools lead in mentions, so both score (2 - 1) / 2.
    assert _rows(radar.tool_scores(weekly, _rules(spark), signals), "tool") == [
        ("Python", 5, 0, 0, 50.0, 0.0, 0.0, 25.0, "Assess"), ("SQL", 5, 0, 4, 50.0, 0.0, 100.0, 50.0, "Trial"),
        ("dbt", 0, 9, 0, 0.0, 100.0, 0.0, 25.0, "Assess")]


def test_trending_tools(spark):
    weekly = spark.createDataFrame([("w3", "python", 1), ("w3", "sql", 2), ("w2", "py", 1), ("w2", "sql", 1), ("w1", "dbt", 50)],
                                   "week string, tag string, postings long")
    got = {r["tool"]: r for r in radar.trending_tools(weekly, _rules(spark)).collect()}
    assert (got["SQL"]["share_recent_pct"], got["SQL"]["delta_pp"], got["SQL"]["direction"], got["SQL"]["rank"]) == (66.7, 16.7, "up", 1)
    assert (got["dbt"]["delta_pp"], got["dbt"]["direction"], got["Python"]["direction"]) == (0.0, "flat", "down")
    alone = radar.trending_tools(weekly.filter("week = 'w3'"), _rules(spark)).first()
    assert alone["delta_pp"] is None and alone["direction"] == "flat"


def test_skill_pairs_and_employers(spark):
    clean = spark.createDataFrame([(["b", "a", "a"], "X", "s1", True), (["a", "b", "c"], "X", "s1", False), ([], "x", "s1", None),
                                   (None, " ", "s1", True), (["c"], None, "s2", True)],
                                  "skills array<string>, company string, source string, is_remote boolean")
    pairs = radar.cooccurrence(clean.filter("skills is not null"))
    assert _rows(pairs, "rank") == [(1, "a", "b", 2, 50.0), (2, "a", "c", 1, 25.0), (3, "b", "c", 1, 25.0)]
    assert _rows(radar.employers(clean), "rank") == [(1, "X", "s1", 2, 1), (2, "x", "s1", 1, 0)]


def test_salaries_and_coverage(spark):
    pay = [(float(i), float(10 * i)) for i in range(1, 6)]
    rows = [("s1", "X", True, "mid", "clt", " ", "BRL", a, b) for a, b in pay] + [
        ("s2", " ", None, "lead", "clt", " Rio ", "BRL", 9.0, None), ("s2", None, False, "lead", "pj", "Rio", None, None, None)]
    clean = spark.createDataFrame(rows, "source string, company string, is_remote boolean, seniority string, contract_type string, "
                                        "city string, salary_currency string, salary_min double, salary_max double")
    assert _rows(radar.salary_quantiles_report(clean), "seniority") == [
        ("all", "BRL", 5, 3.0, 30.0, 20.0, 40.0), ("mid", "BRL", 5, 3.0, 30.0, 20.0, 40.0)]
    assert _rows(radar.approx_salary_quantiles_report(clean), "seniority")[1] == ("mid", "BRL", 5, 20.0, 30.0, 40.0)
    assert _rows(radar.coverage(clean), "source") == [
        ("all", 7, 100.0, 1, 5, 71.4, 6, 85.7), ("s1", 5, 71.4, 1, 5, 100.0, 5, 100.0), ("s2", 2, 28.6, 0, 0, 0.0, 1, 50.0)]
    summary = {(r[0], r[1]): r[2] for r in radar.dimension_summary(clean).collect()}
    assert summary[("city", "Rio")] == 2 and summary[("remote", "false")] == 2 and ("city", "") not in summary


def test_newest_postings(spark):
    rows = [("s", "c", "1", "B", "X", "01/02/2026", "u"), ("s", "c", "2", "A", "X", "2026-02-01T02:00:00+02:00", "u"),
            ("s", "c", "3", "C", "X", "1767225600000", "u"), ("s", "c", "4", "D", "X", "soon", "u"), ("s", "c", "5", "E", "X", "2027-01-01", " ")]
    clean = spark.createDataFrame(rows, "source string, company_slug string, job_id string, title string, company string, "
                                        "published string, url string")
    assert [r["job_id"] for r in radar.newest(clean).orderBy("rank").collect()] == ["2", "1", "3", "4"]
    assert radar.newest(clean, 2).count() == 2


# ---------------------------------------------------------------- polls

def test_registry_profile(spark):
    rows = [("state", "F", 100.0, 10, D(2026, 2, 1)), ("state", "G", None, 21, D(2026, 1, 5)), ("national", "F", 0.0, None, None)]
    clean = spark.createDataFrame(rows, "level string, firm string, cost double, sample long, published date")
    got = {r["level"]: r for r in elections.registry_profile(clean).collect()}
    state = got["state"]
    # The median 15.5 is cut to 15; of two months with one poll each the earlier is the peak.
    assert (state["median_sample"], state["mean_cost"], state["peak_month"], state["peak_n"]) == (15, 100.0, "2026-01", 1)
    assert state["polls_per_million"] == 20000.0 and got["national"]["polls_per_million"] is None
    assert (got["all"]["n_polls"], got["all"]["n_firms"]) == (3, 2)


def test_candidates(spark):
    rows = [("SP", "gov", "Ana", "P", "m1", 1, D(2026, 1, 3), 10.0), ("SP", "gov", "Ana", "Q", "m1", 1, D(2026, 1, 9), 10.3),
            ("SP", "gov", "Ana", None, "m2", 2, D(2026, 2, 1), 50.0), ("SP", "gov", "Bia", None, "m1", 1, D(2026, 1, 3), 2.9)]
    clean = spark.createDataFrame(rows, "uf string, cargo string, candidate string, party string, medicao_id string, round int, "
                                        "field_end date, pct double")
    assert _rows(elections.panorama(clean)) == [("SP", "gov", "Ana", "P", 3, 2, D(2026, 2, 1))]
    kept = spark.createDataFrame([("SP", "gov", "Ana")], "uf string, cargo string, candidate string")
    assert _rows(elections.monthly_pivot(clean, kept)) == [("SP", "gov", "2026-01", "Ana", 10.2)]


def test_leader_margins(spark):
    first = spark.createDataFrame([("SP", "gov", "B", 40.0), ("SP", "gov", "A", 40.0), ("SP", "gov", "C", 1.0), ("RJ", "gov", "D", 45.0)],
                                  "uf string, cargo string, candidate string, mean double")
    got = _rows(elections.leader_margins(first).select("uf", "leader", "runner_up", "margin", "heat"), "uf")
    assert got == [("RJ", "D", None, 45.0, 0.88), ("SP", "A", "B", 0.0, 0.12)]


# ---------------------------------------------------------------- matches

def test_title_chances(spark):
    ratings = spark.createDataFrame([("c", "A", 1500.0, 1), ("c", "B", 1500.0, 2), ("d", "C", 9999.0, 1)],
                                    "competition string, team string, rating double, rank int")
    assert [r["chance"] for r in football.softmax_chances(ratings).orderBy("team").collect()] == [50.0, 50.0, 100.0]


# ---------------------------------------------------------------- indicators

def test_board_values_and_order(spark):
    series = spark.createDataFrame([("k", "BR", D(2026, 1, 1), -200.0), ("k", "BR", D(2026, 2, 1), -150.0), ("k", "AC", D(2026, 2, 1), 2550.0),
                                    ("other", "BR", D(2026, 2, 1), 1.005), ("first", "BR", D(2026, 2, 1), 1.0)],
                                   "kpi_id string, area string, data_referencia date, value double")
    catalog = spark.createDataFrame([("k", 2, 0.0, 10.0, "higher_better", 60.0, 100.0, 0), ("first", 1, None, None, None, None, None, 12)],
                                    "kpi_id string, display_order int, meta double, banda double, direction string, "
                                    "threshold_trend double, unit_divisor double, decimals int")
    got = macro.indicator_board(series, catalog).orderBy("rank").collect()
    assert [(r["rank"], r["kpi_id"], r["area"]) for r in got] == [(1, "first", "BR"), (2, "k", "AC"), (3, "k", "BR"), (4, "other", "BR")]
    # A negative previous value keeps its sign; a change below the threshold is stable; halves round away from zero.
    assert (got[2]["pct"], got[2]["trend"], got[2]["status"], got[2]["display_value"]) == (-25.0, "stable", "red", -2.0)
    assert (got[1]["display_value"], got[1]["status"], got[3]["status"], got[0]["display_value"]) == (26.0, "green", "neutral", 1.0)


def test_downsampling_positions(spark):
    for n in (48, 49, 131):
        points = spark.createDataFrame([("k", "BR", D(2000, 1, 1) + dt.timedelta(i), 1.0) for i in range(n)],
                                       "kpi_id string, area string, data_referencia date, value double")
        want = set(range(n)) if n <= 48 else {i * n // 48 for i in range(48)} | {n - 1}
        assert {r["position"] for r in macro.downsample(points).collect()} == want


# ---------------------------------------------------------------- pages

def test_article_metadata(spark):
    data = '{"@type": "Article", "headline": "H", "author": [{"name": "Ana"}], "datePublished": "2026-01-02", "commentCount": 3}'
    pages = [(1, "u", f'<html lang="pt"><script type="application/ld+json">[</script><script type="application/ld+json">{data}</script>'),
             (2, "u", "<title>x</title><h1>A &amp;  <b>B</b></h1>"), (3, "u", "<p>no title</p>"), (4, "u", None)]
    got = _rows(documents.structured_metadata(spark.createDataFrame(pages, "page_id long, url string, html string")).select(
        "page_id", "title", "author", "comments", "lang", "structured"), "page_id")
    assert got == [(1, "H", "Ana", 3, "pt", True), (2, "A & B", None, None, None, False)]
