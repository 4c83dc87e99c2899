"""Physical-plan checks over the library's queries.

No query may pair rows by a cartesian product or a nested-loop join, and
Python runs only where a tokenizer or an ordered replay needs it.
"""

from __future__ import annotations

import os

import pytest

from vitrine.plans import (activity, churn, cities, documents, elections, football, keys, macro,
                           quality, radar)

QUERIES = {
    keys: ["key_stock_latest_snapshot", "key_ranking_growth", "key_stock_breakdown", "key_snapshot_purity",
           "key_stock_distinct_rows"],
    macro: ["macro_silver_series", "trade_balance_series", "payroll_rolling_12m", "indicator_latest_delta",
            "indicator_status_trend", "macro_indicator_board", "indicator_history_5y", "indicator_downsample",
            "indicator_freshness", "inflation_deflator"],
    radar: ["relevant_postings_filter", "posting_seniority", "posting_contract_type", "posting_salary_extract",
            "posting_skill_tags", "posting_markup_clean", "jobs_clean_postings", "jobs_weekly_tag_counts",
            "jobs_tool_scores", "jobs_trending_tools", "skill_cooccurrence", "salary_quantiles",
            "approx_salary_quantiles", "approx_employer_counts", "posting_coverage", "posting_dimension_summary",
            "top_employers", "newest_postings"],
    elections: ["poll_registry_clean", "poll_registry_profile", "pollster_concentration", "top_pollsters",
                "pollsters_per_state", "polls_per_month", "polls_per_million_voters", "voter_profile",
                "voter_age_bands", "state_heat_levels", "poll_readings_clean", "poll_first_round",
                "poll_runoff_latest", "candidate_panorama", "candidate_monthly_pivot", "state_leader_margin",
                "candidate_name_normalize", "poll_readings_quality"],
    football: ["match_normalize", "team_records", "group_standings", "top_scorers", "scoring_summary",
               "stage_progress", "elo_ratings", "title_odds", "competition_participants", "competition_comparison",
               "tournament_superlatives", "goal_timeline", "lineup_selection"],
    cities: ["payments_city_ranking", "city_payments_per_voter"],
    churn: ["weekly_posting_churn"],
    documents: ["page_links", "document_summary", "document_chunks", "article_body_extract", "article_metadata"],
    activity: ["activity_mix", "visit_sessions_batch"],
    quality: ["region_cover_check"],
}

# Queries allowed a Python stage, and why: Elo replays matches in order; the
# article body needs an HTML tokenizer.
PYTHON_ALLOWED = {"elo_ratings", "title_odds", "article_body_extract"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
PAIRING_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]

CASES = [(m, name) for m, names in QUERIES.items() for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_shape(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PAIRING_NODES if n in plan], plan
    if name not in PYTHON_ALLOWED:
        assert not [n for n in PYTHON_NODES if n in plan], plan
