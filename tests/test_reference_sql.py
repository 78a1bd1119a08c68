"""Every job with a fixed result agrees with its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.sqlcheck import compare
from tillbook.plans import jobs
from tillbook.plans.reference_sql import REFERENCE_SQL, RESULT_KEYS


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    problems = compare(df, REFERENCE_SQL[name], odd, RESULT_KEYS.get(name))
    assert problems == []


@pytest.mark.parametrize("name", ["cash_activity", "validate_requests", "route_events_batch",
                                  "month_end_valuations", "account_lifecycles",
                                  "request_sessions", "late_events"])
def test_job_matches_reference_sql_on_small_tables(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert compare(df, REFERENCE_SQL[name], small, RESULT_KEYS.get(name)) == []


@pytest.mark.parametrize("name", ["route_events_batch", "hourly_event_volume", "daily_cash_flow",
                                  "weekly_account_churn", "month_end_valuations",
                                  "match_account_inquiries", "snapshot_valuation_at_date"])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, odd)
        assert compare(df, REFERENCE_SQL[name], odd, RESULT_KEYS.get(name)) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
