"""Plan shape: no Python in reports or routing, broadcast catalogue, one ledger exchange."""

from __future__ import annotations

import contextlib
import io

from tillbook.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_and_routing_stay_in_the_jvm(spark, small):
    for name in ["cash_activity", "trade_activity", "view_activity", "account_activity",
                 "cash_by_user", "hourly_event_volume", "validate_requests"]:
        p = plan(getattr(jobs, name)(spark, small))
        assert "Python" not in p and "ArrowEval" not in p, name
        assert "HashAggregate" in p, name


def test_catalogue_is_broadcast(spark, small):
    for name in ["price_trades", "quote_inquiries", "snapshot_valuation_at_date"]:
        assert "BroadcastHashJoin" in plan(getattr(jobs, name)(spark, small)), name


def test_ledger_replay_uses_one_exchange(spark, small):
    p = plan(jobs.replay_account_ledger(spark, small))
    exchanges = [ln for ln in p.splitlines() if ln.startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 1
    assert "MapInArrow" in p


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_scans_read_only_needed_columns(spark, small):
    text = formatted(jobs.cash_activity(spark, small))
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert len(read) == 1
    assert "value" in read[0] and "timestamp" not in read[0] and "key" not in read[0]


def test_validation_parses_each_body_once(spark, small):
    text = formatted(jobs.validate_requests(spark, small))
    assert text.count("from_json(") == 1
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert "headers" not in read
