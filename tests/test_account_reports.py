"""Account answers, gains, retention, the whole data flow and compaction against plain replays and hand-made cases.

All requests here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Observation

from tests.ledger_support import catalogue, requests
from tillbook.operators import ledger, routing
from tillbook.plans import jobs
from tillbook.schemas import EVENT_LOG_SCHEMA

U = {"user_id": "u", "full_name": "U"}


def trade(action, n, asset="stock_a", day="2020-08-04"):
    return action, {"user_id": "u", "asset_name": asset, "number_of": str(n)}, day


@pytest.fixture(scope="module")
def asked(spark):
    info = ("return_account_info", {"user_id": "u"})
    return requests(spark, [
        info, ("open_account", U), info, ("deposit", {"user_id": "u", "amount": "1000"}), info,
        trade("buy_asset", 3), trade("buy_asset", 3), trade("buy_asset", 5, "bond_a"), (*info, "2020-12-31"),
        trade("sell_asset", 4), info, trade("sell_asset", 2), info, ("delete_account", U), info, ("open_account", U),
        ("deposit", {"user_id": "u", "amount": "500"}), trade("buy_asset", 2), trade("sell_asset", 1), info, info,
        ("return_account_info", {"user_id": 7}), ("return_account_info", {}),
    ])


def test_answers_equal_the_statements_of_a_replay_up_to_each_inquiry(spark, asked):
    assets = catalogue(spark)
    got = {r.seq: r for r in ledger.answer_inquiries(asked.unionByName(asked), assets).collect()}
    inquiries = {r.seq: r.ts for r in asked.where("action = 'return_account_info' and seq < 23").collect()}
    assert got.keys() == inquiries.keys() and not got[1].found and not got[22].found and got[22].user_id == "7"
    assert (got[3].n_lots, got[3].cash_cents, got[3].cost_cents, got[3].value_cents) == (0, None, 0, 0)
    for seq in (5, 9, 11, 13, 20):
        before = ledger.replay(asked.where(asked.seq <= seq), assets)
        document = ledger.statements(before, assets, inquiries[seq].date()).first()
        assert (got[seq].n_lots, got[seq].cost_cents, got[seq].value_cents) == (
            len(document.transactions), round(document.original_value * 100), round(document.total_value * 100))
    assert tuple(got[20])[1:] == tuple(got[21])[1:]


def test_gains_sum_the_cost_that_each_sale_relieved(spark, asked):
    journal = ledger.replay(asked, catalogue(spark))
    want, cost = Counter(), {}
    for r in sorted(journal.where("status = 'ok' and action like '%_asset'").collect(), key=lambda r: r.seq):
        before = cost.get((r.account_seq, r.asset_name), 0)
        cost[r.account_seq, r.asset_name] = r.cost_after_cents
        if r.action == "sell_asset":
            want.update(n=1, units=r.number_of, proceeds=r.amount_cents, cost=before - r.cost_after_cents)
    rows = [tuple(r) for r in ledger.realised_gains(journal).collect()]
    assert rows == [("u", "stock_a", *want.values(), want["proceeds"] - want["cost"])] and want["n"] == 3


def test_retention_of_accounts_that_close_at_once_later_or_never(spark):
    day = dt.datetime
    lives = [(day(2024, 10, 31), None), (day(2024, 10, 1), day(2024, 10, 31, 23)), (day(2024, 10, 1), day(2024, 12, 1)), (day(2024, 12, 5), None), (day(2025, 1, 1), None)]
    found = ledger.retention_cohorts(spark.createDataFrame(lives, "opened_at timestamp_ntz, closed_at timestamp_ntz"))
    months = {m: dt.date(2024, m, 1) for m in (10, 11, 12)}
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (months[10], months[10], 3, 2), (months[10], months[11], 3, 2), (months[10], months[12], 3, 1), (months[12], months[12], 1, 1)]


def test_the_whole_flow_counts_what_the_ledger_accepted(spark, odd):
    statuses = {(r.action, r.status): r.n_requests for r in jobs.ledger_status_counts(spark, odd).collect()}
    found = {(r.report, r.label): r.n_events for r in jobs.service_activity_report(spark, odd).collect()}
    assert found["cash_activity", "make_deposit"] == statuses["deposit", "ok"]
    assert found["account_activity", "delete_account"] == statuses["delete_account", "ok"]
    assert sum(n for (report, _), n in found.items() if report == "trade_activity") == statuses["buy_asset", "ok"] + statuses["sell_asset", "ok"]


def test_compaction_keeps_rows_and_a_failed_one_the_old_table(spark, odd, tmp_path, monkeypatch):
    found = jobs.compact_landed_tables(spark, odd, files=3).collect()
    want = Counter((r.route, r.timestamp[:10]) for r in jobs.route_events_batch(spark, odd).collect())
    assert {(r.route, str(r.day)): r.n_rows for r in found} == dict(want) and all(r.n_files == 1 for r in found)
    rows = spark.table("account_status").drop("day").collect()
    routing.compact_table(spark, "account_status", str(tmp_path / "again"))
    assert sorted(map(str, spark.table("account_status").drop("day").collect())) == sorted(map(str, rows))
    monkeypatch.setattr(routing, "_landed_day", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        routing.compact_table(spark, "account_status", str(tmp_path / "failed"))
    assert spark.table("account_status").count() == len(rows)


@pytest.fixture
def deposits(spark, tmp_path):
    """Declared landed tables of a made-up log of two deposits; the other tables are empty."""
    log = [(None, b'{"event_type": "make_deposit"}', "events", 0, i, dt.datetime(2024, 1, 1 + i), 0) for i in range(2)]
    routing.land_routes(spark, spark.createDataFrame(log, EVENT_LOG_SCHEMA), str(tmp_path / "landed"))
    routing.register_tables(spark, str(tmp_path / "landed"))


def test_compaction_reads_the_old_files_only_to_rewrite_them(spark, deposits, tmp_path, monkeypatch):
    frame, counted = type(spark.range(0)), []
    agg = frame.agg
    monkeypatch.setattr(frame, "agg", lambda self, *marks: counted.extend(self.inputFiles()) or agg(self, *marks))
    routing.compact_table(spark, "cash_transactions", str(tmp_path / "new"))
    assert counted and all(f"{tmp_path}/new/" in file for file in counted)


def test_compaction_of_an_empty_table_and_after_a_repeated_task(spark, deposits, tmp_path, monkeypatch):
    class SeenTwice(Observation):
        get = property(lambda self: {"n_rows": 4, "hashes": None})

    routing.compact_table(spark, "account_status", str(tmp_path / "none"))
    assert spark.table("account_status").count() == 0
    monkeypatch.setattr(routing, "Observation", SeenTwice)
    routing.compact_table(spark, "cash_transactions", str(tmp_path / "new"))
    assert spark.table("cash_transactions").count() == 2
    assert all(f"{tmp_path}/new/" in file for file in spark.table("cash_transactions").inputFiles())


def test_statements_leave_out_later_requests_and_equal_the_lookup_of_one_user(spark, odd):
    found = jobs.account_statements(spark, odd, "2024-03-01").collect()
    assert found and all(lot.transaction_date <= "2024-03-01" for r in found for lot in r.transactions)
    one = jobs.account_info(spark, odd, found[0].user_id, "2024-03-01").first()
    assert one.transactions == found[0].transactions and one.total_value == found[0].total_value


def test_published_times_do_not_depend_on_the_session_time_zone(spark, asked):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        records = ledger.event_log_records(ledger.ledger_events(ledger.replay(asked, catalogue(spark))))
        first = records.selectExpr("offset", "unix_micros(timestamp) AS at").orderBy("offset").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first.offset == 2 and first.at == int(dt.datetime(2020, 8, 4, 0, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
