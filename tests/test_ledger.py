"""Ledger rules on small hand-built request tables."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from tests.ledger_support import by_seq, catalogue, requests
from tillbook.operators import ledger
from tillbook.operators.records import distinct_records
from tillbook.operators.routing import route_records

U1 = {"user_id": "u1", "full_name": "User One"}
U4 = {"user_id": "u4", "full_name": "User Four"}


def smoke_sequence(spark):
    return requests(spark, [
        ("default", None),
        ("return_price", None),
        ("return_asset_price", {"asset_name": "stock_a"}),
        ("open_account", U1),
        ("open_account", U4),
        ("return_account_info", {"user_id": "u1"}),
        ("delete_account", U4),
        ("deposit", {"user_id": "u1", "amount": "200"}),
        ("withdraw", {"user_id": "u1", "amount": "10"}),
        ("buy_asset", {"user_id": "u1", "number_of": "10", "asset_name": "stock_a"}),
        ("sell_asset", {"user_id": "u1", "number_of": "2", "asset_name": "stock_a"}),
    ])


def test_smoke_sequence_balances(spark):
    j = by_seq(ledger.replay(smoke_sequence(spark), catalogue(spark)))
    assert {r["status"] for r in j.values()} == {"ok"}
    assert j[8]["cash_after_cents"] == 20000
    assert j[9]["cash_after_cents"] == 19000
    assert (j[10]["cash_after_cents"], j[10]["units_after"], j[10]["cost_after_cents"]) == (13695, 10, 5305)
    assert (j[11]["cash_after_cents"], j[11]["units_after"], j[11]["cost_after_cents"]) == (14756, 8, 4244)
    assert j[4]["account_seq"] == 4 and j[11]["account_seq"] == 4


def test_smoke_sequence_state_and_statement(spark):
    cat = catalogue(spark)
    j = ledger.replay(smoke_sequence(spark), cat)
    state = ledger.account_state(j, cat).collect()
    assert {r["user_id"] for r in state} == {"u1"}
    lots = {lot["asset_name"]: lot for lot in state}
    assert lots["cash"]["cost_cents"] == 14756
    assert lots["stock_a"]["number_of"] == decimal.Decimal("8.00")
    assert lots["stock_a"]["cost_cents"] == 4244
    doc = ledger.statements(j, cat, "2020-08-04").collect()[0]
    assert round(doc["original_value"], 2) == 190.00
    assert round(doc["total_value"], 2) == 190.00


def test_smoke_sequence_events_land_in_their_tables(spark):
    j = ledger.replay(smoke_sequence(spark), catalogue(spark))
    events = ledger.ledger_events(j).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.col("seq")).withColumn("timestamp", F.col("request_ts").cast("timestamp"))
    landed = route_records(events)
    counts = {r["route"]: r["count"] for r in landed.groupBy("route").count().collect()}
    assert counts == {"asset_prices": 3, "account_status": 3, "cash_transactions": 2,
                      "asset_transactions": 2}
    desc = {r["description"] for r in landed.where(F.col("route") == "cash_transactions").collect()}
    assert desc == {"u1 200.0", "u1 10.0"}
    assert distinct_records(events).count() == 11


def statuses(spark, rows, day="2020-01-01"):
    j = by_seq(ledger.replay(requests(spark, rows, day), catalogue(spark)))
    return [j[i]["status"] for i in sorted(j)], j


def test_withdrawing_the_whole_balance_is_an_overdraft(spark):
    s, j = statuses(spark, [("open_account", U1), ("deposit", {"user_id": "u1", "amount": "50"}),
                            ("withdraw", {"user_id": "u1", "amount": "50"}),
                            ("withdraw", {"user_id": "u1", "amount": "49.99"})])
    assert s == ["ok", "ok", "overdraft", "ok"]
    assert j[4]["cash_after_cents"] == 1


def test_a_purchase_may_spend_all_cash(spark):
    s, j = statuses(spark, [("open_account", U1), ("deposit", {"user_id": "u1", "amount": "50"}),
                            ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "10"}),
                            ("withdraw", {"user_id": "u1", "amount": "1"})])
    assert s == ["ok", "ok", "ok", "overdraft"]
    assert j[3]["cash_after_cents"] == 0


def test_sale_merges_lots_and_relieves_average_cost(spark):
    cat = catalogue(spark)
    rows = [("open_account", U1), ("deposit", {"user_id": "u1", "amount": "100"}),
            ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "10"}),
            ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "10"}),
            ("sell_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "15"})]
    j = ledger.replay(requests(spark, rows, "2020-01-01"), cat)
    assert {r["status"] for r in j.collect()} == {"ok"}
    lots = [r for r in ledger.account_lots(j, cat).collect() if r["asset_name"] == "stock_a"]
    assert len(lots) == 1
    assert lots[0]["number_of"] == decimal.Decimal("5.00") and lots[0]["cost_cents"] == 2500


def test_selling_everything_leaves_a_zero_lot(spark):
    cat = catalogue(spark)
    rows = [("open_account", U1, "2020-01-01"),
            ("deposit", {"user_id": "u1", "amount": "100"}, "2020-01-01"),
            ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "10"}, "2020-01-01"),
            ("sell_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "10"}, "2021-01-01")]
    j = ledger.replay(requests(spark, rows), cat)
    assert by_seq(j)[4]["amount_cents"] == 5527
    lots = [r for r in ledger.account_lots(j, cat).collect() if r["asset_name"] == "stock_a"]
    assert [(lt["number_of"], lt["cost_cents"]) for lt in lots] == [(decimal.Decimal("0.00"), 0)]


def test_trading_or_withdrawing_before_a_deposit_has_no_cash(spark):
    s, _ = statuses(spark, [("open_account", U1),
                            ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "1"}),
                            ("withdraw", {"user_id": "u1", "amount": "1"})])
    assert s == ["ok", "no_cash", "no_cash"]


def test_unknown_user_and_unknown_asset(spark):
    s, _ = statuses(spark, [("buy_asset", {"user_id": "zz", "asset_name": "bond_b", "number_of": "1"}),
                            ("sell_asset", {"user_id": "zz", "asset_name": "bond_b", "number_of": "1"})])
    assert s == ["no_account", "unknown_asset"]


def test_bad_amounts_quantities_and_cash_trades_are_invalid(spark):
    # Made-up malformed request bodies for the test.
    s, _ = statuses(spark, [
        ("open_account", U1),
        ("deposit", {"user_id": "u1", "amount": "abc"}),
        ("deposit", {"user_id": "u1", "amount": "nan"}),
        ("deposit", {"user_id": "u1", "amount": "0"}),
        ("deposit", {"user_id": "u1", "amount": "-5"}),
        ("buy_asset", {"user_id": "u1", "asset_name": "stock_a", "number_of": "2.5"}),
        ("buy_asset", {"user_id": "u1", "asset_name": "cash", "number_of": "2"}),
        ("deposit", None),
        ("deposit", "{}"),
        ("deposit", '{"user_id": "u1", "amou'),
        ("transfer", {"user_id": "u1"}),
    ])
    assert s == ["ok"] + ["invalid_request"] * 6 + ["empty_body", "empty_body", "invalid_request",
                                                     "invalid_request"]


def test_delete_with_wrong_name_then_reopen(spark):
    s, j = statuses(spark, [
        ("open_account", U1), ("deposit", {"user_id": "u1", "amount": "10"}),
        ("delete_account", {"user_id": "u1", "full_name": "Someone Else"}),
        ("delete_account", U1), ("open_account", U1), ("withdraw", {"user_id": "u1", "amount": "1"})])
    assert s == ["ok", "ok", "name_mismatch", "ok", "ok", "no_cash"]
    assert j[5]["account_seq"] == 5 and j[4]["account_seq"] == 1


def test_rounded_amounts_half_up(spark):
    s, j = statuses(spark, [("open_account", U1),
                            ("deposit", {"user_id": "u1", "amount": " 12.345 "}),
                            ("deposit", {"user_id": "u1", "amount": 7}),
                            ("deposit", {"user_id": "u1", "amount": "0.004"})])
    assert s == ["ok", "ok", "ok", "invalid_request"]
    assert j[2]["amount_cents"] == 1235 and j[3]["cash_after_cents"] == 1935


def test_journal_does_not_depend_on_partitioning(spark):
    rows = smoke_sequence(spark)
    a = sorted(tuple(r) for r in ledger.replay(rows, catalogue(spark), partitions=1)
               .drop("headers").collect())
    b = sorted(tuple(r) for r in ledger.replay(rows.repartition(7), catalogue(spark), partitions=13)
               .drop("headers").collect())
    assert a == b


def test_cash_equals_accepted_flows_on_dirty_tables(spark, odd):
    from tillbook.plans import jobs
    audit = jobs.ledger_cash_audit(spark, odd)
    assert audit.count() > 0
    assert audit.where("NOT matches").count() == 0
    journal = jobs.replay_account_ledger(spark, odd)
    assert journal.where("cash_after_cents < 0 OR units_after < 0 OR cost_after_cents < 0").count() == 0
    assert journal.count() == spark.read.parquet(f"{odd}/account_requests.parquet") \
        .select("seq").distinct().count()


def test_opening_balance_funds_new_accounts(spark):
    rows = [("open_account", U1), ("withdraw", {"user_id": "u1", "amount": "999.99"}),
            ("withdraw", {"user_id": "u1", "amount": "1000"})]
    j = by_seq(ledger.replay(requests(spark, rows), catalogue(spark), opening_balance_cents=100000))
    assert [j[i]["status"] for i in (1, 2, 3)] == ["ok", "ok", "overdraft"]
    assert j[2]["cash_after_cents"] == 1


def test_daily_trade_volume_adds_up_to_the_journal(spark, odd):
    from pyspark.sql import functions as F
    from tillbook.plans import jobs
    journal = jobs.replay_account_ledger(spark, odd)
    vol = jobs.daily_trade_volume(spark, odd)
    ok = journal.where("status = 'ok' AND action IN ('buy_asset', 'sell_asset')")
    assert vol.agg(F.sum("n_trades")).first()[0] == ok.count()
    assert vol.agg(F.sum("value_cents")).first()[0] == ok.agg(F.sum("amount_cents")).first()[0]
    assert vol.agg(F.sum("units")).first()[0] == ok.agg(F.sum("number_of")).first()[0]
