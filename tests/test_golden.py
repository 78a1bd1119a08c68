"""Golden cases: catalogue prices at known dates and a saved account state reproduced."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.ledger_support import by_seq, catalogue, requests
from tillbook.operators import ledger, pricing


@pytest.mark.parametrize("day,stock,bond", [("2020-08-04", 5.304821, 5.119768),
                                            ("2021-01-01", 5.527369, 5.204624),
                                            ("2024-01-01", 7.461167, 5.868197),
                                            ("2020-01-01", 5.0, 5.0)])
def test_compounded_prices(spark, day, stock, bond):
    prices = {r["asset_name"]: r for r in pricing.price_list(catalogue(spark), day).collect()}
    assert round(prices["stock_a"]["price"], 6) == stock
    assert round(prices["bond_a"]["price"], 6) == bond
    assert prices["cash"]["price"] == 1.0
    assert prices["fund_a"]["price"] is None
    assert prices["stock_a"]["as_of"] == dt.date.fromisoformat(day)


def saved_state_requests(spark, user, asset, funding, buys, sales):
    body = {"user_id": user, "full_name": user.upper()}
    rows = [("open_account", body), ("deposit", {"user_id": user, "amount": funding})]
    rows += [("buy_asset", {"user_id": user, "asset_name": asset, "number_of": "10"})] * buys
    rows += [("sell_asset", {"user_id": user, "asset_name": asset, "number_of": "2"})] * sales
    return requests(spark, rows, "2020-08-04")


@pytest.mark.parametrize("asset,funding,buys,sales,units,cost,cash,value", [
    ("stock_a", "9400", 26, 27, 206, 109283, 830717, 939996),
    ("bond_a", "5550", 19, 20, 150, 76800, 478200, 554997),
])
def test_saved_account_state_is_reproduced(spark, asset, funding, buys, sales, units, cost,
                                           cash, value):
    cat = catalogue(spark)
    journal = ledger.replay(saved_state_requests(spark, "u1", asset, funding, buys, sales), cat)
    j = by_seq(journal)
    last = j[max(j)]
    assert {r["status"] for r in j.values()} == {"ok"}
    assert last["units_after"] == units and last["cash_after_cents"] == cash
    # Average cost is relieved in whole cents per sale: within half a cent per sale.
    assert abs(last["cost_after_cents"] - cost) <= sales // 2 + 1
    doc = ledger.statements(journal, cat, "2020-08-04").collect()[0]
    assert round(doc["total_value"] * 100) == value
    assert len(doc["transactions"]) == 2


def test_each_accepted_deposit_emits_an_event_and_amounts_add(spark):
    rows = [("open_account", {"user_id": "u1", "full_name": "U"}),
            ("deposit", {"user_id": "u1", "amount": "10000000"}),
            ("deposit", {"user_id": "u1", "amount": "10.5"}),
            ("withdraw", {"user_id": "u1", "amount": "0.25"})]
    journal = ledger.replay(requests(spark, rows), catalogue(spark))
    values = [r["v"] for r in ledger.ledger_events(journal)
              .select(F.col("value").cast("string").alias("v")).orderBy("seq").collect()]
    assert '"description":"u1 10000000.0"' in values[1]
    assert '"description":"u1 10.5"' in values[2]
    assert '"description":"u1 0.25"' in values[3]
    assert by_seq(journal)[4]["cash_after_cents"] == 1000001025
    assert '"Host":"h1.example.com"' in values[0]
