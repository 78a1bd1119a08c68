"""Monthly closes, replays from saved states, the activation funnel and account growth against plain replays.

All requests written here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.ledger_support import catalogue, requests
from tillbook.operators import closing, ledger
from tillbook.plans import jobs
from tillbook.sources.tables import read_catalogue, read_requests

U = {"user_id": "u", "full_name": "U"}


def money(action, amount, day="2024-01-01"):
    return action, {"user_id": "u", "amount": str(amount)}, day


def trade(action, n, day, asset="stock_a"):
    return action, {"user_id": "u", "asset_name": asset, "number_of": str(n)}, day


def books_of(journal):
    """(month, asset) -> [opening, in, out, dropped, closing, holders], from the journal of all months at once."""
    held, books = defaultdict(lambda: defaultdict(int)), {}
    rows = sorted((r for r in journal if r.status == "ok"), key=lambda r: r.seq)
    months = sorted({r.ts.date().replace(day=1) for r in journal})
    assets = {"cash"} | {r.asset_name for r in rows if r.action in ledger.TRADES}
    for month in months:
        moved = {a: [sum(own[a] for own in held.values()), 0, 0, 0] for a in assets}
        for r in (r for r in rows if r.ts.date().replace(day=1) == month):
            own = held[r.user_id]
            if r.action in ("deposit", "sell_asset"):
                own["cash"] += r.amount_cents
                moved["cash"][1] += r.amount_cents
            if r.action in ("withdraw", "buy_asset"):
                own["cash"] -= r.amount_cents
                moved["cash"][2] += r.amount_cents
            if r.action in ledger.TRADES:
                bought = r.action == "buy_asset"
                own[r.asset_name] += r.number_of if bought else -r.number_of
                moved[r.asset_name][1 if bought else 2] += r.number_of
            if r.action == "delete_account":
                for asset, units in held.pop(r.user_id, {}).items():
                    moved[asset][3] += units
        for a in assets:
            units = [own[a] for own in held.values()]
            books[month, a] = [*moved[a], sum(units), sum(n > 0 for n in units)]
    return books


def test_closing_month_by_month_equals_replaying_all_months_at_once(spark, odd):
    in_months = read_requests(spark, odd).withColumn("seq", F.month("ts").cast("long") * 10**9 + F.col("seq"))
    want = books_of(ledger.replay(in_months, read_catalogue(spark, odd)).collect())
    found = jobs.monthly_ledger_close(spark, odd).collect()
    assert len(found) == 12 * read_catalogue(spark, odd).count()
    for r in found:
        assert list(r[2:8]) == want.get((r.month, r.asset_name), [0] * 6), r
        assert r.closing_units == r.opening_units + r.units_in - r.units_out - r.units_dropped
    assert {r.value_cents for r in found if r.asset_name == "fnd_harbor"} == {None}


def test_a_replay_from_saved_states_equals_one_of_all_requests(spark, odd):
    asked, assets = read_requests(spark, odd), read_catalogue(spark, odd)
    cut = asked.agg(F.percentile_approx("seq", 0.6)).first()[0]
    saved = ledger.close_accounts(asked.where(F.col("seq") <= cut), assets)
    whole = {r.seq: r for r in ledger.replay(asked, assets).drop("headers").collect() if r.seq > cut}
    later = ledger.replay(asked.where(F.col("seq") > cut), assets, saved=saved).drop("headers").collect()
    assert {r.seq: r for r in later} == whole and len(later) == len(whole)
    both = ledger.close_accounts(asked.where(F.col("seq") > cut), assets, saved).where("account_seq is not null and units > 0")
    once = ledger.close_accounts(asked, assets).where("account_seq is not null and units > 0")
    kept = ["user_id", "account_seq", "full_name", "asset_name", "units", "cost_cents"]
    assert sorted(both.select(*kept).collect()) == sorted(once.select(*kept).collect())


def test_closing_a_month_again_replaces_it_and_a_failed_close_does_not_count(spark, tmp_path):
    books, assets = str(tmp_path / "books"), catalogue(spark)
    asked = requests(spark, [("open_account", U, "2024-01-31"), money("deposit", 100, "2024-01-31"), ("delete_account", U, "2024-03-01")])
    months = closing.months_of(asked)
    assert months == [dt.date(2024, m, 1) for m in (1, 2, 3)]
    with pytest.raises(ValueError):
        closing.asset_books(spark, assets, books, months)
    for month in months:
        closing.close_month(spark, asked, assets, books, month)
    first = sorted(closing.asset_books(spark, assets, books, months).collect())
    assert [tuple(r)[2:] for r in first if r.asset_name == "cash"] == [
        (0, 10000, 0, 0, 10000, 1, 10000), (10000, 0, 0, 0, 10000, 1, 10000), (10000, 0, 0, 10000, 0, 0, 0)]
    again = closing.close_month(spark, asked, assets, books, months[1])
    (tmp_path / "books" / f"month={months[1]}" / "close=2").mkdir()
    assert again.endswith("close=1") and sorted(closing.asset_books(spark, assets, books, months).collect()) == first
    assert closing.months_of(asked.limit(0)) == [] and closing.asset_books(spark, assets, books, []).count() == 0


def test_funnel_counts_each_account_once_in_its_opening_month(spark, odd):
    accounts = defaultdict(set)
    cohorts = {}
    for r in jobs.replay_account_ledger(spark, odd).where("status = 'ok' and account_seq is not null").collect():
        accounts[r.account_seq].add(r.action)
        if r.action == "open_account":
            cohorts[r.seq] = r.ts.date().replace(day=1)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for seq, month in cohorts.items():
        for i, action in enumerate(("open_account", "deposit", "buy_asset", "sell_asset")):
            want[month][i] += action in accounts[seq]
    assert {r.cohort: list(r[1:]) for r in jobs.account_activation_funnel(spark, odd).collect()} == want


def test_growth_is_not_distorted_by_money_moved(spark):
    asked = requests(spark, [
        ("open_account", U, "2024-01-01"), money("deposit", 1000), trade("buy_asset", 50, "2024-01-01"),
        money("deposit", 5000, "2024-07-01"), trade("sell_asset", 20, "2024-08-01"), money("withdraw", 300, "2024-10-01"),
        money("deposit", 999, "2025-01-02"),
        ("open_account", {"user_id": "v", "full_name": "V"}, "2024-01-01"), ("deposit", {"user_id": "v", "amount": "7.77"}, "2024-01-01"),
        ("deposit", {"user_id": "v", "amount": "3"}, "2024-02-01"), ("open_account", {"user_id": "w", "full_name": "W"}, "2024-01-01"),
    ])
    assets = catalogue(spark)
    found = {r.user_id: r for r in ledger.account_performance(asked.unionByName(asked), assets).collect()}
    price = lambda day: 500 * math.exp(0.1 * (dt.date.fromisoformat(day) - dt.date(2020, 1, 1)).days / 365)
    cash = 100_000 - math.floor(50 * price("2024-01-01") + 0.5)
    growth = (cash + 50 * price("2024-07-01")) / 100_000
    start, cash = cash + 500_000 + 50 * price("2024-07-01"), cash + 500_000 + math.floor(20 * price("2024-08-01") + 0.5)
    growth *= (cash + 30 * price("2024-10-01")) / start
    growth *= (cash - 30_000 + 30 * price("2024-12-31")) / (cash - 30_000 + 30 * price("2024-10-01"))
    value = cash - 30_000 + math.floor(30 * price("2024-12-31") + 0.5)
    assert tuple(found["u"])[:5] == ("u", 600_000, 30_000, value, value + 30_000 - 600_000)
    assert math.isclose(found["u"].growth, growth, rel_tol=1e-12)
    assert tuple(found["v"]) == ("v", 1077, 0, 1077, 0, 1.0) and "w" not in found


def test_values_of_performance_are_those_of_statements(spark, odd):
    found = {r.user_id: r.value_cents for r in jobs.account_performance(spark, odd, "2024-09-30").collect()}
    documents = jobs.account_statements(spark, odd, "2024-09-30").where("size(transactions) > 0").collect()
    assert found and found == {r.user_id: round(r.total_value * 100) for r in documents}
