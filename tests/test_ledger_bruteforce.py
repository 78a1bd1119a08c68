"""The Spark journal equals a plain, single-process replay of the same requests."""

from __future__ import annotations

import math

from tests.sqlcheck import duck_rows
from tillbook.operators import ledger
from tillbook.operators.validation import VALIDATED_REQUESTS_SQL
from tillbook.sources.tables import read_catalogue, read_requests

PRICED_SQL = VALIDATED_REQUESTS_SQL + """
SELECT s.seq, s.action, s.status, s.user_id, s.full_name, s.asset_name,
  CASE WHEN s.status = 'valid' AND amount_ok THEN CAST(cents AS BIGINT) END AS amount,
  CASE WHEN s.status = 'valid' AND qty_ok THEN qty END AS n,
  c.asset_name IS NOT NULL AS known,
  c.price * exp((CASE c.asset_type WHEN 'stock' THEN 0.10 WHEN 'bond' THEN 0.04
    WHEN 'cash' THEN 0.0 END) * (CAST(s.ts AS DATE) - c.as_of) / 365.0) AS unit_price
FROM s LEFT JOIN asset_catalogue c ON c.asset_name = s.asset_name
"""


def brute_force(rows):
    """Apply the ledger rules to every request, in seq order, one dict per user."""
    users = {}
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        a, u = r["action"], r["user_id"]
        priceable = r["known"] and r["unit_price"] is not None
        value = None
        if a in ("buy_asset", "sell_asset") and priceable and r["n"] is not None:
            v = math.floor(r["n"] * r["unit_price"] * 100 + 0.5)
            value = v if v < 2 ** 63 else None
        if r["status"] != "valid":
            out[r["seq"]] = (r["status"], None, None, None)
            continue
        if a in ("default", "return_price"):
            out[r["seq"]] = ("ok", None, None, None)
            continue
        if a == "return_asset_price":
            out[r["seq"]] = ("ok" if r["known"] else "unknown_asset", None, None, None)
            continue
        if a == "sell_asset" and not priceable:
            out[r["seq"]] = ("unknown_asset", None, None, None)
            continue
        acct = users.get(u)
        status = "ok"
        if a == "open_account":
            if acct:
                status = "account_exists"
            else:
                acct = users[u] = {"name": r["full_name"], "cash": None, "pos": {}}
        elif not acct:
            status = "no_account"
        elif a == "delete_account":
            if r["full_name"] != acct["name"]:
                status = "name_mismatch"
            else:
                del users[u]
                acct = None
        elif a == "deposit":
            acct["cash"] = (acct["cash"] or 0) + r["amount"]
        elif a == "withdraw":
            if acct["cash"] is None:
                status = "no_cash"
            elif acct["cash"] <= r["amount"]:
                status = "overdraft"
            else:
                acct["cash"] -= r["amount"]
        elif a == "buy_asset":
            if acct["cash"] is None:
                status = "no_cash"
            elif not priceable:
                status = "unknown_asset"
            elif value is None or acct["cash"] < value:
                status = "insufficient_cash"
            else:
                acct["cash"] -= value
                units, cost = acct["pos"].get(r["asset_name"], (0, 0))
                acct["pos"][r["asset_name"]] = (units + r["n"], cost + value)
        elif a == "sell_asset":
            units, cost = acct["pos"].get(r["asset_name"], (0, 0))
            if units < r["n"] or value is None:
                status = "insufficient_units"
            else:
                relieved = (2 * cost * r["n"] + units) // (2 * units)
                acct["pos"][r["asset_name"]] = (units - r["n"], cost - relieved)
                acct["cash"] = (acct["cash"] or 0) + value
        cash = acct["cash"] if acct else None
        units = cost = None
        if acct and a in ("buy_asset", "sell_asset"):
            units, cost = acct["pos"].get(r["asset_name"], (0, 0))
        out[r["seq"]] = (status, cash, units, cost)
    return out


def test_journal_matches_brute_force_replay(spark, odd):
    cols, rows = duck_rows(PRICED_SQL, odd)
    expected = brute_force([dict(zip(cols, r)) for r in rows])
    journal = ledger.replay(read_requests(spark, odd), read_catalogue(spark, odd))
    got = {r["seq"]: (r["status"], r["cash_after_cents"], r["units_after"], r["cost_after_cents"])
           for r in journal.collect()}
    assert len(got) == len(expected)
    diffs = [(s, got.get(s), e) for s, e in expected.items() if got.get(s) != e]
    assert diffs[:5] == []
    assert {s for s, *_ in expected.values()} >= {
        "ok", "account_exists", "empty_body", "invalid_request", "no_account", "insufficient_cash"}
