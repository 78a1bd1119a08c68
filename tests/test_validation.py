"""Request validation rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from tillbook.operators.validation import validate_requests
from tillbook.schemas import REQUESTS_SCHEMA

# Made-up request bodies, including deliberately malformed ones.
CASES = [
    ("default", "not json at all", "valid"),
    ("return_price", None, "valid"),
    ("transfer", '{"user_id": "u1"}', "invalid_request"),
    ("Deposit", '{"user_id": "u1", "amount": "5"}', "invalid_request"),
    ("deposit", None, "empty_body"),
    ("deposit", "   ", "empty_body"),
    ("deposit", "{}", "empty_body"),
    ("deposit", "[1, 2]", "invalid_request"),
    ("deposit", '{"user_id": "u1", "amount": "5"', "invalid_request"),
    ("deposit", '{"user_id": 12, "amount": 5}', "valid"),
    ("deposit", '{"user_id": null, "amount": "5"}', "invalid_request"),
    ("deposit", '{"user_id": "u1", "amount": "1,000"}', "invalid_request"),
    ("withdraw", '{"user_id": "u1", "amount": "99999999999999.99"}', "valid"),
    ("withdraw", '{"user_id": "u1", "amount": "99999999999999.995"}', "invalid_request"),
    ("open_account", '{"user_id": " u1 ", "full_name": "A"}', "valid"),
    ("open_account", '{"user_id": "u1"}', "invalid_request"),
    ("buy_asset", '{"user_id": "u1", "asset_name": "cash", "number_of": "1"}', "invalid_request"),
    ("buy_asset", '{"user_id": "u1", "asset_name": "x", "number_of": " 5 "}', "valid"),
    ("sell_asset", '{"user_id": "u1", "asset_name": "x", "number_of": "0"}', "invalid_request"),
    ("return_asset_price", '{"asset_name": "cash"}', "valid"),
    ("return_asset_price", '{"user_id": "u1"}', "invalid_request"),
    ("return_account_info", '{"user_id": "u1", "note": "' + "x" * 5000 + '"}', "valid"),
]


def test_statuses_and_members(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(minutes=i), a, b, None) for i, (a, b, _) in enumerate(CASES)]
    rows.append(rows[9])
    got = {r["seq"]: r for r in validate_requests(
        spark.createDataFrame(rows, REQUESTS_SCHEMA)).collect()}
    assert len(got) == len(CASES)
    assert [got[i]["status"] for i in range(len(CASES))] == [c[2] for c in CASES]
    assert got[9]["user_id"] == "12" and got[9]["amount_cents"] == 500
    assert got[12]["amount_cents"] == 9999999999999999
    assert got[14]["user_id"] == " u1 "
    assert got[17]["number_of"] == 5
    assert got[3]["amount_cents"] is None and got[3]["user_id"] == "u1"
