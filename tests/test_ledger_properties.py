"""Random request sequences: the Spark journal equals the plain replay, and balances hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.ledger_support import catalogue, requests
from tests.test_ledger_bruteforce import brute_force
from tillbook.operators import ledger

USERS = ["u1", "u2", "a b"]
ASSETS = ["stock_a", "bond_a", "fund_a", "nope"]
PRICE = {"stock_a": 5.0, "bond_a": 5.0, "fund_a": None}

request = st.one_of(
    st.tuples(st.just("open_account"), st.sampled_from(USERS), st.sampled_from(["N", "M"])),
    st.tuples(st.just("delete_account"), st.sampled_from(USERS), st.sampled_from(["N", "M"])),
    st.tuples(st.sampled_from(["deposit", "withdraw"]), st.sampled_from(USERS),
              st.integers(1, 5000)),
    st.tuples(st.sampled_from(["buy_asset", "sell_asset"]), st.sampled_from(USERS),
              st.tuples(st.sampled_from(ASSETS), st.integers(1, 30))),
    st.tuples(st.just("return_account_info"), st.sampled_from(USERS), st.none()),
)


def as_rows(seq):
    out = []
    for action, user, arg in seq:
        body = {"user_id": user}
        if action in ("open_account", "delete_account"):
            body["full_name"] = arg
        elif action in ("deposit", "withdraw"):
            body["amount"] = f"{arg / 100:.2f}"
        elif action in ("buy_asset", "sell_asset"):
            body["asset_name"], body["number_of"] = arg[0], str(arg[1])
        out.append((action, body))
    return out


def expected(seq):
    rows = []
    for i, (action, user, arg) in enumerate(seq, start=1):
        asset = arg[0] if action in ("buy_asset", "sell_asset") else None
        rows.append({"seq": i, "action": action, "status": "valid", "user_id": user,
                     "full_name": arg if action in ("open_account", "delete_account") else None,
                     "asset_name": asset,
                     "amount": arg if action in ("deposit", "withdraw") else None,
                     "n": arg[1] if asset else None, "known": asset in PRICE,
                     "unit_price": PRICE.get(asset)})
    return brute_force(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(request, min_size=1, max_size=40))
def test_random_sequences_match_the_plain_replay(spark, seq):
    journal = ledger.replay(requests(spark, as_rows(seq), "2020-01-01"), catalogue(spark))
    got = {r["seq"]: (r["status"], r["cash_after_cents"], r["units_after"], r["cost_after_cents"])
           for r in journal.collect()}
    assert got == expected(seq)
    assert all((c is None or c >= 0) and (u is None or u >= 0) for _, c, u, _ in got.values())
