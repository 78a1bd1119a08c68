"""Approximate jobs stay within their error bounds of the exact answer."""

from __future__ import annotations

import math

from tests.sqlcheck import duck_rows
from tillbook.plans import jobs
from tillbook.operators.records import RECORDS_SQL


def exact_quantile_bounds(values, q):
    """The exact quantiles at q - 0.01 and q + 0.01 (nearest rank)."""
    v = sorted(values)
    n = len(v)

    def at(p):
        p = min(max(p, 0.0), 1.0)
        return v[max(0, min(n - 1, math.ceil(p * n) - 1))]
    return at(q - 0.01), at(q + 0.01)


def test_deposit_quantiles_within_one_percent_rank(spark, odd):
    sql = RECORDS_SQL + """
    SELECT date_trunc('month', utc_day) AS month,
      CAST(regexp_extract(description, '(?s)^(.*) (.*)$', 2) AS DOUBLE) AS amount
    FROM ev WHERE event_type = 'make_deposit'
      AND regexp_full_match(regexp_extract(description, '(?s)^(.*) (.*)$', 2), '[0-9]+(\\.[0-9]+)?')
      AND position(' ' IN description) > 0
    """
    _, rows = duck_rows(sql, odd)
    by_month = {}
    for m, a in rows:
        by_month.setdefault(m.date() if hasattr(m, "date") else m, []).append(round(a, 2))
    got = {r["month"]: r for r in jobs.approx_deposit_quantiles(spark, odd).collect()}
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        assert got[m]["n_deposits"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo, hi = exact_quantile_bounds(vals, q)
            assert lo - 1e-9 <= got[m][col] <= hi + 1e-9


def test_account_value_quantiles_within_one_percent_rank(spark, odd):
    _, rows = duck_rows("""
      SELECT total_value FROM account_snapshots
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC) = 1""", odd)
    vals = [r[0] for r in rows]
    got = jobs.approx_account_value_quantiles(spark, odd).collect()[0]
    assert got["n_accounts"] == len(vals)
    for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        lo, hi = exact_quantile_bounds(vals, q)
        assert lo <= got[col] <= hi


def test_daily_active_users_within_five_percent(spark, odd):
    _, rows = duck_rows(RECORDS_SQL + """
      SELECT utc_day, count(*), count(DISTINCT key) FROM rec_day GROUP BY utc_day
    """.replace("FROM rec_day", "FROM (SELECT *, CAST(timezone('UTC', \"timestamp\") AS DATE) AS utc_day "
                                "FROM rec WHERE key IS NOT NULL)"), odd)
    want = {d: (n, u) for d, n, u in rows}
    got = {r["day"]: r for r in jobs.approx_daily_active_users(spark, odd).collect()}
    assert set(got) == set(want)
    for d, (n, u) in want.items():
        assert got[d]["exact_basis"] == n
        assert got[d]["users_estimate"] >= 1
        assert abs(got[d]["users_estimate"] - u) <= 0.05 * u
