"""Builders for small request tables and a catalogue, used by the ledger tests."""

from __future__ import annotations

import datetime as dt
import json

from tillbook.schemas import CATALOGUE_SCHEMA, REQUESTS_SCHEMA

HEADERS = {"Host": "h1.example.com", "User-Agent": "fixture/1.0", "Accept": "*/*"}


def catalogue(spark):
    rows = [("stock_a", "stock", 5.0, dt.date(2020, 1, 1)),
            ("bond_a", "bond", 5.0, dt.date(2020, 1, 1)),
            ("cash", "cash", 1.0, dt.date(2020, 1, 1)),
            ("fund_a", "fund", 10.0, dt.date(2020, 1, 1))]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def requests(spark, rows, day="2020-08-04"):
    """rows: (action, body) or (action, body, day); seq and ts follow the list order."""
    out = []
    for i, row in enumerate(rows, start=1):
        action, body = row[0], row[1]
        d = row[2] if len(row) > 2 else day
        ts = dt.datetime.fromisoformat(d) + dt.timedelta(minutes=i)
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        out.append((i, ts, action, text, dict(HEADERS)))
    return spark.createDataFrame(out, REQUESTS_SCHEMA)


def by_seq(df):
    return {r["seq"]: r.asDict() for r in df.collect()}
