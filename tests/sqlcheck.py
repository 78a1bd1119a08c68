"""Run reference SQL in DuckDB over the same Parquet tables and compare with a job's rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.time import utc_text

TABLES = ["event_log", "account_requests", "asset_catalogue", "account_snapshots"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            sel.append(utc_text(F.col(f"`{f.name}`")).alias(f.name))
        else:
            sel.append(F.col(f"`{f.name}`"))
    rows = df.select(*sel).collect()
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        vals = []
        for name, v in zip(df.columns, r):
            if name in ts_cols and v is not None:
                v = dt.datetime.fromisoformat(v)
            vals.append(v)
        out.append(tuple(vals))
    return df.columns, out


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    if isinstance(v, bytearray):
        return bytes(v).decode("utf-8", "replace")
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def _sort_key(row):
    return tuple((v is None, repr(_norm(v)) if not isinstance(_norm(v), (int, float)) else
                  f"{float(_norm(v)):030.9f}") for v in row)


def compare(df: DataFrame, sql: str, root: str, key: list[str] | None = None,
            max_report: int = 5) -> list[str]:
    """Differences between a job's rows and the SQL's rows (empty when they agree)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    problems = []
    if s_cols != d_cols:
        return [f"columns differ: spark={s_cols} sql={d_cols}"]
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))

    def k(row):
        return _sort_key([row[i] for i in idx]) + _sort_key(row)

    s_rows = sorted(s_rows, key=k)
    d_rows = sorted(d_rows, key=k)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_map = {}
    for r in s_rows:
        s_map.setdefault(tuple(repr(_norm(r[i])) for i in idx), []).append(r)
    d_map = {}
    for r in d_rows:
        d_map.setdefault(tuple(repr(_norm(r[i])) for i in idx), []).append(r)
    for kk in sorted(set(s_map) | set(d_map)):
        a, b = s_map.get(kk, []), d_map.get(kk, [])
        if len(a) != len(b):
            problems.append(f"key {kk}: spark has {len(a)} rows, sql {len(b)}")
        else:
            for ra, rb in zip(a, b):
                bad = [(c, ra[i], rb[i]) for i, c in enumerate(s_cols) if not _same(ra[i], rb[i])]
                if bad:
                    problems.append(f"key {kk}: {bad}")
        if len(problems) >= max_report:
            break
    return problems
