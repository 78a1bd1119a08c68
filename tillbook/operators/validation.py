"""Validation of account requests, and request-level reports built on it.

Validation is a pure projection (JSON parse and regular expressions, all JVM-side);
the only shuffle is dropping redelivered seqs, done on the narrow result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.records import drop_copies
from tillbook.functions.json import amount_member, json_object, text_member
from tillbook.functions.money import request_amount_cents, request_quantity
from tillbook.operators.ordered import sessionize
from tillbook.schemas import ACTIONS, BODY_MEMBERS, MAX_AMOUNT_CENTS, REQUIRED_MEMBERS

TRADE_ACTIONS = ["buy_asset", "sell_asset"]

VALIDATED_COLUMNS = ["seq", "action", "status", "user_id", "full_name", "asset_name",
                     "amount_cents", "number_of"]


def _member_ok(member: str, action: Column, m: Column, amount: Column, qty: Column) -> Column:
    if member == "amount":
        return amount.isNotNull()
    if member == "number_of":
        return qty.isNotNull()
    if member == "asset_name":
        return m["asset_name"].isNotNull() & ~(action.isin(TRADE_ACTIONS)
                                               & (m["asset_name"] == F.lit("cash")))
    return m[member].isNotNull()


def validation_columns(requests: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Classify each request row (no de-duplication): adds status and parsed members.

    status: ``valid``, ``empty_body`` (null, blank or ``{}``) or ``invalid_request``
    (unknown action, body not a JSON object, or a needed member missing, null or bad).
    Members are JSON strings or numbers read as text, untrimmed, and an amount given as a
    number counts by its value; any other member is as good as missing.  amount_cents and
    number_of are kept only for valid requests.
    """
    parsed = requests.withColumn("_json", json_object(F.col("body"), BODY_MEMBERS))
    member = F.col("_json")
    parsed = parsed.select("*", F.struct(*[
        (amount_member(member[m]) if m == "amount" else text_member(member[m], m, F.col("body"))).alias(m)
        for m in BODY_MEMBERS]).alias("_m"))
    parsed = parsed.select(
        "*", request_amount_cents(F.col("_m.amount"), MAX_AMOUNT_CENTS).alias("_amount"),
        request_quantity(F.col("_m.number_of")).alias("_qty"))
    body = F.col("body")
    action = F.col("action")
    m = F.col("_m")
    amount = F.col("_amount")
    qty = F.col("_qty")
    empty = body.isNull() | body.rlike(r"\A\s*(\{\s*\})?\s*\z")

    needed_ok = None
    for act, members in REQUIRED_MEMBERS.items():
        ok = F.lit(True)
        for member in members:
            ok = ok & _member_ok(member, action, m, amount, qty)
        needed_ok = (F.when(action == act, ok) if needed_ok is None
                     else needed_ok.when(action == act, ok))

    status = (F.when(~action.isin(ACTIONS), F.lit("invalid_request"))
              .when(action.isin("default", "return_price"), F.lit("valid"))
              .when(empty, F.lit("empty_body"))
              .when(F.col("_json").isNull(), F.lit("invalid_request"))
              .when(needed_ok, F.lit("valid"))
              .otherwise(F.lit("invalid_request")))
    valid = status == "valid"
    return parsed.select(
        "seq", "ts", "action", "headers", status.alias("status"),
        m["user_id"].alias("user_id"), m["full_name"].alias("full_name"),
        m["asset_name"].alias("asset_name"),
        F.when(valid, amount).alias("amount_cents"),
        F.when(valid, qty).alias("number_of"), *extra)


def validate_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One validated row per distinct seq (a redelivered seq is one request)."""
    cols = keep or VALIDATED_COLUMNS
    return drop_copies(validation_columns(requests).select(*cols), ["seq"])


def validated_with_context(requests: DataFrame) -> DataFrame:
    """Validated requests with ts and headers kept, for the ledger and reports."""
    return validate_requests(requests, [*VALIDATED_COLUMNS, "ts", "headers"])


def validation_summary(requests: DataFrame) -> DataFrame:
    """Requests per (action, status) and their share of the action's requests."""
    counts = (validate_requests(requests, ["seq", "action", "status"])
              .groupBy("action", "status").agg(F.count(F.lit(1)).alias("n_requests")))
    per_action = Window.partitionBy("action")
    return counts.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(per_action))


def user_request_mix(requests: DataFrame) -> DataFrame:
    """Per user, action and status: request count and first and last request time."""
    v = validate_requests(requests, ["seq", "ts", "action", "status", "user_id"])
    return (v.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "action", "status")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def daily_requested_cash(requests: DataFrame) -> DataFrame:
    """Cash asked to be deposited and withdrawn per day, before the ledger decides."""
    v = validate_requests(requests.where(F.col("action").isin("deposit", "withdraw")),
                          ["seq", "ts", "action", "status", "amount_cents"])
    valid = F.col("status") == "valid"
    return (v.groupBy(F.to_date("ts").alias("day"), "action").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("amount_cents"))), F.lit(0)).cast("bigint")
        .alias("requested_cents")))


def request_sessions(requests: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each user's requests split into sessions by inactivity longer than ``gap_seconds``.

    Sessions are numbered per (user, day) in one window pass and carried across days from
    a per-day summary, so a user with a large share of all requests is still scanned by
    many tasks.
    """
    v = validate_requests(requests, ["seq", "ts", "action", "user_id"]) \
        .where(F.col("user_id").isNotNull()).withColumn("_day", F.to_date("ts"))
    numbered = sessionize(v, ["user_id"], "_day", ["ts", "seq"], "ts", gap_seconds, "_session")
    return (numbered.groupBy("user_id", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("action").isin(TRADE_ACTIONS), 1)).alias("n_trades"))
        .drop("_session"))


# Reference SQL (DuckDB): one validated row per distinct seq.
VALIDATED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests),
p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      -- DuckDB takes NaN and infinity for JSON numbers, which they are not
      AND NOT regexp_matches(regexp_replace(body, '"(\\\\.|[^"\\\\])*"', '', 'g'), '(?i)nan|inf')
      THEN body::JSON END AS j
  FROM r
), m AS (
  SELECT *, j ->> '$.user_id' AS user_id, j ->> '$.full_name' AS full_name,
    j ->> '$.asset_name' AS asset_name, trim(j ->> '$.amount') AS amount_text,
    trim(j ->> '$.number_of') AS qty_text
  FROM p
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount_text, '[0-9]+(\\.[0-9]+)?')
      THEN CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 6)), 2) * 100 AS HUGEINT) END AS cents,
    CASE WHEN regexp_full_match(qty_text, '[0-9]+') THEN TRY_CAST(qty_text AS BIGINT) END AS qty
  FROM m
), k AS (
  SELECT *, cents BETWEEN 1 AND 9999999999999999 AS amount_ok, qty >= 1 AS qty_ok,
    asset_name IS NOT NULL AND NOT (action IN ('buy_asset', 'sell_asset') AND asset_name = 'cash')
      AS asset_ok
  FROM n
), s AS (
  SELECT *, CASE
    WHEN action NOT IN ('open_account', 'delete_account', 'deposit', 'withdraw', 'buy_asset',
      'sell_asset', 'return_price', 'return_asset_price', 'return_account_info', 'default')
      THEN 'invalid_request'
    WHEN action IN ('default', 'return_price') THEN 'valid'
    WHEN body IS NULL OR regexp_full_match(body, '\\s*') OR len(json_keys(j)) = 0 THEN 'empty_body'
    WHEN j IS NULL THEN 'invalid_request'
    WHEN CASE action
      WHEN 'open_account' THEN user_id IS NOT NULL AND full_name IS NOT NULL
      WHEN 'delete_account' THEN user_id IS NOT NULL AND full_name IS NOT NULL
      WHEN 'deposit' THEN user_id IS NOT NULL AND coalesce(amount_ok, false)
      WHEN 'withdraw' THEN user_id IS NOT NULL AND coalesce(amount_ok, false)
      WHEN 'buy_asset' THEN user_id IS NOT NULL AND asset_ok AND coalesce(qty_ok, false)
      WHEN 'sell_asset' THEN user_id IS NOT NULL AND asset_ok AND coalesce(qty_ok, false)
      WHEN 'return_asset_price' THEN asset_name IS NOT NULL
      WHEN 'return_account_info' THEN user_id IS NOT NULL END THEN 'valid'
    ELSE 'invalid_request' END AS status
  FROM k
)
"""

VALIDATE_REQUESTS_SQL = VALIDATED_REQUESTS_SQL + """
SELECT seq, action, status, user_id, full_name, asset_name,
  CASE WHEN status = 'valid' AND amount_ok THEN CAST(cents AS BIGINT) END AS amount_cents,
  CASE WHEN status = 'valid' AND qty_ok THEN qty END AS number_of
FROM s
"""

VALIDATION_SUMMARY_SQL = VALIDATED_REQUESTS_SQL + """
SELECT action, status, count(*) AS n_requests,
  count(*) / sum(count(*)) OVER (PARTITION BY action) AS share
FROM s GROUP BY action, status
"""

USER_REQUEST_MIX_SQL = VALIDATED_REQUESTS_SQL + """
SELECT user_id, action, status, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM s WHERE user_id IS NOT NULL GROUP BY user_id, action, status
"""

DAILY_REQUESTED_CASH_SQL = VALIDATED_REQUESTS_SQL + """
SELECT CAST(ts AS DATE) AS day, action, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 'valid') AS n_valid,
  CAST(coalesce(sum(cents) FILTER (WHERE status = 'valid'), 0) AS BIGINT) AS requested_cents
FROM s WHERE action IN ('deposit', 'withdraw') GROUP BY ALL
"""

REQUEST_SESSIONS_SQL = VALIDATED_REQUESTS_SQL + """
, o AS (
  SELECT user_id, ts, seq, action,
    lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev_ts
  FROM s WHERE user_id IS NOT NULL
), st AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sess
  FROM o
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
  count(*) FILTER (WHERE action IN ('buy_asset', 'sell_asset')) AS n_trades
FROM st GROUP BY user_id, sess
"""
