"""Jobs over saved account documents: latest views, positions, totals and valuations.

"Latest document per user" is a grouped ``max_by`` (partially aggregated map-side), not
a window, so a user with many documents does not concentrate them in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents
from tillbook.functions.time import utc_date, utc_wall_clock
from tillbook.operators.ordered import previous_value, running_max_before
from tillbook.operators.pricing import value_lots
from tillbook.operators.validation import VALIDATED_REQUESTS_SQL, validate_requests

DOC_KEY = ["user_id", "saved_at"]
DOC_COLUMNS = ["user_id", "full_name", "as_of", "saved_at", "original_value", "total_value",
               "transactions"]


def _date(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def strict_date(text: F.Column) -> F.Column:
    """``YYYY-MM-DD`` text as a date; null when it is not a valid date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def n_lots(transactions: F.Column) -> F.Column:
    return F.coalesce(F.size(transactions), F.lit(0)).cast("int")


def distinct_documents(snapshots: DataFrame) -> DataFrame:
    """One row per (user_id, saved_at); repeated saves are identical rows."""
    return snapshots.dropDuplicates(DOC_KEY)


def latest_documents(snapshots: DataFrame, on_or_before: str | dt.date | None = None,
                     columns: dict[str, F.Column] | None = None) -> DataFrame:
    """Each user's document with the greatest saved_at (optionally by a UTC date).

    ``columns`` are what to keep of it besides user_id and saved_at; with few of them, the
    rest of the documents is neither read nor shuffled.
    """
    docs = snapshots
    if on_or_before is not None:
        docs = docs.where(utc_date(F.col("saved_at")) <= _date(on_or_before))
    if columns is not None:
        docs = docs.select("user_id", "saved_at", *[c.alias(n) for n, c in columns.items()])
    cols = [c for c in docs.columns if c != "user_id"]
    return (docs.groupBy("user_id")
            .agg(F.max_by(F.struct(*cols), F.col("saved_at")).alias("d"))
            .select("user_id", "d.*"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The current view of every account: its latest document, flattened."""
    plain = {c: F.col(c) for c in ("full_name", "original_value", "total_value")}
    return latest_documents(snapshots, columns={
        **plain, "as_of": strict_date(F.col("as_of")), "n_lots": n_lots(F.col("transactions")),
    }).select("user_id", "full_name", "as_of", "saved_at", "original_value", "total_value", "n_lots")


def explode_lots(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per lot with its 0-based ``lot_index``; empty or null lists give none."""
    return docs.select(*keep, F.posexplode("transactions").alias("lot_index", "lot")) \
        .select(*keep, F.col("lot_index").cast("int").alias("lot_index"), "lot.*")


def load_account_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten documents into (accounts, lots).

    accounts: one row per distinct document, lots or not; lots: one row per element of
    its ``transactions`` list, with transaction_date parsed as a date.
    """
    docs = distinct_documents(snapshots)
    accounts = docs.select(
        "user_id", "full_name", strict_date(F.col("as_of")).alias("as_of"), "saved_at",
        "original_value", "total_value", n_lots(F.col("transactions")).alias("n_lots"))
    lots = explode_lots(docs, "user_id", "saved_at").select(
        "user_id", "saved_at", "lot_index", "asset_name", "asset_type", "number_of",
        "original_value", "current_value",
        strict_date(F.col("transaction_date")).alias("transaction_date"))
    return accounts, lots


def latest_cash_balances(snapshots: DataFrame) -> DataFrame:
    """Cash balance of each user's latest document, in cents."""
    latest = latest_documents(snapshots)
    cash = F.filter("transactions", lambda x: x["asset_type"] == F.lit("cash"))
    total = F.aggregate(cash, F.lit(0.0).cast("double"),
                        lambda acc, x: acc + F.coalesce(x["number_of"], F.lit(0.0)))
    has_cash = F.coalesce(F.size(cash), F.lit(0)) > 0
    return latest.select(
        "user_id", "saved_at",
        F.when(has_cash, to_cents(total)).alias("cash_cents"),
        n_lots(cash).alias("n_cash_lots"))


def snapshot_positions(snapshots: DataFrame) -> DataFrame:
    """Each user's current lots merged per asset: units, cost, stored value, latest date."""
    lots = explode_lots(latest_documents(snapshots), "user_id")
    z = F.lit(0.0)
    return lots.groupBy("user_id", "asset_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_lots"),
        F.sum(F.coalesce("number_of", z)).alias("units"),
        F.sum(F.coalesce("original_value", z)).alias("cost"),
        F.sum(F.coalesce("current_value", z)).alias("stored_value"),
        F.max(strict_date(F.col("transaction_date"))).alias("latest_date"))


def unmerged_lots(snapshots: DataFrame) -> DataFrame:
    """Current accounts holding two or more separate non-cash lots of one asset."""
    lots = explode_lots(latest_documents(snapshots), "user_id")
    return (lots.where(~F.coalesce(F.col("asset_type") == "cash", F.lit(False)))
            .groupBy("user_id", "asset_name")
            .agg(F.count(F.lit(1)).cast("int").alias("n_lots"),
                 F.sum("number_of").alias("units"))
            .where(F.col("n_lots") >= 2))


def _round2(x: F.Column) -> F.Column:
    return (F.floor(x * 100 + 0.5) / 100).cast("double")


def normalize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each user's latest document with one lot per asset and totals recomputed in cents.

    Lots are merged with array functions inside the row, so no shuffle beyond picking
    the latest document.
    """
    latest = latest_documents(snapshots)
    z = F.lit(0.0)
    names = F.array_sort(F.array_distinct(F.transform(
        F.coalesce("transactions", F.array().cast(latest.schema["transactions"].dataType)),
        lambda x: x["asset_name"])))

    def merged(name):
        same = F.filter("transactions", lambda x: F.equal_null(x["asset_name"], name))
        return F.struct(
            name.alias("asset_name"),
            same[0]["asset_type"].alias("asset_type"),
            F.aggregate(same, z, lambda a, x: a + F.coalesce(x["number_of"], z)).alias("number_of"),
            _round2(F.aggregate(same, z, lambda a, x: a + F.coalesce(x["original_value"], z)))
            .alias("original_value"),
            _round2(F.aggregate(same, z, lambda a, x: a + F.coalesce(x["current_value"], z)))
            .alias("current_value"),
            F.array_max(F.transform(same, lambda x: x["transaction_date"])).alias("transaction_date"))

    lots = F.transform(names, merged)
    norm = latest.select("user_id", "full_name", "as_of", lots.alias("transactions"))
    def cents(field):
        return F.aggregate("transactions", F.lit(0).cast("bigint"),
                           lambda a, x: a + to_cents(x[field]))

    return norm.select(
        "user_id", "full_name", "as_of",
        (cents("original_value") / 100).cast("double").alias("original_value"),
        (cents("current_value") / 100).cast("double").alias("total_value"),
        "transactions")


def portfolio_mix(snapshots: DataFrame) -> DataFrame:
    """Stored value of current holdings per asset type and its share of the total."""
    lots = explode_lots(latest_documents(snapshots), "user_id")
    per_type = lots.groupBy("asset_type").agg(
        F.countDistinct("user_id").alias("holders"),
        to_cents(F.sum(F.coalesce("current_value", F.lit(0.0)))).alias("stored_value_cents"))
    total = per_type.agg(F.sum("stored_value_cents").alias("_total"))
    return (per_type.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .select("asset_type", "holders", "stored_value_cents",
                    F.when(F.col("_total") != 0,
                           F.col("stored_value_cents") / F.col("_total")).alias("share")))


def approx_account_value_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of current stored account values (approximate)."""
    latest = latest_documents(snapshots, columns={"total_value": F.col("total_value")})
    q = F.percentile_approx("total_value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return latest.agg(F.count(F.lit(1)).alias("n_accounts"), q.alias("q")).select(
        "n_accounts", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"))


def snapshot_account_totals(snapshots: DataFrame) -> DataFrame:
    """Cost and value recomputed from each document's lots, flagged when stored totals differ."""
    docs = distinct_documents(snapshots)
    z = F.lit(0.0)
    tx = F.coalesce("transactions", F.array().cast(docs.schema["transactions"].dataType))
    c = F.aggregate(tx, z, lambda a, x: a + F.coalesce(x["original_value"], z))
    v = F.aggregate(tx, z, lambda a, x: a + F.coalesce(x["current_value"], z))
    out = docs.select(
        "user_id", "saved_at", to_cents(c).alias("cost_cents"), to_cents(v).alias("value_cents"),
        to_cents(F.col("original_value")).alias("stored_cost_cents"),
        to_cents(F.col("total_value")).alias("stored_value_cents"))
    return out.withColumn(
        "stale", ~F.equal_null("cost_cents", "stored_cost_cents")
        | ~F.equal_null("value_cents", "stored_value_cents"))


def snapshot_value_changes(snapshots: DataFrame) -> DataFrame:
    """Each document against the same user's previous one: stored value and lot changes.

    The previous document (its time, value and lot count, carried as one struct) is
    found per (user, UTC day) and carried across days from a per-day summary.
    """
    docs = distinct_documents(snapshots).select(
        "user_id", "saved_at", to_cents(F.col("total_value")).alias("value_cents"),
        n_lots(F.col("transactions")).alias("lots"), utc_date(F.col("saved_at")).alias("_day"))
    docs = docs.withColumn("_doc", F.struct("saved_at", "value_cents", "lots"))
    prev = F.col("_prev")
    with_prev = previous_value(docs, ["user_id"], "_day", ["saved_at"], "_doc", "_prev")
    return (with_prev.where(prev.isNotNull())
            .select("user_id", "saved_at", prev["saved_at"].alias("previous_saved_at"),
                    "value_cents", prev["value_cents"].alias("previous_value_cents"),
                    (F.col("value_cents") - prev["value_cents"]).alias("change_cents"),
                    (F.col("lots") - prev["lots"]).cast("int").alias("lots_change")))


def _valued_latest_lots(snapshots: DataFrame, catalogue: DataFrame, day) -> DataFrame:
    latest = latest_documents(snapshots, on_or_before=day)
    lots = latest.select("user_id", "saved_at", F.posexplode_outer("transactions").alias("place", "lot"))
    lots = lots.select("user_id", "saved_at", "place", "lot.*")
    return value_lots(lots, catalogue, _date(day))


def snapshot_valuation_at_date(snapshots: DataFrame, catalogue: DataFrame,
                               day: str | dt.date = "2024-12-31") -> DataFrame:
    """Every account valued at ``day`` from the latest document saved by then."""
    valued = _valued_latest_lots(snapshots, catalogue, day)
    is_lot = F.col("place").isNotNull()
    return valued.groupBy("user_id", "saved_at").agg(
        F.coalesce(F.sum("value_cents"), F.lit(0)).cast("bigint").alias("value_cents"),
        to_cents(F.coalesce(F.sum("original_value"), F.lit(0.0))).alias("cost_cents"),
        F.count(F.when(is_lot & F.col("value_cents").isNull(), 1)).cast("int").alias("n_unpriced"))


def position_gains_at_date(snapshots: DataFrame, catalogue: DataFrame,
                           day: str | dt.date = "2024-12-31") -> DataFrame:
    """Unrealised gain of every non-cash position at ``day``."""
    latest = latest_documents(snapshots, on_or_before=day)
    lots = explode_lots(latest, "user_id").where(
        ~F.coalesce(F.col("asset_type") == "cash", F.lit(False)))
    valued = value_lots(lots, catalogue, _date(day))
    z = F.lit(0.0)
    agg = valued.groupBy("user_id", "asset_name").agg(
        F.sum(F.coalesce("number_of", z)).alias("units"),
        to_cents(F.sum(F.coalesce("original_value", z))).alias("cost_cents"),
        F.max(F.col("price").isNotNull()).alias("_priced"),
        F.sum(F.coalesce("value_cents", F.lit(0))).alias("_value"))
    value = F.when(F.col("_priced"), F.col("_value").cast("bigint"))
    return agg.select("user_id", "asset_name", "units", "cost_cents", value.alias("value_cents"),
                      (value - F.col("cost_cents")).alias("gain_cents"))


def asset_exposure_at_date(snapshots: DataFrame, catalogue: DataFrame,
                           day: str | dt.date = "2024-12-31") -> DataFrame:
    """Holders, lots, units and value per asset across current accounts at ``day``."""
    lots = explode_lots(latest_documents(snapshots, on_or_before=day), "user_id")
    valued = value_lots(lots, catalogue, _date(day))
    return valued.groupBy("asset_name").agg(
        F.countDistinct("user_id").alias("holders"),
        F.count(F.lit(1)).alias("n_lots"),
        F.sum(F.coalesce("number_of", F.lit(0.0))).alias("units"),
        F.when(F.max(F.col("price").isNotNull()), F.coalesce(F.sum("value_cents"), F.lit(0)))
        .cast("bigint").alias("value_cents"))


def month_end_valuations(snapshots: DataFrame, catalogue: DataFrame, year: int = 2024
                         ) -> DataFrame:
    """Every account valued at each month end of ``year`` from its latest document by then.

    A document is the latest of its month; it stays the latest for later month ends
    until another month has one.  Each user's latest document per month (at most twelve) is
    copied to the month ends before the next month that has one, so at most twelve copies of
    documents leave a user.
    """
    first = dt.date(year, 1, 1)
    last = dt.date(year, 12, 31)
    docs = snapshots.withColumn("_day", utc_date(F.col("saved_at"))).where(
        F.col("_day") <= F.lit(last))
    docs = docs.withColumn("_month_end", F.last_day(F.greatest(F.col("_day"), F.lit(first))))
    cols = ["saved_at", "transactions"]
    per_month = (docs.groupBy("user_id", "_month_end")
                 .agg(F.max_by(F.struct(*cols), F.col("saved_at")).alias("d")))
    following = F.lead("_month_end", 1, last + dt.timedelta(days=1)).over(
        Window.partitionBy("user_id").orderBy("_month_end"))
    month_ends = F.transform(F.sequence(F.lit(1), F.lit(12)),
                             lambda m: F.last_day(F.make_date(F.lit(year), m, F.lit(1))))
    latest = per_month.withColumn("_next", following).select(
        "user_id", "d.*", F.explode(F.filter(
            month_ends, lambda e: (e >= F.col("_month_end")) & (e < F.col("_next")))).alias("month_end"))
    lots = latest.select("month_end", "user_id", "saved_at",
                         F.posexplode_outer("transactions").alias("place", "lot")).select(
        "month_end", "user_id", "saved_at", "place", "lot.*")
    valued = value_lots(lots, catalogue, F.col("month_end"))
    is_lot = F.col("place").isNotNull()
    return valued.groupBy("month_end", "user_id", "saved_at").agg(
        F.coalesce(F.sum("value_cents"), F.lit(0)).cast("bigint").alias("value_cents"),
        F.count(F.when(is_lot & F.col("value_cents").isNull(), 1)).cast("int").alias("n_unpriced"))


def match_account_inquiries(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Valid account-information requests split by whether a document existed by then.

    An as-of lookup: inquiries and documents of a user form one stream ordered by UTC
    wall-clock time (a document before an inquiry at the same instant), and each inquiry
    takes the greatest saved_at seen so far.  The running maximum is computed per
    (user, day) and carried across days, so no user is scanned by a single task.
    """
    v = validate_requests(requests.where(F.col("action") == "return_account_info"),
                          ["seq", "ts", "status", "user_id"])
    inq = v.where(F.col("status") == "valid").select(
        "seq", "user_id", F.col("ts").alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_saved"))
    docs = snapshots.select("user_id", "saved_at").dropDuplicates(["user_id", "saved_at"]).select(
        F.lit(None).cast("bigint").alias("seq"), "user_id",
        utc_wall_clock(F.col("saved_at")).alias("_at"), F.lit(0).alias("_kind"),
        F.col("saved_at").alias("_saved"))
    stream = inq.unionByName(docs).withColumn("_day", F.to_date("_at"))
    scanned = running_max_before(stream, ["user_id"], "_day", ["_at", "_kind", "seq"], "_saved",
                                 "last_saved_at")
    return scanned.where(F.col("_kind") == 1).select(
        "seq", "user_id", F.col("last_saved_at").isNotNull().alias("found"), "last_saved_at")


# Reference SQL (DuckDB) for the document jobs.
_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC) = 1
)
"""
_DATE_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN TRY_CAST({0} AS DATE) END")
_RATE_SQL = ("CASE c.asset_type WHEN 'stock' THEN 0.10 WHEN 'bond' THEN 0.04 "
             "WHEN 'cash' THEN 0.0 END")

LATEST_SNAPSHOTS_SQL = _LATEST_SQL + f"""
SELECT user_id, full_name, {_DATE_SQL.format('as_of')} AS as_of, saved_at, original_value,
  total_value, CAST(coalesce(len(transactions), 0) AS INTEGER) AS n_lots
FROM latest
"""

LOAD_ACCOUNT_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (user_id, saved_at) * FROM account_snapshots),
l AS (
  SELECT user_id, saved_at, generate_subscripts(transactions, 1) - 1 AS lot_index,
    unnest(transactions) AS x
  FROM d
)
SELECT user_id, saved_at, CAST(lot_index AS INTEGER) AS lot_index, x.asset_name AS asset_name,
  x.asset_type AS asset_type, x.number_of AS number_of, x.original_value AS original_value,
  x.current_value AS current_value, {_DATE_SQL.format('x.transaction_date')} AS transaction_date
FROM l
"""

LATEST_CASH_BALANCES_SQL = _LATEST_SQL + """
, c AS (
  SELECT user_id, saved_at, list_filter(transactions, lambda x: x.asset_type = 'cash') AS cash FROM latest
)
SELECT user_id, saved_at,
  CASE WHEN coalesce(len(cash), 0) > 0 THEN
    CAST(floor(list_sum(list_transform(cash, lambda x: coalesce(x.number_of, 0.0))) * 100 + 0.5) AS BIGINT)
  END AS cash_cents,
  CAST(coalesce(len(cash), 0) AS INTEGER) AS n_cash_lots
FROM c
"""

SNAPSHOT_POSITIONS_SQL = _LATEST_SQL + f"""
, l AS (SELECT user_id, unnest(transactions) AS x FROM latest)
SELECT user_id, x.asset_name AS asset_name, CAST(count(*) AS INTEGER) AS n_lots,
  sum(coalesce(x.number_of, 0)) AS units, sum(coalesce(x.original_value, 0)) AS cost,
  sum(coalesce(x.current_value, 0)) AS stored_value,
  max({_DATE_SQL.format('x.transaction_date')}) AS latest_date
FROM l GROUP BY ALL
"""

UNMERGED_LOTS_SQL = _LATEST_SQL + """
, l AS (SELECT user_id, unnest(transactions) AS x FROM latest)
SELECT user_id, x.asset_name AS asset_name, CAST(count(*) AS INTEGER) AS n_lots,
  sum(x.number_of) AS units
FROM l WHERE x.asset_type IS DISTINCT FROM 'cash'
GROUP BY ALL HAVING count(*) >= 2
"""

NORMALIZE_SNAPSHOTS_SQL = _LATEST_SQL + """
, l AS (
  SELECT user_id, generate_subscripts(transactions, 1) AS i, unnest(transactions) AS x FROM latest
), m AS (
  SELECT user_id, x.asset_name AS asset_name,
    list(x.asset_type ORDER BY i)[1] AS asset_type,
    sum(coalesce(x.number_of, 0.0)) AS number_of,
    floor(sum(coalesce(x.original_value, 0.0)) * 100 + 0.5) / 100 AS original_value,
    floor(sum(coalesce(x.current_value, 0.0)) * 100 + 0.5) / 100 AS current_value,
    max(x.transaction_date) AS transaction_date
  FROM l GROUP BY ALL
), n AS (
  SELECT user_id,
    list({'asset_name': asset_name, 'asset_type': asset_type, 'number_of': number_of,
          'original_value': original_value, 'current_value': current_value,
          'transaction_date': transaction_date} ORDER BY asset_name) AS transactions,
    sum(floor(original_value * 100 + 0.5)) / 100 AS ov, sum(floor(current_value * 100 + 0.5)) / 100 AS tv
  FROM m GROUP BY user_id
)
SELECT latest.user_id, latest.full_name, latest.as_of, coalesce(n.ov, 0.0) AS original_value,
  coalesce(n.tv, 0.0) AS total_value, coalesce(n.transactions, []) AS transactions
FROM latest LEFT JOIN n ON n.user_id = latest.user_id
"""

PORTFOLIO_MIX_SQL = _LATEST_SQL + """
, l AS (SELECT user_id, unnest(transactions) AS x FROM latest),
t AS (
  SELECT x.asset_type AS asset_type, count(DISTINCT user_id) AS holders,
    CAST(floor(sum(coalesce(x.current_value, 0.0)) * 100 + 0.5) AS BIGINT) AS stored_value_cents
  FROM l GROUP BY ALL
)
SELECT asset_type, holders, stored_value_cents,
  CASE WHEN sum(stored_value_cents) OVER () <> 0
    THEN stored_value_cents / sum(stored_value_cents) OVER () END AS share
FROM t
"""

SNAPSHOT_ACCOUNT_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (user_id, saved_at) * FROM account_snapshots),
t AS (
  SELECT user_id, saved_at,
    CAST(floor(coalesce(list_sum(list_transform(transactions, lambda x: coalesce(x.original_value, 0.0))), 0.0)
      * 100 + 0.5) AS BIGINT) AS cost_cents,
    CAST(floor(coalesce(list_sum(list_transform(transactions, lambda x: coalesce(x.current_value, 0.0))), 0.0)
      * 100 + 0.5) AS BIGINT) AS value_cents,
    CAST(floor(original_value * 100 + 0.5) AS BIGINT) AS stored_cost_cents,
    CAST(floor(total_value * 100 + 0.5) AS BIGINT) AS stored_value_cents
  FROM d
)
SELECT *, cost_cents IS DISTINCT FROM stored_cost_cents
  OR value_cents IS DISTINCT FROM stored_value_cents AS stale
FROM t
"""

SNAPSHOT_VALUE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (user_id, saved_at) * FROM account_snapshots),
w AS (
  SELECT user_id, saved_at, CAST(floor(total_value * 100 + 0.5) AS BIGINT) AS value_cents,
    coalesce(len(transactions), 0) AS lots,
    lag(saved_at) OVER (PARTITION BY user_id ORDER BY saved_at) AS previous_saved_at,
    lag(CAST(floor(total_value * 100 + 0.5) AS BIGINT)) OVER (PARTITION BY user_id ORDER BY saved_at)
      AS previous_value_cents,
    lag(coalesce(len(transactions), 0)) OVER (PARTITION BY user_id ORDER BY saved_at) AS prev_lots
  FROM d
)
SELECT user_id, saved_at, previous_saved_at, value_cents, previous_value_cents,
  value_cents - previous_value_cents AS change_cents, CAST(lots - prev_lots AS INTEGER) AS lots_change
FROM w WHERE previous_saved_at IS NOT NULL
"""


def _latest_by_sql(day: str) -> str:
    return f"""
WITH latest AS (
  SELECT * FROM account_snapshots
  WHERE CAST(timezone('UTC', saved_at) AS DATE) <= DATE '{day}'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC) = 1
), l AS (SELECT user_id, saved_at, unnest(transactions) AS x FROM latest),
v AS (
  SELECT l.*, c.price * exp({_RATE_SQL} * (DATE '{day}' - c.as_of) / 365.0) AS price,
    CAST(floor(x.number_of * (c.price * exp({_RATE_SQL} * (DATE '{day}' - c.as_of) / 365.0)) * 100 + 0.5)
      AS BIGINT) AS value_cents
  FROM l LEFT JOIN asset_catalogue c ON c.asset_name = l.x.asset_name
)
"""


SNAPSHOT_VALUATION_AT_DATE_SQL = _latest_by_sql("2024-12-31") + """
SELECT latest.user_id, latest.saved_at,
  CAST(coalesce(sum(v.value_cents), 0) AS BIGINT) AS value_cents,
  CAST(floor(coalesce(sum(v.x.original_value), 0.0) * 100 + 0.5) AS BIGINT) AS cost_cents,
  CAST(count(v.x) FILTER (WHERE v.value_cents IS NULL) AS INTEGER) AS n_unpriced
FROM latest LEFT JOIN v ON v.user_id = latest.user_id
GROUP BY latest.user_id, latest.saved_at
"""

POSITION_GAINS_AT_DATE_SQL = _latest_by_sql("2024-12-31") + """
, g AS (
  SELECT user_id, x.asset_name AS asset_name, sum(coalesce(x.number_of, 0.0)) AS units,
    CAST(floor(sum(coalesce(x.original_value, 0.0)) * 100 + 0.5) AS BIGINT) AS cost_cents,
    bool_or(price IS NOT NULL) AS priced, sum(coalesce(value_cents, 0)) AS value
  FROM v WHERE x.asset_type IS DISTINCT FROM 'cash' GROUP BY ALL
)
SELECT user_id, asset_name, units, cost_cents,
  CASE WHEN priced THEN CAST(value AS BIGINT) END AS value_cents,
  CASE WHEN priced THEN CAST(value AS BIGINT) - cost_cents END AS gain_cents
FROM g
"""

ASSET_EXPOSURE_AT_DATE_SQL = _latest_by_sql("2024-12-31") + """
SELECT x.asset_name AS asset_name, count(DISTINCT user_id) AS holders, count(*) AS n_lots,
  sum(coalesce(x.number_of, 0.0)) AS units, CAST(sum(value_cents) AS BIGINT) AS value_cents
FROM v GROUP BY ALL
"""

MONTH_END_VALUATIONS_SQL = f"""
WITH m AS (
  SELECT CAST(last_day(make_date(2024, i, 1)) AS DATE) AS month_end FROM range(1, 13) t(i)
), latest AS (
  SELECT m.month_end, s.* FROM m JOIN account_snapshots s
    ON CAST(timezone('UTC', s.saved_at) AS DATE) <= m.month_end
  QUALIFY row_number() OVER (PARTITION BY m.month_end, s.user_id ORDER BY s.saved_at DESC) = 1
), l AS (SELECT month_end, user_id, saved_at, unnest(transactions) AS x FROM latest),
v AS (
  SELECT l.*, CAST(floor(x.number_of * (c.price * exp({_RATE_SQL} * (month_end - c.as_of) / 365.0))
    * 100 + 0.5) AS BIGINT) AS value_cents
  FROM l LEFT JOIN asset_catalogue c ON c.asset_name = l.x.asset_name
)
SELECT latest.month_end, latest.user_id, latest.saved_at,
  CAST(coalesce(sum(v.value_cents), 0) AS BIGINT) AS value_cents,
  CAST(count(v.x) FILTER (WHERE v.value_cents IS NULL) AS INTEGER) AS n_unpriced
FROM latest LEFT JOIN v ON v.user_id = latest.user_id AND v.month_end = latest.month_end
GROUP BY ALL
"""

MATCH_ACCOUNT_INQUIRIES_SQL = VALIDATED_REQUESTS_SQL + """
SELECT s.seq, s.user_id, max(a.saved_at) IS NOT NULL AS found, max(a.saved_at) AS last_saved_at
FROM s LEFT JOIN account_snapshots a
  ON a.user_id = s.user_id AND timezone('UTC', a.saved_at) <= s.ts
WHERE s.action = 'return_account_info' AND s.status = 'valid'
GROUP BY s.seq, s.user_id
"""
