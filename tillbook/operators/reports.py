"""Reports over the event log: the service's business questions and traffic views.

Each report reads the raw log envelope, parses only the members it needs, drops
redelivered copies of a (partition, offset) and aggregates with partial (map-side)
aggregation, so a hot user or event type never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.events import activity_bucket
from tillbook.functions.money import is_money, money_amount
from tillbook.functions.text import after_last_space, before_last_space, has_space
from tillbook.functions.time import iso_week_start, utc_date, utc_hour
from tillbook.operators.records import (RECORD_KEY, RECORDS_SQL, distinct_records,
                                        events_of_types, with_event)
from tillbook.schemas import ALL_PRICES_DESCRIPTION, ROUTE_NAMES

CASH_TYPES = ["make_deposit", "make_withdrawal"]
TRADE_TYPES = ["buy_asset", "sell_asset"]
ACCOUNT_TYPES = ["open_account", "delete_account"]


def count_by(df: DataFrame, column: str) -> DataFrame:
    """``SELECT column, count(column) GROUP BY column``: a null group counts 0."""
    return df.groupBy(column).agg(F.count(column).alias("n_events"))


def cash_activity(log: DataFrame) -> DataFrame:
    """Deposits and withdrawals counted per event type."""
    return count_by(events_of_types(log, CASH_TYPES), "event_type")


def account_activity(log: DataFrame) -> DataFrame:
    """Accounts opened and deleted, counted per event type."""
    return count_by(events_of_types(log, ACCOUNT_TYPES), "event_type")


def trade_activity(log: DataFrame) -> DataFrame:
    """Trade events per description text (asset and quantity), buys and sells together."""
    return count_by(events_of_types(log, TRADE_TYPES, description=F.col("ev.description")),
                    "description")


def view_activity(log: DataFrame) -> DataFrame:
    """Price inquiries per description; the all-assets list is one description."""
    return count_by(events_of_types(log, ["return_asset_price"],
                                    description=F.col("ev.description")), "description")


def service_activity(spark: SparkSession) -> DataFrame:
    """The four activity reports from the declared landed tables, as rows of (report, label, n_events)."""
    reports = [
        ("cash_activity", spark.table("cash_transactions"), "event_type"),
        ("account_activity", spark.table("account_status"), "event_type"),
        ("trade_activity", spark.table("asset_transactions"), "description"),
        ("view_activity", spark.table("asset_prices").where("event_type = 'return_asset_price'"), "description"),
    ]
    parts = [table.groupBy(F.lit(name).alias("report"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_events"))
             for name, table, label in reports]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def landed_row_counts(log: DataFrame) -> DataFrame:
    """Rows each of the four landed tables receives; 0 for an empty one."""
    decoded = with_event(log)
    per_route = distinct_records(
        decoded.select(*RECORD_KEY, activity_bucket(F.col("ev.event_type")).alias("route")))
    sums = per_route.agg(*[F.sum(F.when(F.col("route") == n, 1).otherwise(0)).alias(n)
                           for n in ROUTE_NAMES])
    stack = ", ".join(f"'{n}', `{n}`" for n in ROUTE_NAMES)
    return sums.selectExpr(f"stack({len(ROUTE_NAMES)}, {stack}) AS (route, n_rows)") \
        .select("route", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def cash_details(log: DataFrame) -> DataFrame:
    """Every cash event with user and money text split at the description's last space."""
    return events_of_types(log, CASH_TYPES,
                           user_id=before_last_space(F.col("ev.description")),
                           money=after_last_space(F.col("ev.description")))


def _cash_events_with_money(log: DataFrame, **extra: Column) -> DataFrame:
    desc = F.col("ev.description")
    return events_of_types(
        log, CASH_TYPES,
        user_id=F.when(has_space(desc), before_last_space(desc)),
        amount=F.when(has_space(desc), money_amount(after_last_space(desc))),
        valid=F.coalesce(has_space(desc) & is_money(after_last_space(desc)), F.lit(False)),
        **extra)


def _total(counted: Column) -> Column:
    """The sum of the amounts of some events: 0.00 without any, null if it has over 18 digits."""
    amount = F.when(counted, F.col("amount"))
    n = F.count(F.when(counted, 1))
    total = F.when(n == 0, F.lit(0).cast("decimal(38,2)")).when(n == F.count(amount), F.try_sum(amount))
    return total.try_cast("decimal(20,2)")


def cash_by_user(log: DataFrame) -> DataFrame:
    """Money each user deposited and withdrew, from events whose description has a space.

    An amount is valid by its digits alone; a total too large for its column is null.
    """
    ev = _cash_events_with_money(log).where(F.col("user_id").isNotNull())
    valid = F.col("valid")
    dep = (F.col("event_type") == "make_deposit") & valid
    wd = (F.col("event_type") == "make_withdrawal") & valid
    return ev.groupBy("user_id").agg(
        F.count(F.when(dep, 1)).alias("n_deposits"),
        _total(dep).alias("deposit_total"),
        F.count(F.when(wd, 1)).alias("n_withdrawals"),
        _total(wd).alias("withdrawal_total"),
        F.count(F.when(~valid, 1)).alias("n_unparsed"))


def daily_cash_flow(log: DataFrame) -> DataFrame:
    """Deposits and withdrawals per UTC day with counts of unreadable amounts."""
    ev = _cash_events_with_money(log, day=utc_date(F.col("timestamp")))
    return ev.groupBy("day", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        _total(F.col("valid")).alias("total"))


def approx_deposit_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile deposit per UTC month (rank error 1/accuracy)."""
    desc = F.col("ev.description")
    ev = events_of_types(
        log, ["make_deposit"],
        month=F.trunc(utc_date(F.col("timestamp")), "month"),
        amount=F.when(is_money(after_last_space(desc)), after_last_space(desc)).try_cast("double"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (ev.where(F.col("amount").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_deposits"), q.alias("q"))
            .select("month", "n_deposits", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def _ranked(df: DataFrame, count_col: str, name_col: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``count_col`` desc then ``name_col`` (binary, code-point order).

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only k
    rows per partition move; the rank is numbered over those k rows.
    """
    top = df.orderBy(F.col(count_col).desc(), F.col(name_col).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(name_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_purchased_assets(log: DataFrame, k: int = 5) -> DataFrame:
    """Assets ranked by number of purchases, with the units bought."""
    desc = F.col("ev.description")
    qty = after_last_space(desc)
    buys = events_of_types(
        log, ["buy_asset"],
        asset_name=F.when(has_space(desc), before_last_space(desc)),
        units=F.when(qty.rlike(r"\A[0-9]+\z"), qty).try_cast("bigint"))
    agg = (buys.where(F.col("asset_name").isNotNull()).groupBy("asset_name")
           .agg(F.count(F.lit(1)).alias("n_buys"),
                F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_bought")))
    return _ranked(agg, "n_buys", "asset_name", k).select("rank", "asset_name", "n_buys",
                                                           "units_bought")


def top_viewed_descriptions(log: DataFrame, k: int = 5) -> DataFrame:
    """Price inquiries ranked by how often each description was asked for."""
    agg = (events_of_types(log, ["return_asset_price"], description=F.col("ev.description"))
           .where(F.col("description").isNotNull())
           .groupBy("description").agg(F.count(F.lit(1)).alias("n_events")))
    return _ranked(agg, "n_events", "description", k).select("rank", "description", "n_events")


def _single_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast equi-join)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def top_active_users(log: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most log records and their share of keyed records."""
    recs = distinct_records(log.where(F.col("key").isNotNull())
                            .select(*RECORD_KEY, F.col("key").cast("string").alias("user_id")))
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_records"))
    total = recs.agg(F.count(F.lit(1)).alias("_total"))
    top = _ranked(per_user, "n_records", "user_id", k)
    return (_single_row_join(top, total)
            .select("rank", "user_id", "n_records",
                    (F.col("n_records") / F.col("_total")).alias("share")))


def hourly_event_volume(log: DataFrame) -> DataFrame:
    """Records per UTC hour of producer time and event type (null when untyped)."""
    decoded = with_event(log)
    recs = distinct_records(decoded.select(*RECORD_KEY, utc_hour(F.col("timestamp")).alias("hour"),
                                           F.col("ev.event_type").alias("event_type")))
    return recs.groupBy("hour", "event_type").agg(F.count(F.lit(1)).alias("n_records"))


def weekly_account_churn(log: DataFrame) -> DataFrame:
    """Accounts opened and deleted per ISO week (Monday start)."""
    ev = events_of_types(log, ACCOUNT_TYPES,
                         week_start=iso_week_start(utc_date(F.col("timestamp"))))
    opened = F.count(F.when(F.col("event_type") == "open_account", 1))
    deleted = F.count(F.when(F.col("event_type") == "delete_account", 1))
    return (ev.groupBy("week_start").agg(opened.alias("opened"), deleted.alias("deleted"))
            .withColumn("net", F.col("opened") - F.col("deleted")))


def host_agent_traffic(log: DataFrame) -> DataFrame:
    """Records and distinct users per (Host, User-Agent) pair of JSON-object records."""
    decoded = with_event(log, ["Host", "User-Agent"])
    recs = distinct_records(
        decoded.where("is_object")
        .select(*RECORD_KEY, F.col("ev.Host").alias("host"),
                F.col("ev.User-Agent").alias("user_agent"), "key"))
    return recs.groupBy("host", "user_agent").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("key").alias("n_users"))


def asset_interest_funnel(log: DataFrame) -> DataFrame:
    """Per asset name: single-asset price quotes against purchases and sales."""
    desc = F.col("ev.description")
    et = F.col("ev.event_type")
    asset = (F.when((et == "return_asset_price") & (desc != ALL_PRICES_DESCRIPTION), desc)
             .when(et.isin(TRADE_TYPES) & has_space(desc), before_last_space(desc)))
    ev = events_of_types(log, ["return_asset_price", *TRADE_TYPES], asset_name=asset)
    return (ev.where(F.col("asset_name").isNotNull()).groupBy("asset_name").agg(
        F.count(F.when(F.col("event_type") == "return_asset_price", 1)).alias("n_quotes"),
        F.count(F.when(F.col("event_type") == "buy_asset", 1)).alias("n_buys"),
        F.count(F.when(F.col("event_type") == "sell_asset", 1)).alias("n_sells")))


def user_activity_columns(df: DataFrame) -> DataFrame:
    """Per-record activity counters (one per landed table and ``other``)."""
    bucket = activity_bucket(F.col("ev.event_type"))
    return df.select(
        *RECORD_KEY, F.col("key").cast("string").alias("user_id"), "timestamp",
        *[F.when(bucket == n, 1).otherwise(0).alias(f"n_{n}") for n in [*ROUTE_NAMES, "other"]])


ACTIVITY_COUNTERS = [f"n_{n}" for n in [*ROUTE_NAMES, "other"]]


def user_event_activity(log: DataFrame) -> DataFrame:
    """Each keyed user's records by landed table, with first and last record time."""
    recs = distinct_records(user_activity_columns(with_event(log.where(F.col("key").isNotNull()))))
    return recs.groupBy("user_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ACTIVITY_COUNTERS],
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def approx_daily_active_users(log: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct keyed users per UTC day, with the exact record count.

    Uses a DataSketches HLL sketch per day (``hll_sketch_agg``): exact while a day's
    users fit its list and set modes, then about 0.4% relative error at lgConfigK 16,
    merged map-side like any partial aggregate.
    """
    recs = distinct_records(log.where(F.col("key").isNotNull())
                            .select(*RECORD_KEY, "key", utc_date(F.col("timestamp")).alias("day")))
    return recs.groupBy("day").agg(
        F.count(F.lit(1)).alias("exact_basis"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)), F.lit(1))
        .cast("bigint").alias("users_estimate"))


def event_key_inventory(log: DataFrame) -> DataFrame:
    """Top-level JSON keys in use and how many records carry each."""
    keys = distinct_records(
        with_event(log).where("is_object")
        .select(*RECORD_KEY, F.array_distinct(F.json_object_keys("text")).alias("keys")))
    return (keys.select(F.explode("keys").alias("key_name"))
            .groupBy("key_name").agg(F.count(F.lit(1)).alias("n_records")))


def extract_all_events(log: DataFrame) -> DataFrame:
    """Every JSON-object record with one text column per top-level key ever used.

    The key set is the union over the whole log (a small distinct aggregate), so keys
    that first appear late are kept.  Columns keep their wire names; of keys that differ
    only in case, which Spark takes for one column, the later ones get a number (host_2).
    """
    key_names = sorted(r["key_name"] for r in event_key_inventory(log).select("key_name").collect())
    taken = {"log_partition", "log_offset", "log_timestamp"}
    columns = []
    for key in key_names:
        name, n = key, 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        columns.append(F.try_element_at("members", F.lit(key)).alias(name))
    recs = (with_event(log).where("is_object")
            .select(*RECORD_KEY, "timestamp", F.from_json("text", "map<string,string>").alias("members"))
            .dropDuplicates(RECORD_KEY))
    return recs.select(F.col("partition").alias("log_partition"),
                       F.col("offset").alias("log_offset"),
                       F.col("timestamp").alias("log_timestamp"), *columns)


_SPLIT = "'(?s)^(.*) (.*)$'"
_MONEY = "'^[0-9]+(\\.[0-9]+)?$'"

CASH_ACTIVITY_SQL = RECORDS_SQL + """
SELECT event_type, count(event_type) AS n_events FROM ev
WHERE event_type IN ('make_deposit', 'make_withdrawal') GROUP BY event_type
"""

ACCOUNT_ACTIVITY_SQL = RECORDS_SQL + """
SELECT event_type, count(event_type) AS n_events FROM ev
WHERE event_type IN ('open_account', 'delete_account') GROUP BY event_type
"""

TRADE_ACTIVITY_SQL = RECORDS_SQL + """
SELECT description, count(description) AS n_events FROM ev
WHERE event_type IN ('buy_asset', 'sell_asset') GROUP BY description
"""

VIEW_ACTIVITY_SQL = RECORDS_SQL + """
SELECT description, count(description) AS n_events FROM ev
WHERE event_type = 'return_asset_price' GROUP BY description
"""

LANDED_ROW_COUNTS_SQL = RECORDS_SQL + """
, routes(route, event_type) AS (VALUES
  ('asset_prices', 'return_asset_price'), ('asset_prices', 'return_account_info'),
  ('asset_prices', 'return_account_information'), ('account_status', 'open_account'),
  ('account_status', 'delete_account'), ('asset_transactions', 'buy_asset'),
  ('asset_transactions', 'sell_asset'), ('cash_transactions', 'make_deposit'),
  ('cash_transactions', 'make_withdrawal'))
SELECT r.route, CAST(count(ev.event_type) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT route FROM routes) r
LEFT JOIN routes x ON x.route = r.route
LEFT JOIN ev ON ev.event_type = x.event_type
GROUP BY r.route
"""

CASH_DETAILS_SQL = RECORDS_SQL + f"""
SELECT "partition", "offset", event_type,
  regexp_extract(description, {_SPLIT}, 1) AS user_id,
  regexp_extract(description, {_SPLIT}, 2) AS money
FROM ev WHERE event_type IN ('make_deposit', 'make_withdrawal')
"""

_CASH_MONEY = RECORDS_SQL + f"""
, cash AS (
  SELECT *, regexp_extract(description, {_SPLIT}, 1) AS user_id,
    regexp_extract(description, {_SPLIT}, 2) AS money,
    position(' ' IN coalesce(description, '')) > 0 AS spaced
  FROM ev WHERE event_type IN ('make_deposit', 'make_withdrawal')
), amt AS (
  SELECT *, CASE WHEN spaced AND regexp_full_match(money, {_MONEY})
    THEN round(CAST(money AS DECIMAL(38, 10)), 2) END AS amount
  FROM cash
)
"""

CASH_BY_USER_SQL = _CASH_MONEY + """
SELECT user_id,
  count(*) FILTER (WHERE event_type = 'make_deposit' AND amount IS NOT NULL) AS n_deposits,
  CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'make_deposit'), 0) AS DECIMAL(20, 2))
    AS deposit_total,
  count(*) FILTER (WHERE event_type = 'make_withdrawal' AND amount IS NOT NULL) AS n_withdrawals,
  CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'make_withdrawal'), 0) AS DECIMAL(20, 2))
    AS withdrawal_total,
  count(*) FILTER (WHERE amount IS NULL) AS n_unparsed
FROM amt WHERE spaced GROUP BY user_id
"""

DAILY_CASH_FLOW_SQL = _CASH_MONEY + """
SELECT utc_day AS day, event_type, count(*) AS n_events, count(amount) AS n_valid,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS total
FROM amt GROUP BY utc_day, event_type
"""

TOP_PURCHASED_ASSETS_SQL = RECORDS_SQL + f"""
, buys AS (
  SELECT regexp_extract(description, {_SPLIT}, 1) AS asset_name,
    regexp_extract(description, {_SPLIT}, 2) AS qty
  FROM ev WHERE event_type = 'buy_asset' AND position(' ' IN description) > 0
), agg AS (
  SELECT asset_name, count(*) AS n_buys,
    CAST(coalesce(sum(CASE WHEN regexp_full_match(qty, '[0-9]+') THEN TRY_CAST(qty AS BIGINT) END), 0)
      AS BIGINT) AS units_bought
  FROM buys GROUP BY asset_name
)
SELECT CAST(row_number() OVER (ORDER BY n_buys DESC, asset_name COLLATE "binary" ASC) AS INTEGER) AS rank,
  asset_name, n_buys, units_bought
FROM agg QUALIFY rank <= 5
"""

TOP_VIEWED_DESCRIPTIONS_SQL = RECORDS_SQL + """
, agg AS (
  SELECT description, count(*) AS n_events FROM ev
  WHERE event_type = 'return_asset_price' AND description IS NOT NULL GROUP BY description
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, description COLLATE "binary" ASC) AS INTEGER)
  AS rank, description, n_events
FROM agg QUALIFY rank <= 5
"""

TOP_ACTIVE_USERS_SQL = RECORDS_SQL + """
, agg AS (
  SELECT decode(key) AS user_id, count(*) AS n_records FROM rec WHERE key IS NOT NULL GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, user_id COLLATE "binary" ASC) AS INTEGER) AS rank,
  user_id, n_records, n_records / (SELECT sum(n_records) FROM agg) AS share
FROM agg QUALIFY rank <= 10
"""

HOURLY_EVENT_VOLUME_SQL = RECORDS_SQL + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, event_type,
  count(*) AS n_records
FROM ev GROUP BY ALL
"""

WEEKLY_ACCOUNT_CHURN_SQL = RECORDS_SQL + """
SELECT CAST(date_trunc('week', utc_day) AS DATE) AS week_start,
  count(*) FILTER (WHERE event_type = 'open_account') AS opened,
  count(*) FILTER (WHERE event_type = 'delete_account') AS deleted,
  count(*) FILTER (WHERE event_type = 'open_account')
    - count(*) FILTER (WHERE event_type = 'delete_account') AS net
FROM ev WHERE event_type IN ('open_account', 'delete_account') GROUP BY ALL
"""

HOST_AGENT_TRAFFIC_SQL = RECORDS_SQL + """
SELECT CASE WHEN json_type(j, '$.Host') = 'VARCHAR' THEN j ->> '$.Host' END AS host,
  CASE WHEN json_type(j, '$."User-Agent"') = 'VARCHAR' THEN j ->> '$."User-Agent"' END AS user_agent,
  count(*) AS n_records, count(DISTINCT key) AS n_users
FROM ev WHERE j IS NOT NULL GROUP BY ALL
"""

ASSET_INTEREST_FUNNEL_SQL = RECORDS_SQL + f"""
, a AS (
  SELECT event_type, CASE WHEN event_type = 'return_asset_price' THEN description
    ELSE regexp_extract(description, {_SPLIT}, 1) END AS asset_name
  FROM ev
  WHERE description IS NOT NULL AND (
    (event_type = 'return_asset_price' AND description <> 'Return price for all assets')
    OR (event_type IN ('buy_asset', 'sell_asset') AND position(' ' IN description) > 0))
)
SELECT asset_name,
  count(*) FILTER (WHERE event_type = 'return_asset_price') AS n_quotes,
  count(*) FILTER (WHERE event_type = 'buy_asset') AS n_buys,
  count(*) FILTER (WHERE event_type = 'sell_asset') AS n_sells
FROM a GROUP BY asset_name
"""

USER_EVENT_ACTIVITY_SQL = RECORDS_SQL + """
, b AS (
  SELECT decode(key) AS user_id, "timestamp",
    CASE WHEN event_type IN ('return_asset_price', 'return_account_info', 'return_account_information')
      THEN 'asset_prices'
      WHEN event_type IN ('open_account', 'delete_account') THEN 'account_status'
      WHEN event_type IN ('buy_asset', 'sell_asset') THEN 'asset_transactions'
      WHEN event_type IN ('make_deposit', 'make_withdrawal') THEN 'cash_transactions'
      ELSE 'other' END AS t
  FROM ev WHERE key IS NOT NULL
)
SELECT user_id,
  count(*) FILTER (WHERE t = 'asset_prices') AS n_asset_prices,
  count(*) FILTER (WHERE t = 'account_status') AS n_account_status,
  count(*) FILTER (WHERE t = 'asset_transactions') AS n_asset_transactions,
  count(*) FILTER (WHERE t = 'cash_transactions') AS n_cash_transactions,
  count(*) FILTER (WHERE t = 'other') AS n_other,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM b GROUP BY user_id
"""

EVENT_KEY_INVENTORY_SQL = RECORDS_SQL + """
SELECT key_name, count(*) AS n_records
FROM (SELECT DISTINCT "partition", "offset", unnest(json_keys(j)) AS key_name FROM ev WHERE j IS NOT NULL)
GROUP BY key_name
"""
