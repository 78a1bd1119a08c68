"""Asset catalogue pricing: price lists, price history, quotes and trade values.

The catalogue is joined without a hint: Spark broadcasts it while its files are below the
size threshold for that, and shuffles it beyond.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents
from tillbook.functions.pricing import annual_rate, price_on
from tillbook.operators.validation import VALIDATED_REQUESTS_SQL, validate_requests

def _date(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def price_list(catalogue: DataFrame, day: str | dt.date = "2024-12-31") -> DataFrame:
    """The catalogue repriced to ``day``; types without a rate get a null price."""
    d = _date(day)
    return catalogue.select(
        "asset_name", "asset_type",
        price_on(F.col("price"), F.col("asset_type"), F.col("as_of"), d).alias("price"),
        d.alias("as_of"))


def daily_price_history(catalogue: DataFrame, last_day: str | dt.date = "2024-12-31") -> DataFrame:
    """Every asset's price on every day from its as_of through ``last_day``.

    An asset dated later has no day.
    """
    days = catalogue.where(F.col("as_of") <= _date(last_day)).select(
        "asset_name", "asset_type", "price", "as_of",
        F.explode(F.sequence(F.col("as_of"), _date(last_day))).alias("day"))
    price = price_on(F.col("price"), F.col("asset_type"), F.col("as_of"), F.col("day"))
    return days.select(
        "asset_name", "day", price.alias("price"),
        F.floor(price * 100000 + 0.5).cast("bigint").alias("price_cents_per_1000_units"))


def with_unit_price(df: DataFrame, catalogue: DataFrame, day_col: str) -> DataFrame:
    """Join the catalogue on ``asset_name`` and add known, asset_type and unit_price."""
    cat = catalogue.select(
        "asset_name", F.col("asset_type").alias("_type"), F.col("price").alias("_price"),
        F.col("as_of").alias("_as_of"))
    joined = df.join(cat, "asset_name", "left")
    return (joined
            .withColumn("known", F.col("_type").isNotNull())
            .withColumn("asset_type", F.col("_type"))
            .withColumn("unit_price", price_on(F.col("_price"), F.col("_type"), F.col("_as_of"),
                                               F.col(day_col)))
            .drop("_type", "_price", "_as_of"))


def quote_inquiries(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every valid single-asset price request answered with that day's price."""
    v = validate_requests(requests.where(F.col("action") == "return_asset_price"),
                          ["seq", "ts", "status", "asset_name"])
    v = v.where(F.col("status") == "valid").withColumn("_day", F.to_date("ts"))
    return (with_unit_price(v, catalogue, "_day")
            .select("seq", "ts", "asset_name", "known", "asset_type",
                    F.col("unit_price").alias("price")))


def trade_value_cents(number_of: F.Column, unit_price: F.Column) -> F.Column:
    """``floor(n * price * 100 + 0.5)``; null when it does not fit in a bigint."""
    return F.floor(number_of.cast("double") * unit_price * 100 + 0.5).try_cast("bigint")


def price_trades(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every valid buy and sell request priced at its date."""
    v = validate_requests(requests.where(F.col("action").isin("buy_asset", "sell_asset")),
                          ["seq", "ts", "action", "status", "user_id", "asset_name", "number_of"])
    v = v.where(F.col("status") == "valid").withColumn("_day", F.to_date("ts"))
    priced = with_unit_price(v, catalogue, "_day")
    return priced.select(
        "seq", "action", "user_id", "asset_name", "number_of", "known", "asset_type",
        "unit_price", trade_value_cents(F.col("number_of"), F.col("unit_price")).alias("value_cents"))


def value_lots(lots: DataFrame, catalogue: DataFrame, day: F.Column) -> DataFrame:
    """Add ``price`` (catalogue price compounded to ``day``) and ``value_cents`` per lot.

    A lot is priced when its asset_name is in the catalogue with a rate and number_of is
    not null; otherwise both are null.
    """
    cat = catalogue.select(
        F.col("asset_name").alias("_name"), F.col("asset_type").alias("_type"),
        F.col("price").alias("_price"), F.col("as_of").alias("_as_of"))
    joined = lots.join(cat, F.col("asset_name") == F.col("_name"), "left")
    price = price_on(F.col("_price"), F.col("_type"), F.col("_as_of"), day)
    return (joined.withColumn("price", price)
            .withColumn("value_cents", to_cents(F.col("number_of") * F.col("price")))
            .drop("_name", "_type", "_price", "_as_of"))


__all__ = ["annual_rate", "price_list", "daily_price_history", "quote_inquiries",
           "price_trades", "value_lots", "with_unit_price"]


# Reference SQL (DuckDB) for pricing.
_RATE_SQL = ("CASE asset_type WHEN 'stock' THEN 0.10 WHEN 'bond' THEN 0.04 "
             "WHEN 'cash' THEN 0.0 END")

PRICE_LIST_SQL = f"""
SELECT asset_name, asset_type,
  price * exp({_RATE_SQL} * (DATE '2024-12-31' - as_of) / 365.0) AS price,
  DATE '2024-12-31' AS as_of
FROM asset_catalogue
"""

DAILY_PRICE_HISTORY_SQL = f"""
WITH d AS (
  SELECT asset_name, asset_type, price, as_of,
    CAST(unnest(generate_series(as_of, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM asset_catalogue
), p AS (
  SELECT asset_name, day, price * exp({_RATE_SQL} * (day - as_of) / 365.0) AS price FROM d
)
SELECT asset_name, day, price, CAST(floor(price * 100000 + 0.5) AS BIGINT) AS price_cents_per_1000_units
FROM p
"""

QUOTE_INQUIRIES_SQL = VALIDATED_REQUESTS_SQL + f"""
SELECT s.seq, s.ts, s.asset_name, c.asset_name IS NOT NULL AS known, c.asset_type,
  c.price * exp((CASE c.asset_type WHEN 'stock' THEN 0.10 WHEN 'bond' THEN 0.04
    WHEN 'cash' THEN 0.0 END) * (CAST(s.ts AS DATE) - c.as_of) / 365.0) AS price
FROM s LEFT JOIN asset_catalogue c ON c.asset_name = s.asset_name
WHERE s.action = 'return_asset_price' AND s.status = 'valid'
"""

PRICE_TRADES_SQL = VALIDATED_REQUESTS_SQL + f"""
, t AS (
  SELECT s.seq, s.action, s.user_id, s.asset_name, s.qty AS number_of,
    c.asset_name IS NOT NULL AS known, c.asset_type,
    c.price * exp((CASE c.asset_type WHEN 'stock' THEN 0.10 WHEN 'bond' THEN 0.04
      WHEN 'cash' THEN 0.0 END) * (CAST(s.ts AS DATE) - c.as_of) / 365.0) AS unit_price
  FROM s LEFT JOIN asset_catalogue c ON c.asset_name = s.asset_name
  WHERE s.action IN ('buy_asset', 'sell_asset') AND s.status = 'valid'
)
SELECT *, TRY_CAST(floor(number_of * unit_price * 100 + 0.5) AS BIGINT) AS value_cents FROM t
"""
