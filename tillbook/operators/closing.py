"""Monthly closing of the books: each month goes on from the account states saved at the end of the one before.

A close is written to a folder of its own, ``month=<first day>/close=<number>``. The last finished one counts, so
closing a month again replaces it, and a close that fails leaves the one before in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents
from tillbook.functions.pricing import price_on
from tillbook.operators.ledger import close_accounts
from tillbook.operators.routing import path_exists


def month_after(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def months_of(requests: DataFrame) -> list[dt.date]:
    """The first days of all months from that of the earliest request through that of the latest."""
    first, last = requests.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
    months = [] if first is None else [first.replace(day=1)]
    while months and month_after(months[-1]) <= last:
        months.append(month_after(months[-1]))
    return months


def close_month(spark: SparkSession, requests: DataFrame, catalogue: DataFrame, books: str, month: dt.date) -> str:
    """Apply a month's requests, in seq order, to the accounts saved a month before, and save what they hold.

    Returns the folder written. Months are closed in order: without a close of the month before, accounts start
    empty. After requests for an old month came late, close it and all later months again.
    """
    before = _last_close(spark, books, (month - dt.timedelta(days=1)).replace(day=1))
    saved = spark.read.parquet(before) if before else None
    of_month = requests.where((F.col("ts") >= F.lit(month)) & (F.col("ts") < F.lit(month_after(month))))
    folder = _folders(spark, books, month)[-1]
    close_accounts(of_month, catalogue, saved).write.parquet(folder)
    return folder


def asset_books(spark: SparkSession, catalogue: DataFrame, books: str, months: list[dt.date]) -> DataFrame:
    """Units of each asset in the catalogue over each closed month: held, bought, sold and dropped; holders and value.

    Cash counts in cents: deposits and sales come in, withdrawals and purchases go out. The value is that of the
    month's last day, null without a price.
    """
    listed = catalogue.withColumn("month", F.explode(F.lit(months).cast("array<date>")))
    names = ["opening_units", "units_in", "units_out", "units_dropped", "closing_units", "n_holders"]
    closes = [_last_close(spark, books, month) for month in months]
    if None in closes:
        raise ValueError(f"not closed yet: {months[closes.index(None)]}")
    if closes:
        held = spark.read.option("basePath", books).parquet(*closes)
        sums = held.groupBy(F.col("month").cast("date").alias("month"), "asset_name").agg(
            *[F.sum(c).alias(c) for c in names[:4]], F.sum("units").alias("closing_units"),
            F.count_if(F.col("units") > 0).alias("n_holders"))
        listed = listed.join(sums, ["month", "asset_name"], "left")
    else:
        listed = listed.withColumns({name: F.lit(0) for name in names})
    counts = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in names}
    price = price_on(F.col("price"), F.col("asset_type"), F.col("as_of"), F.last_day("month"))
    units = F.col("closing_units")
    value = F.when(F.col("asset_name") == "cash", units).otherwise(to_cents(units * price))
    return listed.withColumns(counts).select("month", "asset_name", *names, value.alias("value_cents"))


def _folders(spark: SparkSession, books: str, month: dt.date) -> list[str]:
    """The folders of a month's closes, finished or not, and the next free one."""
    folders = [f"{books}/month={month}/close=0"]
    while path_exists(spark, folders[-1]):
        folders.append(f"{books}/month={month}/close={len(folders)}")
    return folders


def _last_close(spark: SparkSession, books: str, month: dt.date) -> str | None:
    finished = [f for f in _folders(spark, books, month) if path_exists(spark, f"{f}/_SUCCESS")]
    return finished[-1] if finished else None
