"""The account ledger: replay of requests into a journal, and the views built on it.

Whether a request succeeds depends on which earlier requests of the same user did, so
the ledger is an ordered fold per user, not a window.  The plan:

1. Validate and price every request natively (JVM): status, cents and trade value.
   Requests whose outcome needs no state (invalid, empty, price lists, quotes, sales of
   unknown assets) are decided here by column expressions.
2. One exchange: requests that need state are hash-partitioned by user, the rest by
   seq (so anonymous or malformed requests never form a hot key).  Redelivered copies
   of a seq are identical rows, so they land in the same partition and end up adjacent
   after the sort by (key, seq); the fold keeps the first, which replaces a separate
   de-duplicating shuffle.
3. ``mapInArrow`` folds each sorted partition, streaming over Arrow batches and keeping
   only the current user's small state, so a user with a large share of all requests is
   never gathered in memory.
4. Views (accounts, lots, balances, statements, events) are grouped aggregations over
   the journal keyed by account life (``account_seq``) and asset.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.money import to_cents
from tillbook.functions.time import utc_instant
from tillbook.operators import ledger_rules
from tillbook.operators.pricing import (trade_value_cents, value_lots,
                                        with_unit_price)
from tillbook.operators.validation import (VALIDATED_REQUESTS_SQL, validated_with_context,
                                           validation_columns)
from tillbook.session import checkpointed
from tillbook.schemas import ALL_PRICES_DESCRIPTION, EVENT_TYPE_OF_ACTION

# Ship the fold's rules with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[ledger_rules.__name__])

STATEFUL_ACTIONS = ["open_account", "delete_account", "deposit", "withdraw", "buy_asset",
                    "sell_asset", "return_account_info"]
TRADES = ["buy_asset", "sell_asset"]

JOURNAL_COLUMNS = ["seq", "ts", "action", "headers", "user_id", "full_name", "asset_name",
                   "status", "account_seq", "number_of", "amount_cents", "cash_after_cents",
                   "units_after", "cost_after_cents"]

# What ``account_lives`` reads of a journal.
LIFE_COLUMNS = ["seq", "ts", "action", "user_id", "full_name", "status", "account_seq", "amount_cents",
                "cash_after_cents"]

_FOLD_COLUMNS = ["seq", "ts", "action", "headers", "user_id", "full_name", "asset_name",
                 "status", "number_of", "amount_cents", "value_cents", "priceable", "_opening"]

# Columns that the fold decides by.
_DECIDING = {"seq", "action", "full_name", "asset_name", "amount_cents", "number_of", "value_cents",
             "priceable", "_opening"}


def priced_requests(requests: DataFrame, catalogue: DataFrame, dedup: bool = True
                    ) -> DataFrame:
    """Validated requests with the trade value at the request date.

    With ``dedup`` false, redelivered copies of a seq are kept (the batch fold drops
    them after its sort).
    """
    if dedup:
        v = validated_with_context(requests)
    else:
        v = validation_columns(requests)
    v = v.withColumn("_day", F.to_date("ts"))
    priced = with_unit_price(v, catalogue, "_day")
    priceable = F.col("known") & F.col("unit_price").isNotNull()
    return priced.select(
        *[c for c in v.columns if c != "_day"], F.col("known"),
        priceable.alias("priceable"),
        F.when(F.col("action").isin(TRADES) & priceable,
               trade_value_cents(F.col("number_of"), F.col("unit_price"))).alias("value_cents"))


def _stateless_status() -> F.Column:
    valid = F.col("status") == "valid"
    a = F.col("action")
    return (F.when(~valid, F.col("status"))
            .when(a.isin("default", "return_price"), F.lit("ok"))
            .when(a == "return_asset_price",
                  F.when(F.col("known"), F.lit("ok")).otherwise(F.lit("unknown_asset")))
            .when((a == "sell_asset") & ~F.col("priceable"), F.lit("unknown_asset"))
            .when((a == "buy_asset") & ~F.col("priceable"), F.lit("needs_state")))


def _needs_fold() -> F.Column:
    return F.col("_pre").isNull() | (F.col("_pre") == "needs_state")


def split_requests(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stateless rows with their final status, rows the fold must decide)."""
    pre = priced.withColumn("_pre", _stateless_status())
    stateless = pre.where(~_needs_fold()).withColumn("status", F.col("_pre"))
    stateful = pre.where(_needs_fold()).drop("_pre")
    return stateless, stateful


def _by_user(priced: DataFrame, partitions: int | None, opening_balance_cents: int | None,
             columns: list[str], saved: DataFrame | None = None) -> DataFrame:
    """Requests dealt to tasks by user and sorted by seq, with the columns that the fold decides by.

    ``saved`` holdings of live accounts, as ``close_accounts`` gives them, come before their users' requests.
    """
    n = partitions or int(priced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    route = F.when(_needs_fold(), F.concat(F.lit("u:"), F.col("user_id"))) \
        .otherwise(F.concat(F.lit("s:"), F.col("seq").cast("string")))
    rows = priced.withColumn("_pre", _stateless_status()) \
        .withColumn("_opening", F.lit(opening_balance_cents).cast("bigint")) \
        .select(*[c for c in _FOLD_COLUMNS if c in columns or c in _DECIDING],
                "_pre", route.alias("_route"), F.lit(None).cast("bigint").alias("account_seq"))
    if saved is not None:
        held = saved.where("account_seq IS NOT NULL AND (asset_name = 'cash' OR units > 0)").select(
            "user_id", "full_name", "asset_name", "account_seq", F.col("units").alias("number_of"),
            F.col("cost_cents").alias("value_cents"), F.lit(ledger_rules.SAVED).alias("action"),
            F.concat(F.lit("u:"), "user_id").alias("_route"))
        rows = rows.unionByName(held.select(*[c for c in held.columns if c in rows.columns]), allowMissingColumns=True)
    return rows.repartition(n, "_route").sortWithinPartitions("_route", "seq")


def fold(priced: DataFrame, partitions: int | None = None,
         opening_balance_cents: int | None = None, columns: list[str] = JOURNAL_COLUMNS,
         saved: DataFrame | None = None) -> DataFrame:
    """Decide every request: stateless ones by their precomputed status, the rest by
    the per-user fold, in one exchange and one ``mapInArrow`` pass."""
    rows = _by_user(priced, partitions, opening_balance_cents, columns, saved)
    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name not in ledger_rules.OUTPUT_FIELDS]
        + [T.StructField("status", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ledger_rules.OUTPUT_FIELDS[1:]])
    return rows.mapInArrow(ledger_rules.fold_arrow_batches, out_schema).select(*columns)


def _stateful(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Priced requests whose outcome depends on the account."""
    priced = priced_requests(requests, catalogue, dedup=False)
    return priced.withColumn("_pre", _stateless_status()).where(_needs_fold()).drop("_pre")


def close_accounts(requests: DataFrame, catalogue: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """What every user holds after these requests, and what came and went since the ``saved`` state.

    One row per user and asset that was held, moved or is held now: user_id, account_seq and full_name (null
    if no account is live), asset_name, opening_units, units_in, units_out, units_dropped (with deleted
    accounts), units and cost_cents. A live account has a row for cash, whose units are cents, null before
    any deposit. The result is the ``saved`` state that this function and ``replay`` go on from.
    """
    return _by_user(_stateful(requests, catalogue), None, None, ["user_id"], saved).mapInArrow(
        ledger_rules.close_arrow_batches,
        "user_id string, account_seq bigint, full_name string, asset_name string, opening_units bigint, "
        "units_in bigint, units_out bigint, units_dropped bigint, units bigint, cost_cents bigint")


def account_performance(requests: DataFrame, catalogue: DataFrame, day: str | dt.date = "2024-12-31") -> DataFrame:
    """What each live account earned until the end of ``day``: money in and out, value, gain and growth.

    Growth is time-weighted: each deposit or withdrawal begins a period, whose growth is the account's worth
    at its end by the worth just after the money moved. Accounts that had no deposit have no row. The
    product over the periods is a sum of logarithms, so an account's rows are summed up before they meet.
    """
    end = F.lit(str(day)).cast("date")
    held = _by_user(_stateful(requests.where(F.to_date("ts") <= end), catalogue), None, None, ["user_id", "ts"]).mapInArrow(
        ledger_rules.worth_arrow_batches,
        "user_id string, account_seq bigint, seq bigint, ts timestamp_ntz, moved_cents bigint, cash_cents bigint, "
        "traded boolean, lots array<struct<asset_name:string,number_of:bigint,n:bigint>>")
    moment = ["user_id", "account_seq", "seq", "moved_cents", "cash_cents", "traded"]
    lots = value_lots(held.select(*moment, "ts", F.inline_outer("lots")), catalogue, F.coalesce(F.to_date("ts"), end))
    moments = lots.groupBy(*moment).agg(
        F.coalesce(F.sum(F.col("n") * F.col("number_of") * F.col("price") * 100), F.lit(0.0)).alias("assets"),
        F.coalesce(F.sum(F.col("n") * F.col("value_cents")), F.lit(0)).alias("value"))
    moved, at_end = F.col("moved_cents"), F.col("moved_cents").isNull()
    before = F.when(F.col("cash_cents").isNotNull(), F.col("cash_cents") + F.col("assets"))
    after = F.coalesce("cash_cents", F.lit(0)) + F.col("assets") + moved
    accounts = moments.groupBy("user_id", "account_seq").agg(
        F.coalesce(F.sum(F.when(moved > 0, moved)), F.lit(0)).alias("deposited_cents"),
        F.coalesce(F.sum(F.when(moved < 0, -moved)), F.lit(0)).alias("withdrawn_cents"),
        F.max(F.when(at_end, F.col("value") + F.coalesce("cash_cents", F.lit(0)))).cast("bigint").alias("value_cents"),
        F.bool_or(F.when(at_end, F.col("traded"))).alias("traded"),
        F.min(before).alias("least"),
        (F.sum(F.ln(before)) - F.sum(F.ln(after))).alias("log_growth"))
    growth = F.when(~F.col("traded"), 1.0).when(F.col("least") <= 0, 0.0).otherwise(F.exp("log_growth"))
    return accounts.where("value_cents IS NOT NULL AND deposited_cents > 0").select(
        "user_id", "deposited_cents", "withdrawn_cents", "value_cents",
        (F.col("value_cents") + F.col("withdrawn_cents") - F.col("deposited_cents")).alias("gain_cents"),
        growth.alias("growth"))


def answer_inquiries(requests: DataFrame, catalogue: DataFrame, opening_balance_cents: int | None = None
                     ) -> DataFrame:
    """Every account inquiry with the account as it stood then, revalued at that day's prices.

    One row per distinct seq: ``found`` says whether the user had an account; n_lots, cash_cents (null
    before any deposit), cost_cents and value_cents are null if not. The replay itself notes what an
    inquiry finds, so requests are read once and nothing is joined but the catalogue.
    """
    rows = _by_user(_stateful(requests, catalogue), None, opening_balance_cents, ["user_id", "ts"])
    answers = rows.mapInArrow(
        ledger_rules.answer_arrow_batches,
        "seq bigint, ts timestamp_ntz, user_id string, found boolean, cash_cents bigint, position_cost_cents bigint, "
        "lots array<struct<asset_name:string,number_of:bigint,n:bigint>>")
    lots = answers.select("seq", "ts", "user_id", "found", "cash_cents", "position_cost_cents", F.inline_outer("lots"))
    valued = value_lots(lots, catalogue, F.to_date("ts"))
    answered = valued.groupBy("seq", "user_id", "found", "cash_cents", "position_cost_cents").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.col("n") * F.col("value_cents")), F.lit(0)).alias("value"))
    cash = F.coalesce("cash_cents", F.lit(0))
    return answered.select(
        "seq", "user_id", "found",
        F.when(F.col("found"), F.col("n") + F.col("cash_cents").isNotNull().cast("int")).cast("int").alias("n_lots"),
        "cash_cents",
        F.when(F.col("found"), F.col("position_cost_cents") + cash).alias("cost_cents"),
        F.when(F.col("found"), F.col("value") + cash).cast("bigint").alias("value_cents"))


def _stateless_journal(stateless: DataFrame) -> DataFrame:
    return stateless.select(
        "seq", "ts", "action", "headers", "user_id", "full_name", "asset_name", "status",
        F.lit(None).cast("bigint").alias("account_seq"), "number_of",
        F.when(F.col("action").isin("deposit", "withdraw"), F.col("amount_cents"))
        .alias("amount_cents"),
        F.lit(None).cast("bigint").alias("cash_after_cents"),
        F.lit(None).cast("bigint").alias("units_after"),
        F.lit(None).cast("bigint").alias("cost_after_cents"))


def replay(requests: DataFrame, catalogue: DataFrame, partitions: int | None = None,
           opening_balance_cents: int | None = None, columns: list[str] | None = None,
           users: list[str] | None = None, saved: DataFrame | None = None) -> DataFrame:
    """The journal: one outcome row per distinct request seq.

    status is ok or the first failed check: empty_body, invalid_request, account_exists,
    no_account, name_mismatch, no_cash, overdraft, unknown_asset, insufficient_cash,
    insufficient_units.  account_seq is the seq of the open that began the account's
    life; cash, units and cost are the balances after the request.  New accounts hold
    no cash unless ``opening_balance_cents`` is given.

    ``columns`` names the journal columns that are wanted; headers, times and names that are
    not then stay out of the shuffle.  ``users`` replays the requests of these users alone.
    With ``saved``, the state that ``close_accounts`` gave for all earlier requests, only newer
    requests are needed; the journal then has these alone.
    """
    priced = priced_requests(requests, catalogue, dedup=False)
    if users is not None:
        priced = priced.where(F.col("user_id").isin(users))
    return fold(priced, partitions, opening_balance_cents, columns or JOURNAL_COLUMNS, saved)


def ledger_status_counts(journal: DataFrame) -> DataFrame:
    """Ledger outcomes per action and status."""
    return journal.groupBy("action", "status").agg(F.count(F.lit(1)).alias("n_requests"))


def account_lives(journal: DataFrame) -> DataFrame:
    """One row per account life (per successful open), from one grouped pass.

    Columns: user_id, account_seq, opened_at, full_name, closed_seq, closed_at (null
    while live), cash_cents (balance after the life's last request), last_seq, and the
    accepted money movements: expected_cents (deposits - withdrawals - purchases +
    sales) and n_movements.
    """
    rows = journal.where(F.col("account_seq").isNotNull())
    a, ok, amt = F.col("action"), F.col("status") == "ok", F.col("amount_cents")
    opened = ok & (a == "open_account")
    closed = ok & (a == "delete_account")
    signed = (F.when(ok & a.isin("deposit", "sell_asset"), amt)
              .when(ok & a.isin("withdraw", "buy_asset"), -amt))
    lives = rows.groupBy("account_seq").agg(
        F.max(F.when(opened, F.col("user_id"))).alias("user_id"),
        F.max(F.when(opened, F.col("ts"))).alias("opened_at"),
        F.max(F.when(opened, F.col("full_name"))).alias("full_name"),
        F.max(F.when(closed, F.col("seq"))).alias("closed_seq"),
        F.max(F.when(closed, F.col("ts"))).alias("closed_at"),
        F.max_by("cash_after_cents", "seq").alias("cash_cents"),
        F.max("seq").alias("last_seq"),
        F.coalesce(F.sum(signed), F.lit(0)).cast("bigint").alias("expected_cents"),
        F.count(signed).alias("n_movements"))
    return lives.where(F.col("user_id").isNotNull())


def account_lifecycles(journal: DataFrame) -> DataFrame:
    """One row per successful open: the account's life and the delete that ended it."""
    return account_lives(journal).select(
        "user_id", "account_seq", "opened_at", "full_name", "closed_seq", "closed_at")


def live_accounts(journal: DataFrame) -> DataFrame:
    """Accounts whose life has not ended, with what their cash lot needs, from one grouped pass.

    Columns: user_id, full_name, account_seq, cash_cents (null before any deposit), cash_seq (the
    first deposit) and cash_ts (the last deposit or withdrawal).
    """
    a, ok = F.col("action"), F.col("status") == "ok"
    opened, moved = ok & (a == "open_account"), ok & a.isin("deposit", "withdraw")
    lives = journal.where(F.col("account_seq").isNotNull()).groupBy("account_seq").agg(
        F.max(F.when(opened, F.col("user_id"))).alias("user_id"),
        F.max(F.when(opened, F.col("full_name"))).alias("full_name"),
        F.count_if(ok & (a == "delete_account")).alias("_closed"),
        F.max_by("cash_after_cents", "seq").alias("cash_cents"),
        F.min(F.when(ok & (a == "deposit"), F.col("seq"))).alias("cash_seq"),
        F.max_by("ts", F.when(moved, F.col("seq"))).alias("cash_ts"))
    return lives.where(F.col("user_id").isNotNull() & (F.col("_closed") == 0)).drop("_closed")


def account_lots(journal: DataFrame, catalogue: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Current lots of every live account.

    Per asset: the lot left by the last accepted sale (dated at the sale, even at zero
    units) and one lot per accepted purchase after it; plus the cash lot, dated at the
    last accepted deposit or withdrawal.  Cash quantity and cost are its balance.  The journal
    is read for the live accounts (unless given), for the last sales and for the purchases.
    """
    live = live_accounts(journal) if live is None else live
    trades = journal.where((F.col("status") == "ok") & F.col("action").isin(TRADES))
    last_sale = (trades.where(F.col("action") == "sell_asset")
                 .groupBy("account_seq", "asset_name")
                 .agg(F.max_by(F.struct("seq", "ts", "units_after", "cost_after_cents"),
                               F.col("seq")).alias("s")))
    sale_lots = last_sale.select(
        "account_seq", "asset_name", F.col("s.seq").alias("lot_seq"),
        F.col("s.units_after").cast("decimal(38,2)").alias("number_of"),
        F.col("s.cost_after_cents").alias("cost_cents"),
        F.to_date("s.ts").alias("transaction_date"))
    buys = (trades.where(F.col("action") == "buy_asset")
            .join(last_sale.select("account_seq", "asset_name", F.col("s.seq").alias("_cut")),
                  ["account_seq", "asset_name"], "left")
            .where(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut"))))
    buy_lots = buys.select(
        "account_seq", "asset_name", F.col("seq").alias("lot_seq"),
        F.col("number_of").cast("decimal(38,2)").alias("number_of"),
        F.col("amount_cents").alias("cost_cents"), F.to_date("ts").alias("transaction_date"))
    owner = live.select("account_seq", "user_id", "full_name")
    cash_lots = live.where(F.col("cash_cents").isNotNull()).select(
        "account_seq", F.lit("cash").alias("asset_name"), F.col("cash_seq").alias("lot_seq"),
        (F.col("cash_cents") / 100).cast("decimal(38,2)").alias("number_of"),
        F.col("cash_cents").alias("cost_cents"), F.to_date("cash_ts").alias("transaction_date"),
        "user_id", "full_name")
    lots = sale_lots.unionByName(buy_lots).join(owner, "account_seq").unionByName(cash_lots)
    return (lots.join(catalogue.select("asset_name", "asset_type"), "asset_name", "left")
            .select("user_id", "full_name", "account_seq", "lot_seq", "asset_name", "asset_type",
                    "number_of", "cost_cents", "transaction_date"))


def account_state(journal: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every live account with its current lots, one row per lot.

    An account without lots (opened, never funded) has one row with null lot columns.
    Lots stay flat rather than nested per account, so an account that keeps buying
    without selling never turns into one unbounded row.
    """
    live = checkpointed(live_accounts(journal))
    lots = account_lots(journal, catalogue, live).drop("user_id", "full_name")
    return (live.join(lots, "account_seq", "left")
            .select("user_id", "full_name", "account_seq", "lot_seq", "asset_name", "asset_type",
                    "number_of", "cost_cents", "transaction_date"))


def latest_balances(journal: DataFrame) -> DataFrame:
    """Last recorded cash balance of every live account (null before any deposit)."""
    return account_lives(journal).where(F.col("closed_seq").isNull()).select(
        "user_id", "account_seq", "cash_cents", "last_seq")


def statements(journal: DataFrame, catalogue: DataFrame, day: str | dt.date = "2024-12-31"
               ) -> DataFrame:
    """The revalued nested document of every live account at ``day``.

    Same shape as a saved account document: lots with cost and current value (cash at
    1), totals as sums of the rounded per-lot values.  The document nests an account's
    current lots by definition; the flat, unbounded form is ``account_lots``.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    live = checkpointed(live_accounts(journal))
    lots = account_lots(journal, catalogue, live)
    valued = value_lots(lots.withColumn("number_of", F.col("number_of").cast("double")),
                        catalogue, F.lit(d))
    valued = valued.withColumn(
        "value_cents", F.when(F.col("asset_name") == "cash", F.col("cost_cents"))
        .otherwise(F.col("value_cents")))
    nested = valued.groupBy("account_seq").agg(
        F.array_sort(F.collect_list(F.struct(
            "lot_seq", "asset_name", "asset_type", "number_of",
            (F.col("cost_cents") / 100).cast("double").alias("original_value"),
            (F.col("value_cents") / 100).cast("double").alias("current_value"),
            F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date")))).alias("l"),
        F.sum("cost_cents").alias("cost_cents"),
        F.sum("value_cents").alias("value_cents"))
    lot_type = ("array<struct<asset_name:string,asset_type:string,number_of:double,"
                "original_value:double,current_value:double,transaction_date:string>>")
    docs = live.join(nested, "account_seq", "left").select(
        "user_id", "full_name", F.lit(d.isoformat()).alias("as_of"),
        F.lit(dt.datetime(d.year, d.month, d.day, 23, 59, 59, tzinfo=dt.timezone.utc))
        .cast("timestamp").alias("saved_at"),
        (F.coalesce("cost_cents", F.lit(0)) / 100).cast("double").alias("original_value"),
        (F.coalesce("value_cents", F.lit(0)) / 100).cast("double").alias("total_value"),
        F.coalesce(F.transform("l", lambda x: x.dropFields("lot_seq")),
                   F.array().cast(lot_type)).cast(lot_type).alias("transactions"),
        "account_seq")
    return docs


def cash_audit(journal: DataFrame) -> DataFrame:
    """Each live account's cash against the sum of its accepted money movements.

    expected_cents is deposits - withdrawals - purchases + sales; ``matches`` is false
    where the recorded balance differs (a null balance counts as 0).
    """
    live = account_lives(journal).where(F.col("closed_seq").isNull())
    return live.select(
        "user_id", "account_seq", "cash_cents", "expected_cents", "n_movements",
        (F.coalesce("cash_cents", F.lit(0)) == F.col("expected_cents")).alias("matches"))


def daily_trade_volume(journal: DataFrame) -> DataFrame:
    """Accepted trading per day, asset and side: trades, accounts, units and value in cents."""
    trades = journal.where((F.col("status") == "ok") & F.col("action").isin(TRADES))
    return trades.groupBy(F.to_date("ts").alias("day"), "asset_name", "action").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.countDistinct("account_seq").alias("n_accounts"),
        F.sum("number_of").cast("bigint").alias("units"),
        F.sum("amount_cents").cast("bigint").alias("value_cents"))


def realised_gains(journal: DataFrame) -> DataFrame:
    """What each user gained or lost by selling each asset: proceeds less the cost relieved.

    Within an account's life, what sales relieved is what purchases cost less what the position still
    costs at the end, so sums are enough and no trade needs the one before it.
    """
    trades = journal.where((F.col("status") == "ok") & F.col("action").isin(TRADES))
    sold = F.col("action") == "sell_asset"
    of_life = trades.groupBy("user_id", "account_seq", "asset_name").agg(
        F.count_if(sold).alias("n_sales"),
        F.sum(F.when(sold, F.col("number_of"))).alias("units_sold"),
        F.sum(F.when(sold, F.col("amount_cents"))).alias("proceeds_cents"),
        (F.coalesce(F.sum(F.when(~sold, F.col("amount_cents"))), F.lit(0))
         - F.max_by("cost_after_cents", "seq")).alias("cost_cents"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_sales", "units_sold", "proceeds_cents", "cost_cents")]
    return (of_life.where("n_sales > 0").groupBy("user_id", "asset_name").agg(*sums)
            .withColumn("gain_cents", F.col("proceeds_cents") - F.col("cost_cents")))


def retention_cohorts(lifecycles: DataFrame, last_month: str | dt.date = "2024-12-01") -> DataFrame:
    """Accounts opened in each month, and how many of them are still live at each later month's end.

    Closings are counted by month and summed up, so an account adds to two counts however long it lives.
    """
    last = F.lit(str(last_month)).cast("date")
    month = lambda c: F.trunc(F.col(c), "month")
    by_month = lifecycles.groupBy(month("opened_at").alias("cohort"), month("closed_at").alias("closed")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("cohort") <= last)
    opened = by_month.groupBy("cohort").agg(F.sum("n").alias("n_opened"))
    months = opened.withColumn("month", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))))
    closings = by_month.where("closed is not null").select("cohort", F.col("closed").alias("month"), "n")
    so_far = Window.partitionBy("cohort").orderBy("month")
    n_live = F.col("n_opened") - F.coalesce(F.sum("n").over(so_far), F.lit(0))
    return (months.join(closings, ["cohort", "month"], "left").withColumn("n_live", n_live)
            .select("cohort", "month", "n_opened", "n_live", (F.col("n_live") / F.col("n_opened")).alias("retention")))


def activation_funnel(journal: DataFrame) -> DataFrame:
    """Accounts opened in each month, and how many of them ever had a deposit, a purchase and a sale accepted."""
    ok, did = F.col("status") == "ok", lambda action: F.col("action") == action
    accounts = journal.where(ok & F.col("account_seq").isNotNull()).groupBy("account_seq").agg(
        F.trunc(F.max(F.when(did("open_account"), F.col("ts"))), "month").alias("cohort"),
        *[F.bool_or(did(a)).alias(a) for a in ("deposit", "buy_asset", "sell_asset")])
    return accounts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_opened"), F.count_if("deposit").alias("n_funded"),
        F.count_if("buy_asset").alias("n_invested"), F.count_if("sell_asset").alias("n_sold"))


def amount_text(cents: F.Column) -> F.Column:
    """Amount as the service prints it: two places less one trailing zero (200.0, 10.5)."""
    s = F.format_number((cents / 100).cast("decimal(38,2)"), 2)
    plain = F.regexp_replace(s, ",", "")
    return F.regexp_replace(plain, r"(\.[0-9])0$", "$1")


def ledger_events(journal: DataFrame, topic: str = "events") -> DataFrame:
    """Events the service emits for accepted outcomes, merged with request headers.

    One row per event in the message-log envelope: key is the user id (null for anonymous
    requests), value the JSON object with event_type, description and each non-null
    header (a header wins over an event member of the same name).  A journal without a
    ``headers`` column gives events without headers.
    """
    ok = journal.where((F.col("status") == "ok")
                       | ((F.col("action") == "return_asset_price")
                          & (F.col("status") == "unknown_asset")))
    a = F.col("action")
    desc = (F.when(a == "return_price", F.lit(ALL_PRICES_DESCRIPTION))
            .when(a == "return_asset_price", F.col("asset_name"))
            .when(a.isin("return_account_info", "open_account", "delete_account"), F.col("user_id"))
            .when(a.isin("deposit", "withdraw"),
                  F.concat_ws(" ", F.col("user_id"), amount_text(F.col("amount_cents"))))
            .when(a.isin(TRADES), F.concat_ws(" ", F.col("asset_name"),
                                               F.col("number_of").cast("string"))))
    etype = None
    for act, et in EVENT_TYPE_OF_ACTION.items():
        etype = F.when(a == act, F.lit(et)) if etype is None else etype.when(a == act, F.lit(et))
    event = F.map_filter(
        F.create_map(F.lit("event_type"), etype, F.lit("description"), desc),
        lambda k, v: v.isNotNull())
    empty = F.create_map().cast("map<string,string>")
    given = F.coalesce("headers", empty) if "headers" in journal.columns else empty
    headers = F.map_filter(given, lambda k, v: v.isNotNull())
    merged = F.map_concat(
        F.map_filter(event, lambda k, v: ~F.map_contains_key(headers, k)), headers)
    anonymous = a.isin("default", "return_price", "return_asset_price")
    return ok.select(
        F.when(~anonymous, F.col("user_id")).cast("binary").alias("key"),
        F.to_json(merged).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("ts").alias("request_ts"),
        F.col("seq"))


def event_log_records(events: DataFrame, partitions: int = 1) -> DataFrame:
    """Ledger events as records of the message log, which every log job can read.

    A record's offset is its request's seq: unique and rising within a partition, with gaps.
    Records of one key share a partition.
    """
    return events.select(
        "key", "value", "topic",
        F.pmod(F.hash(F.coalesce("key", F.lit(b""))), F.lit(partitions)).alias("partition"),
        F.col("seq").alias("offset"),
        utc_instant(F.col("request_ts")).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def reconcile_with_events(journal: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted cash and trade outcomes per day against cash and trade events per day.

    Events carry no user for trades, so the match is by day, event type and description
    text; shortfall counts accepted outcomes with no event (and surplus the reverse).
    """
    from tillbook.functions.time import utc_date
    from tillbook.operators.records import events_of_types

    events = ledger_events(journal.where(F.col("action").isin("deposit", "withdraw", *TRADES)))
    expected = events.select(
        F.to_date("request_ts").alias("day"),
        F.get_json_object(F.col("value").cast("string"), "$.event_type").alias("event_type"),
        F.get_json_object(F.col("value").cast("string"), "$.description").alias("description"))
    exp = expected.groupBy("day", "event_type", "description").agg(
        F.count(F.lit(1)).alias("n_ledger"))
    seen = events_of_types(log, ["make_deposit", "make_withdrawal", *TRADES],
                           day=utc_date(F.col("timestamp")), description=F.col("ev.description"))
    got = seen.groupBy("day", "event_type", "description").agg(F.count(F.lit(1)).alias("n_log"))
    both = exp.join(got, ["day", "event_type", "description"], "full_outer").fillna(
        0, ["n_ledger", "n_log"])
    return (both.groupBy("day", "event_type").agg(
        F.sum("n_ledger").alias("n_ledger"), F.sum("n_log").alias("n_log"),
        F.sum(F.greatest(F.col("n_ledger") - F.col("n_log"), F.lit(0))).alias("shortfall"),
        F.sum(F.greatest(F.col("n_log") - F.col("n_ledger"), F.lit(0))).alias("surplus")))


__all__ = ["replay", "close_accounts", "account_performance", "activation_funnel", "answer_inquiries", "realised_gains", "retention_cohorts", "cash_audit", "account_lives", "daily_trade_volume", "ledger_status_counts", "account_lifecycles", "account_state",
           "account_lots", "latest_balances", "statements", "ledger_events",
           "reconcile_with_events", "to_cents"]


# Reference SQL (DuckDB): account lives by a recursive walk over each user's valid opens
# and deletes in seq order.
ACCOUNT_LIFECYCLES_SQL = VALIDATED_REQUESTS_SQL.replace("WITH r AS", "WITH RECURSIVE r AS", 1) + """
, o AS (
  SELECT user_id, seq, ts, action, full_name,
    row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM s WHERE status = 'valid' AND action IN ('open_account', 'delete_account')
), walk AS (
  SELECT user_id, 0 AS rn, false AS live, CAST(NULL AS VARCHAR) AS name,
    CAST(NULL AS BIGINT) AS acct, CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS BIGINT) AS seq,
    CAST(NULL AS TIMESTAMP) AS ts
  FROM (SELECT DISTINCT user_id FROM o)
  UNION ALL
  SELECT w.user_id, o.rn,
    CASE WHEN o.action = 'open_account' AND NOT w.live THEN true
      WHEN o.action = 'delete_account' AND w.live AND o.full_name = w.name THEN false
      ELSE w.live END,
    CASE WHEN o.action = 'open_account' AND NOT w.live THEN o.full_name
      WHEN o.action = 'delete_account' AND w.live AND o.full_name = w.name THEN NULL
      ELSE w.name END,
    CASE WHEN o.action = 'open_account' AND NOT w.live THEN o.seq ELSE w.acct END,
    CASE WHEN o.action = 'open_account' AND NOT w.live THEN 'open'
      WHEN o.action = 'delete_account' AND w.live AND o.full_name = w.name THEN 'close' END,
    o.seq, o.ts
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.rn = w.rn + 1
)
SELECT op.user_id, op.acct AS account_seq, op.ts AS opened_at, op.name AS full_name,
  cl.seq AS closed_seq, cl.ts AS closed_at
FROM walk op LEFT JOIN walk cl ON cl.kind = 'close' AND cl.acct = op.acct AND cl.user_id = op.user_id
WHERE op.kind = 'open'
"""

ACCOUNT_RETENTION_COHORTS_SQL = f"""
WITH RECURSIVE lives AS ({ACCOUNT_LIFECYCLES_SQL})
, cohorts AS (
  SELECT CAST(date_trunc('month', opened_at) AS DATE) AS cohort, closed_at FROM lives
), months AS (
  SELECT cohort, closed_at,
    CAST(unnest(generate_series(cohort, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cohorts
)
SELECT cohort, month, count(*) AS n_opened,
  count(*) FILTER (WHERE closed_at IS NULL OR closed_at >= month + INTERVAL 1 MONTH) AS n_live,
  count(*) FILTER (WHERE closed_at IS NULL OR closed_at >= month + INTERVAL 1 MONTH) / count(*) AS retention
FROM months GROUP BY cohort, month
"""
