"""Each job takes a session and the folder holding the input tables and returns a DataFrame.

Jobs that write (landed tables, quarantine, exported documents, streams) write under a
fresh folder in the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import closing, ledger, log_health, pricing, reports, routing, snapshots
from tillbook.operators import validation
from tillbook.operators.churn import churn_scores
from tillbook.schemas import ROUTE_NAMES
from tillbook.session import checkpointed, scratch_path, table_path
from tillbook.sources import documents
from tillbook.sources.tables import (read_catalogue, read_event_log, read_requests,
                                     read_snapshots, read_stream, SCHEMAS)
from tillbook.streaming import jobs as streams
from tillbook.streaming.tables import current_view, next_version, write_version

DEFAULT_DATE = "2024-12-31"


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a table of ``root``, be it one file or a folder of files, with its declared schema."""
    path = table_path(root, name)
    if not routing.is_folder(spark, path):
        # Streams refuse the plain path of a single file, but take a pattern that matches only it.
        path = table_path(root, f"{{{name}}}")
    return read_stream(spark, path, name)


# --- event log: landing and reports -------------------------------------------------

def route_events_batch(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "landed")
    routing.land_routes(spark, read_event_log(spark, root), out)
    return routing.read_landed(spark, out).select(*routing.LANDED_SCHEMA_COLUMNS)


def route_events_stream(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "landed-stream")
    qs = streams.start_routes(_stream(spark, root, "event_log"), out,
                              scratch_path(spark, "ckpt-routes"), available_now=True)
    streams.await_all(spark, qs)
    return routing.read_landed(spark, out).select(*routing.LANDED_SCHEMA_COLUMNS)


def compact_landed_tables(spark: SparkSession, root: str, files: int = 24) -> DataFrame:
    """Land the log as a stream that comes in many files, then rewrite the tables by day."""
    src, out = scratch_path(spark, "log-files"), scratch_path(spark, "landed-stream")
    read_event_log(spark, root).repartition(files).write.parquet(src)
    qs = streams.start_routes(read_stream(spark, src, "event_log", -(-files // 3)), out,
                              scratch_path(spark, "ckpt-routes"), available_now=True)
    streams.await_all(spark, qs)
    routing.register_tables(spark, out)
    for name in ROUTE_NAMES:
        routing.compact_table(spark, name, scratch_path(spark, f"compact-{name}"))
    return routing.landed_files_by_day(spark)


def service_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow: requests to ledger, events, landed tables and the reports on these."""
    log = scratch_path(spark, "published") + "/event_log.parquet"
    ledger.event_log_records(ledger.ledger_events(replay_account_ledger(spark, root))).write.parquet(log)
    out = scratch_path(spark, "landed")
    routing.land_routes(spark, spark.read.parquet(log), out)
    routing.register_tables(spark, out)
    return reports.service_activity(spark)


def unroutable_events(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "quarantine")
    routing.unroutable_records(read_event_log(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dump_all_events(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "all-events")
    reports.extract_all_events(read_event_log(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def landed_row_counts(spark, root):
    return reports.landed_row_counts(read_event_log(spark, root))


def cash_activity(spark, root):
    return reports.cash_activity(read_event_log(spark, root))


def trade_activity(spark, root):
    return reports.trade_activity(read_event_log(spark, root))


def view_activity(spark, root):
    return reports.view_activity(read_event_log(spark, root))


def account_activity(spark, root):
    return reports.account_activity(read_event_log(spark, root))


def cash_details(spark, root):
    return reports.cash_details(read_event_log(spark, root))


def cash_by_user(spark, root):
    return reports.cash_by_user(read_event_log(spark, root))


def daily_cash_flow(spark, root):
    return reports.daily_cash_flow(read_event_log(spark, root))


def approx_deposit_quantiles(spark, root):
    return reports.approx_deposit_quantiles(read_event_log(spark, root))


def top_purchased_assets(spark, root, k: int = 5):
    return reports.top_purchased_assets(read_event_log(spark, root), k)


def top_viewed_descriptions(spark, root, k: int = 5):
    return reports.top_viewed_descriptions(read_event_log(spark, root), k)


def top_active_users(spark, root, k: int = 10):
    return reports.top_active_users(read_event_log(spark, root), k)


def hourly_event_volume(spark, root):
    return reports.hourly_event_volume(read_event_log(spark, root))


def weekly_account_churn(spark, root):
    return reports.weekly_account_churn(read_event_log(spark, root))


def host_agent_traffic(spark, root):
    return reports.host_agent_traffic(read_event_log(spark, root))


def asset_interest_funnel(spark, root):
    return reports.asset_interest_funnel(read_event_log(spark, root))


def user_event_activity(spark, root):
    return reports.user_event_activity(read_event_log(spark, root))


def approx_daily_active_users(spark, root):
    return reports.approx_daily_active_users(read_event_log(spark, root))


def event_key_inventory(spark, root):
    return reports.event_key_inventory(read_event_log(spark, root))


def log_offset_summary(spark, root):
    return log_health.log_offset_summary(read_event_log(spark, root))


def event_redeliveries(spark, root):
    return log_health.event_redeliveries(read_event_log(spark, root))


def producer_retries(spark, root):
    return log_health.producer_retries(read_event_log(spark, root))


def late_events(spark, root):
    return log_health.late_events(read_event_log(spark, root))


def stream_cash_activity(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "cash-activity")
    q = streams.start_cash_activity(_stream(spark, root, "event_log"), out,
                                    scratch_path(spark, "ckpt-cash"), available_now=True)
    streams.await_all(spark, [q])
    return current_view(spark, out, ["event_type"], schema=streams.CASH_ACTIVITY_SCHEMA).select("event_type", "n_events")


def stream_user_event_activity(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "user-activity")
    q = streams.start_user_activity(_stream(spark, root, "event_log"), out,
                                    scratch_path(spark, "ckpt-activity"), available_now=True)
    streams.await_all(spark, [q])
    return current_view(spark, out, ["user_id"], schema=streams.USER_ACTIVITY_SCHEMA).select(
        "user_id", *reports.ACTIVITY_COUNTERS, "first_time", "last_time")


# --- requests: validation, pricing, ledger -------------------------------------------

def validate_requests(spark, root):
    return validation.validate_requests(read_requests(spark, root))


def stream_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    valid, bad = scratch_path(spark, "valid-requests"), scratch_path(spark, "quarantine")
    qs = streams.start_validate_requests(_stream(spark, root, "account_requests"), valid, bad,
                                         scratch_path(spark, "ckpt-validate"),
                                         available_now=True)
    streams.await_all(spark, qs)
    cols = validation.VALIDATED_COLUMNS
    return spark.read.parquet(valid).select(*cols).unionByName(
        spark.read.parquet(bad).select(*cols))


def validation_summary(spark, root):
    return validation.validation_summary(read_requests(spark, root))


def user_request_mix(spark, root):
    return validation.user_request_mix(read_requests(spark, root))


def daily_requested_cash(spark, root):
    return validation.daily_requested_cash(read_requests(spark, root))


def request_sessions(spark, root, gap_seconds: int = 1800):
    return validation.request_sessions(read_requests(spark, root), gap_seconds)


def price_list(spark, root, day: str = DEFAULT_DATE):
    return pricing.price_list(read_catalogue(spark, root), day)


def daily_price_history(spark, root):
    return pricing.daily_price_history(read_catalogue(spark, root))


def quote_inquiries(spark, root):
    return pricing.quote_inquiries(read_requests(spark, root), read_catalogue(spark, root))


def price_trades(spark, root):
    return pricing.price_trades(read_requests(spark, root), read_catalogue(spark, root))


def journal(spark: SparkSession, root: str) -> DataFrame:
    """The replayed journal, computed once for views that read it several times.

    Request headers, which only published events need, are left out.
    """
    columns = [c for c in ledger.JOURNAL_COLUMNS if c != "headers"]
    return checkpointed(_replayed(spark, root, columns))


def _replayed(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return ledger.replay(read_requests(spark, root), read_catalogue(spark, root), columns=columns)


def replay_account_ledger(spark, root):
    return ledger.replay(read_requests(spark, root), read_catalogue(spark, root))


def ledger_status_counts(spark, root):
    return ledger.ledger_status_counts(_replayed(spark, root, ["action", "status"]))


def account_lifecycles(spark, root):
    """Only openings and deletions decide lives, so nothing else is replayed."""
    requests = read_requests(spark, root).where(F.col("action").isin("open_account", "delete_account"))
    return ledger.account_lifecycles(
        ledger.replay(requests, read_catalogue(spark, root), columns=ledger.LIFE_COLUMNS))


def account_state(spark, root):
    return ledger.account_state(journal(spark, root), read_catalogue(spark, root))


def account_statements(spark, root, day: str = DEFAULT_DATE):
    """The documents of all accounts as they stood at the end of a day; later requests have no part in them."""
    columns = [c for c in ledger.JOURNAL_COLUMNS if c != "headers"]
    catalogue = read_catalogue(spark, root)
    until = ledger.replay(_requests_until(spark, root, day), catalogue, columns=columns)
    return ledger.statements(checkpointed(until), catalogue, day)


def _requests_until(spark: SparkSession, root: str, day: str) -> DataFrame:
    return read_requests(spark, root).where(F.to_date("ts") <= F.lit(day).cast("date"))


def answer_account_inquiries(spark, root):
    return ledger.answer_inquiries(read_requests(spark, root), read_catalogue(spark, root))


def realised_gains(spark, root):
    columns = ["seq", "user_id", "action", "status", "asset_name", "account_seq", "number_of", "amount_cents", "cost_after_cents"]
    return ledger.realised_gains(_replayed(spark, root, columns))


def account_retention_cohorts(spark, root, last_month: str = "2024-12-01"):
    return ledger.retention_cohorts(account_lifecycles(spark, root), last_month)


def account_activation_funnel(spark, root):
    return ledger.activation_funnel(_replayed(spark, root, ["ts", "action", "status", "account_seq"]))


def account_performance(spark, root, day: str = DEFAULT_DATE):
    return ledger.account_performance(read_requests(spark, root), read_catalogue(spark, root), day)


def monthly_ledger_close(spark: SparkSession, root: str) -> DataFrame:
    """Close every month in order, each from the states saved for the one before, and report all of them."""
    requests, catalogue = read_requests(spark, root), read_catalogue(spark, root)
    books, months = scratch_path(spark, "books"), closing.months_of(requests)
    for month in months:
        closing.close_month(spark, requests, catalogue, books, month)
    return closing.asset_books(spark, catalogue, books, months)


def latest_balances(spark, root):
    return ledger.latest_balances(_replayed(spark, root, ledger.LIFE_COLUMNS))


def ledger_cash_audit(spark, root):
    return ledger.cash_audit(_replayed(spark, root, ledger.LIFE_COLUMNS))


def daily_trade_volume(spark, root):
    return ledger.daily_trade_volume(_replayed(spark, root, [
        "ts", "action", "status", "asset_name", "account_seq", "number_of", "amount_cents"]))


def publish_ledger_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of accepted requests, appended to a message log that the log jobs can read."""
    out = scratch_path(spark, "published") + "/event_log.parquet"
    events = ledger.event_log_records(ledger.ledger_events(replay_account_ledger(spark, root)))
    events.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def account_info(spark: SparkSession, root: str, user_id: str = "rhea.vance",
                 day: str = DEFAULT_DATE) -> DataFrame:
    """One user's account document as it stood at the end of a day, revalued at that day.

    Only that user's requests up to then are replayed; without a live account there is no row.
    """
    asked = _requests_until(spark, root, day)
    columns = [c for c in ledger.JOURNAL_COLUMNS if c != "headers"]
    catalogue = read_catalogue(spark, root)
    own = ledger.replay(asked, catalogue, columns=columns, users=[user_id])
    return ledger.statements(checkpointed(own), catalogue, day).drop("saved_at", "account_seq")


def export_account_snapshots(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "exported-documents")
    docs = ledger.statements(journal(spark, root), read_catalogue(spark, root))
    documents.write_documents(docs.drop("account_seq"), out)
    return documents.read_documents(spark, out)


def ledger_event_reconciliation(spark, root):
    return ledger.reconcile_with_events(journal(spark, root), read_event_log(spark, root))


def churn_prediction(spark, root):
    return churn_scores(journal(spark, root))


def stream_account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole table; a tick of the clock after its end lets the last requests through."""
    return spark.read.parquet(*_streamed_journal(spark, root))


def _streamed_journal(spark: SparkSession, root: str, delay_seconds: int = 3600) -> list[str]:
    """Stream all requests through the ledger; the two folders of its journal."""
    out, ticks = scratch_path(spark, "journal-stream"), scratch_path(spark, "clock")
    end = F.max("ts") + F.expr(f"INTERVAL '{delay_seconds + 1}' SECOND")
    read_requests(spark, root).agg(end.alias("ts")).write.parquet(ticks)
    qs = streams.start_ledger(_stream(spark, root, "account_requests"), read_catalogue(spark, root), out,
                              scratch_path(spark, "ckpt-ledger"), available_now=True, delay_seconds=delay_seconds,
                              clock=spark.readStream.schema("ts timestamp_ntz").parquet(ticks))
    streams.await_all(spark, qs)
    return [f"{out}/stateful", f"{out}/stateless"]


def stream_publish_ledger_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of accepted requests, appended behind the message log's last offset while requests stream in."""
    journal_root = _streamed_journal(spark, root)[0].rsplit("/", 1)[0]
    log = scratch_path(spark, "published-stream") + "/event_log.parquet"
    last = read_event_log(spark, root).agg(F.max("offset")).first()[0]
    query = streams.start_publishing(streams.read_journal_stream(spark, journal_root), log, scratch_path(spark, "ckpt-publish"),
                                     first_offset=0 if last is None else last + 1, available_now=True)
    streams.await_all(spark, [query])
    return spark.read.schema(SCHEMAS["event_log"]).parquet(log)


# --- saved account documents ---------------------------------------------------------

def load_account_snapshots(spark, root, accounts_path: str | None = None):
    """The lots of all documents; the accounts table is written to ``accounts_path``, if that is given."""
    accounts, lots = snapshots.load_account_snapshots(read_snapshots(spark, root))
    accounts.write.parquet(accounts_path or scratch_path(spark, "accounts"))
    return lots


def latest_snapshots(spark, root):
    return snapshots.latest_snapshots(read_snapshots(spark, root))


def upsert_latest_snapshots(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Merge the documents in ``batches`` slices (by hash of user and time) into a table."""
    table = scratch_path(spark, "current-accounts")
    docs = read_snapshots(spark, root)
    slice_of = F.pmod(F.hash("user_id", "saved_at"), F.lit(batches))
    for i in range(batches):
        merge_latest_snapshots(spark, table, docs.where(slice_of == i))
    return current_view(spark, table, ["user_id"], ["saved_at"]).select(
        "user_id", "full_name", "as_of", "saved_at", "original_value", "total_value", "n_lots")


def merge_latest_snapshots(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert one batch of documents into the current-accounts table keyed by user_id.

    Only each user's newest document of the batch is written; the current view keeps
    the newest saved_at per user, so an older document never replaces a newer one and a
    batch merged twice changes nothing.
    """
    rows = snapshots.latest_snapshots(batch)
    write_version(rows, table, next_version(spark, table))


def latest_cash_balances(spark, root):
    return snapshots.latest_cash_balances(read_snapshots(spark, root))


def snapshot_positions(spark, root):
    return snapshots.snapshot_positions(read_snapshots(spark, root))


def unmerged_lots(spark, root):
    return snapshots.unmerged_lots(read_snapshots(spark, root))


def normalize_snapshots(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "normalized-documents")
    docs = snapshots.normalize_snapshots(read_snapshots(spark, root))
    documents.write_documents(docs, out)
    return docs


def portfolio_mix(spark, root):
    return snapshots.portfolio_mix(read_snapshots(spark, root))


def approx_account_value_quantiles(spark, root):
    return snapshots.approx_account_value_quantiles(read_snapshots(spark, root))


def snapshot_account_totals(spark, root):
    return snapshots.snapshot_account_totals(read_snapshots(spark, root))


def snapshot_value_changes(spark, root):
    return snapshots.snapshot_value_changes(read_snapshots(spark, root))


def snapshot_valuation_at_date(spark, root, day: str = DEFAULT_DATE):
    return snapshots.snapshot_valuation_at_date(read_snapshots(spark, root),
                                                read_catalogue(spark, root), day)


def position_gains_at_date(spark, root, day: str = DEFAULT_DATE):
    return snapshots.position_gains_at_date(read_snapshots(spark, root),
                                            read_catalogue(spark, root), day)


def asset_exposure_at_date(spark, root, day: str = DEFAULT_DATE):
    return snapshots.asset_exposure_at_date(read_snapshots(spark, root),
                                            read_catalogue(spark, root), day)


def month_end_valuations(spark, root):
    return snapshots.month_end_valuations(read_snapshots(spark, root), read_catalogue(spark, root))


def match_account_inquiries(spark, root):
    return snapshots.match_account_inquiries(read_requests(spark, root), read_snapshots(spark, root))
