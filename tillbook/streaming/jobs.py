"""Streaming jobs over the message log and the request table.

Every job keeps its state in a checkpoint folder per sink and resumes from it: file
sinks are exactly-once, and ``foreachBatch`` sinks write by batch id so that a replayed
micro-batch replaces its own output.  ``available_now`` runs until caught up (backfills
and tests); otherwise a micro-batch starts every ``interval``.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.events import EVENT_MEMBERS
from tillbook.functions.time import epoch_micros, utc_hour, utc_wall_clock
from tillbook.operators.ledger import (JOURNAL_COLUMNS, _stateless_journal, event_log_records,
                                       ledger_events, priced_requests, split_requests)
from tillbook.operators.ordered import numbered_rows
from tillbook.operators.records import RECORD_KEY, with_event
from tillbook.operators.reports import ACTIVITY_COUNTERS, CASH_TYPES, user_activity_columns
from tillbook.operators.routing import LANDED_FILE_COLUMNS, landed_columns
from tillbook.operators.validation import validation_columns
from tillbook.schemas import EVENT_LOG_SCHEMA, ROUTES
from tillbook.session import DEFAULT_CONF
from tillbook.streaming import ledger_state
from tillbook.streaming.ledger_state import REQUEST_FIELDS, STATE_JOURNAL_SCHEMA, LedgerProcessor
from tillbook.streaming.tables import current_view, write_version

# Ship the ledger's state with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[ledger_state.__name__])

DEFAULT_INTERVAL = "10 seconds"
CASH_ACTIVITY_SCHEMA = "event_type string, n_events bigint"
USER_ACTIVITY_SCHEMA = ", ".join(["user_id string", *[f"{c} bigint" for c in ACTIVITY_COUNTERS],
                                  "first_time timestamp_ltz", "last_time timestamp_ltz"])
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start queries whose state has timers with the one state store that can keep these.

    A query takes the session's settings when it starts, so the session gets its own back at once.
    """
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, DEFAULT_CONF[_STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def await_all(spark: SparkSession, queries: list[StreamingQuery],
              timeout_s: float | None = None) -> None:
    """Wait until all queries have ended; when one fails, stop the others and raise its error.

    All queries are watched in turn, whichever fails first.  Queries that still run after
    ``timeout_s`` seconds are stopped and a TimeoutError is raised.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        waiting = list(queries)
        while waiting:
            for q in list(waiting):
                if q.awaitTermination(0.2):  # raises the query's error
                    waiting.remove(q)
            if waiting and end is not None and time.monotonic() > end:
                raise TimeoutError(f"still running after {timeout_s} s: {[q.name for q in waiting]}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def landed_of_route(rows: DataFrame, name: str) -> DataFrame:
    """All records with key and route, but only those of route ``name`` with their other columns."""
    return rows.select("route", *RECORD_KEY, *[F.when(F.col("route") == name, F.col(c)).alias(c)
                                               for c in LANDED_FILE_COLUMNS if c not in RECORD_KEY])


def start_routes(log_stream: DataFrame, out_root: str, checkpoint_root: str,
                 available_now: bool = False, interval: str = DEFAULT_INTERVAL
                 ) -> list[StreamingQuery]:
    """Route the log stream into the four landed tables, one file sink and checkpoint each.

    Redelivered (partition, offset) pairs are dropped with streaming de-duplication; a sink
    remembers the keys of its own route only.  The first sink remembers all, because it also
    observes, per micro-batch, how many records matched no route; it shuffles only keys and
    routes of the records that it does not write.
    """
    rows = landed_columns(with_event(log_stream, EVENT_MEMBERS))
    queries = []
    for i, (name, folder, _) in enumerate(ROUTES):
        if i == 0:
            src = landed_of_route(rows, name).dropDuplicates(RECORD_KEY).observe(
                "routing", F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("route").isNull(), 1)).alias("unmatched")
            ).where(F.col("route") == name)
        else:
            src = rows.where(F.col("route") == name).dropDuplicates(RECORD_KEY)
        w = (src.select(*LANDED_FILE_COLUMNS)
             .writeStream.format("parquet")
             .outputMode("append")
             .option("path", f"{out_root.rstrip('/')}/{folder}")
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{folder}")
             .queryName(f"route_{name}"))
        queries.append(_trigger(w, available_now, interval).start())
    return queries


def start_cash_activity(log_stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = DEFAULT_INTERVAL
                        ) -> StreamingQuery:
    """Running deposit and withdrawal counts; the full table is republished each batch."""
    ev = with_event(log_stream).where(F.col("ev.event_type").isin(CASH_TYPES)) \
        .select(*RECORD_KEY, F.col("ev.event_type").alias("event_type")) \
        .dropDuplicates(RECORD_KEY)
    counts = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("n_events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_path, batch_id)

    w = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).queryName("cash_activity"))
    return _trigger(w, available_now, interval).start()


def start_user_activity(log_stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = DEFAULT_INTERVAL
                        ) -> StreamingQuery:
    """Per-user activity profile; users changed in a micro-batch are upserted."""
    recs = user_activity_columns(with_event(log_stream.where(F.col("key").isNotNull()))) \
        .dropDuplicates(RECORD_KEY)
    prof = recs.groupBy("user_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ACTIVITY_COUNTERS],
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_path, batch_id)

    w = (prof.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).queryName("user_activity"))
    return _trigger(w, available_now, interval).start()


def start_validate_requests(request_stream: DataFrame, valid_path: str, quarantine_path: str,
                            checkpoint_root: str, available_now: bool = False,
                            interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Validate streamed requests; valid ones land in one table, the rest (with the raw
    body) in a quarantine table.  Each remembers its own seqs, so redeliveries are dropped."""
    checked = validation_columns(request_stream.withColumn("raw_body", F.col("body")),
                                 extra=["raw_body"])
    out = []
    valid = checked.where(F.col("status") == "valid").dropDuplicates(["seq"]).drop("raw_body")
    bad = checked.where(F.col("status") != "valid").dropDuplicates(["seq"])
    for name, path, df in [("valid_requests", valid_path, valid),
                           ("quarantine", quarantine_path, bad)]:
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path)
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
             .queryName(name))
        out.append(_trigger(w, available_now, interval).start())
    return out


def start_ledger(request_stream: DataFrame, catalogue: DataFrame, out_root: str,
                 checkpoint_root: str, available_now: bool = False,
                 interval: str = DEFAULT_INTERVAL, opening_balance_cents: int | None = None,
                 delay_seconds: int = 3600, clock: DataFrame | None = None) -> list[StreamingQuery]:
    """Apply streamed requests to per-user ledger state and append journal rows.

    A request waits until the newest request time is ``delay_seconds`` past its own; each user's
    requests are then applied in seq order, however they arrived, by the rules of the batch fold.
    One that comes later still, after a higher seq was applied, is ``stale_request``. Requests that
    need no state append directly. ``clock`` is a stream of times (column ``ts``) that let requests
    through when no newer ones come.
    """
    priced = priced_requests(request_stream, catalogue, dedup=False)
    _, stateful = split_requests(priced)
    rows = stateful.withColumns({
        "headers": F.to_json("headers", {"ignoreNullFields": "false"}),
        "micros": epoch_micros(F.col("ts")), "opening": F.lit(opening_balance_cents).cast("bigint")})
    rows = rows.select("user_id", *REQUEST_FIELDS)
    if clock is not None:
        rows = rows.unionByName(clock.select(epoch_micros(F.col("ts")).alias("micros")), allowMissingColumns=True)
    timed = rows.withColumn("_time", F.timestamp_micros("micros")).withWatermark("_time", f"{delay_seconds} seconds")
    folded = timed.select("user_id", *REQUEST_FIELDS).groupBy("user_id").transformWithState(
        LedgerProcessor(delay_seconds), STATE_JOURNAL_SCHEMA, "append", "EventTime")
    folded = folded.withColumns({
        "ts": utc_wall_clock(F.timestamp_micros("micros")), "headers": F.from_json("headers", "map<string,string>")})
    stateless, _ = split_requests(priced_requests(request_stream, catalogue))
    out = []
    for name, df in [("stateful", folded), ("stateless", _stateless_journal(stateless))]:
        w = (df.select(*JOURNAL_COLUMNS).writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_root.rstrip('/')}/{name}")
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
             .queryName(f"ledger_{name}"))
        with _rocksdb_state(request_stream.sparkSession):
            out.append(_trigger(w, available_now, interval).start())
    return out


def read_journal_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """The journal that ``start_ledger`` appends to, as a stream; both of its folders must exist."""
    parts = [spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
             for path in (f"{out_root.rstrip('/')}/{name}" for name in ("stateful", "stateless"))]
    return parts[0].unionByName(parts[1])


def start_publishing(journal_stream: DataFrame, log_path: str, checkpoint: str, partitions: int = 1,
                     first_offset: int = 0, available_now: bool = False, interval: str = DEFAULT_INTERVAL
                     ) -> StreamingQuery:
    """Append the event of every accepted request to a message log as journal rows stream in.

    The log is a Parquet folder of records with the envelope of the broker. Offsets rise by one from
    ``first_offset`` in every partition. Each micro-batch writes its records and the next free offsets
    under its own id, and starts from those of the batch before. One that is run again after a stop
    replaces what it wrote, so each event is in the log once, at the same offset.
    """
    ends_path = f"{log_path.rstrip('/')}-next-offsets"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = event_log_records(ledger_events(batch), partitions).withColumn("_hour", utc_hour(F.col("timestamp")))
        numbered = numbered_rows(events, ["partition"], "_hour", ["offset"], "_n")
        starts = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
        if batch_id > 0:
            starts = starts.join(current_view(spark, ends_path, ["partition"], below=batch_id), "partition")
        else:
            starts = starts.withColumn("next_offset", F.lit(first_offset).cast("bigint"))
        records = numbered.join(F.broadcast(starts), "partition").withColumn("offset", F.col("next_offset") + F.col("_n") - 1)
        write_version(records.select(*EVENT_LOG_SCHEMA.names), log_path, batch_id)
        counts = events.groupBy("partition").agg(F.count(F.lit(1)).alias("n"))
        ends = F.col("next_offset") + F.coalesce("n", F.lit(0))
        write_version(starts.join(counts, "partition", "left").select("partition", ends.alias("next_offset")), ends_path, batch_id)

    w = (journal_stream.writeStream.foreachBatch(publish)
         .option("checkpointLocation", checkpoint).queryName("publish_events"))
    return _trigger(w, available_now, interval).start()
