"""Streams fed in several stages, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import _same
from tillbook.functions.events import EVENT_MEMBERS
from tillbook.operators import reports, routing, validation
from tillbook.operators import ledger
from tillbook.operators.records import with_event
from tillbook.plans import jobs
from tillbook.schemas import EVENT_LOG_SCHEMA
from tillbook.sources.tables import read_stream
from tillbook.streaming import jobs as streams
from tillbook.streaming.tables import current_view


def stage_files(table_path: str, folder, parts: int):
    """Split a table into ``parts`` files; returns a function that copies part i in."""
    table = pq.read_table(table_path)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    folder.mkdir(parents=True, exist_ok=True)

    def add(i):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       str(folder / f"part-{i:03d}.parquet"))
    return add


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def assert_same_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)


def folders_of_files(spark, odd, root, *names: str) -> str:
    """Copies of tables that are folders of several files, as large tables are; the tables' folder."""
    for name in names:
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def log_of_one_other_record(spark, root) -> None:
    """A log whose only record has no key and is no cash event."""
    record = (None, b'{"event_type": "default"}', "events", 0, 0, dt.datetime(2024, 1, 1), 0)
    spark.createDataFrame([record], EVENT_LOG_SCHEMA).write.parquet(f"{root}/event_log.parquet")


def test_route_stream_reads_a_table_of_many_files(spark, odd, tmp_path):
    root, cols = folders_of_files(spark, odd, tmp_path, "event_log"), routing.LANDED_SCHEMA_COLUMNS
    assert rows(jobs.route_events_stream(spark, root), cols) == rows(jobs.route_events_batch(spark, root), cols)


def test_route_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    add = stage_files(f"{odd}/event_log.parquet", tmp_path / "src", 4)
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    for stage in ([0, 1], [2], [3]):
        for i in stage:
            add(i)
        qs = streams.start_routes(read_stream(spark, str(tmp_path / "src"), "event_log", 1),
                                  out, ckpt, available_now=True)
        streams.await_all(spark, qs)
    cols = routing.LANDED_SCHEMA_COLUMNS
    got = rows(routing.read_landed(spark, out).select(*cols), cols)
    want = rows(routing.route_records(spark.read.parquet(f"{odd}/event_log.parquet")), cols)
    assert got == want


def test_first_route_sink_counts_all_records_but_carries_only_its_own(spark, tmp_path):
    # Made-up log: a price inquiry that comes twice, a deposit and a record of no route.
    texts = [b'{"event_type": "return_asset_price"}'] * 2 + [b'{"event_type": "make_deposit"}', b'{"event_type": "default"}']
    log = spark.createDataFrame([(None, text, "events", 0, max(i, 1), dt.datetime(2024, 1, 1), 0) for i, text in enumerate(texts)], EVENT_LOG_SCHEMA)
    carried = streams.landed_of_route(routing.landed_columns(with_event(log, EVENT_MEMBERS)), "asset_prices").collect()
    assert [(r.route, r.raw_event is None) for r in carried] == [("asset_prices", False)] * 2 + [("cash_transactions", True), (None, True)]
    log.write.parquet(str(tmp_path / "src"))
    qs = streams.start_routes(read_stream(spark, str(tmp_path / "src"), "event_log"), str(tmp_path / "landed"), str(tmp_path / "ckpt"), available_now=True)
    streams.await_all(spark, qs)
    assert [(m.records, m.unmatched) for m in [p.observedMetrics["routing"] for p in qs[0].recentProgress if p.observedMetrics]] == [(3, 1)]
    assert sorted(r.route for r in routing.read_landed(spark, str(tmp_path / "landed")).collect()) == ["asset_prices", "cash_transactions"]


def test_cash_activity_stream_reads_a_table_of_many_files(spark, odd, tmp_path):
    root, cols = folders_of_files(spark, odd, tmp_path, "event_log"), ["event_type", "n_events"]
    assert rows(jobs.stream_cash_activity(spark, root), cols) == rows(jobs.cash_activity(spark, root), cols)


def test_cash_activity_stream_of_a_log_without_cash_events_is_empty(spark, tmp_path):
    log_of_one_other_record(spark, tmp_path)
    got, want = (job(spark, str(tmp_path)) for job in (jobs.stream_cash_activity, jobs.cash_activity))
    assert got.dtypes == want.dtypes and got.collect() == want.collect() == []


def test_cash_activity_stream_counts_each_record_once(spark, odd, tmp_path):
    add = stage_files(f"{odd}/event_log.parquet", tmp_path / "src", 3)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for i in range(3):
        add(i)
        q = streams.start_cash_activity(read_stream(spark, str(tmp_path / "src"), "event_log", 1),
                                        out, ckpt, available_now=True)
        streams.await_all(spark, [q])
    got = rows(current_view(spark, out, ["event_type"]), ["event_type", "n_events"])
    want = rows(reports.cash_activity(spark.read.parquet(f"{odd}/event_log.parquet")),
                ["event_type", "n_events"])
    assert got == want


def test_user_activity_stream_reads_a_table_of_many_files(spark, odd, tmp_path):
    root = folders_of_files(spark, odd, tmp_path, "event_log")
    cols = ["user_id", *reports.ACTIVITY_COUNTERS, "first_time", "last_time"]
    assert rows(jobs.stream_user_event_activity(spark, root), cols) == rows(jobs.user_event_activity(spark, root), cols)


def test_user_activity_stream_of_a_log_without_users_is_empty(spark, tmp_path):
    log_of_one_other_record(spark, tmp_path)
    got, want = (job(spark, str(tmp_path)) for job in (jobs.stream_user_event_activity, jobs.user_event_activity))
    assert got.dtypes == want.dtypes and got.collect() == want.collect() == []


def test_user_activity_stream_upserts_changed_users(spark, odd, tmp_path):
    add = stage_files(f"{odd}/event_log.parquet", tmp_path / "src", 3)
    out, ckpt = str(tmp_path / "activity"), str(tmp_path / "ckpt")
    for i in range(3):
        add(i)
        q = streams.start_user_activity(read_stream(spark, str(tmp_path / "src"), "event_log", 1),
                                        out, ckpt, available_now=True)
        streams.await_all(spark, [q])
    cols = ["user_id", *reports.ACTIVITY_COUNTERS, "first_time", "last_time"]
    got = rows(current_view(spark, out, ["user_id"]), cols)
    want = rows(reports.user_event_activity(spark.read.parquet(f"{odd}/event_log.parquet")), cols)
    assert got == want


def test_validation_stream_reads_a_table_of_many_files(spark, odd, tmp_path):
    root, cols = folders_of_files(spark, odd, tmp_path, "account_requests"), validation.VALIDATED_COLUMNS
    assert_same_rows(rows(jobs.stream_validate_requests(spark, root), cols), rows(jobs.validate_requests(spark, root), cols))


def test_validation_stream_drops_redelivered_seqs(spark, odd, tmp_path):
    add = stage_files(f"{odd}/account_requests.parquet", tmp_path / "src", 3)
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    for i in range(3):
        add(i)
        qs = streams.start_validate_requests(
            read_stream(spark, str(tmp_path / "src"), "account_requests", 1), valid, bad,
            str(tmp_path / "ckpt"), available_now=True)
        streams.await_all(spark, qs)
    cols = validation.VALIDATED_COLUMNS
    got = rows(spark.read.parquet(valid).select(*cols).unionByName(
        spark.read.parquet(bad).select(*cols)), cols)
    want = rows(validation.validate_requests(spark.read.parquet(f"{odd}/account_requests.parquet")),
                cols)
    assert_same_rows(got, want)
    assert "raw_body" in spark.read.parquet(bad).columns


JOURNAL = ["seq", "ts", "action", "user_id", "status", "account_seq", "cash_after_cents", "units_after", "cost_after_cents"]


def test_ledger_stream_puts_late_requests_in_order(spark, odd, tmp_path):
    """Requests that come up to eight months after their time, with a restart after each file, give the batch journal."""
    requests = spark.read.parquet(f"{odd}/account_requests.parquet").where("ts >= '2024-01-01'")
    cat = spark.read.parquet(f"{odd}/asset_catalogue.parquet")
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "journal", "ckpt"))
    late = (F.pmod(F.hash("seq"), F.lit(3)) == 0).cast("int")
    files = [requests.where(F.expr("(month(ts) - 1) div 4") + late == i) for i in range(4)]
    end = spark.sql("SELECT TIMESTAMP_NTZ '2026-01-01 00:00:00' AS ts")
    clock = str(tmp_path / "clock")
    end.where("false").write.parquet(clock)
    for i, part in enumerate(files):
        part.coalesce(1).write.mode("append").parquet(src)
        if i == len(files) - 1:
            end.write.mode("append").parquet(clock)
        streams.await_all(spark, streams.start_ledger(
            read_stream(spark, src, "account_requests"), cat, out, ckpt, available_now=True, delay_seconds=125 * 86400,
            clock=spark.readStream.schema("ts timestamp_ntz").parquet(clock)))
    got = rows(spark.read.parquet(f"{out}/stateful", f"{out}/stateless"), JOURNAL)
    assert_same_rows(got, rows(ledger.replay(requests, cat), JOURNAL))


def test_requests_later_than_the_delay_are_stale_and_copies_are_dropped(spark, tmp_path):
    from tests.ledger_support import catalogue, requests
    u1 = {"user_id": "u1", "full_name": "User One"}
    reqs = requests(spark, [("open_account", u1)] + [("deposit", {"user_id": "u1", "amount": "5"})] * 3)
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "journal", "ckpt"))
    ticks = spark.createDataFrame([(dt.datetime(2030, 1, 1),)], "ts timestamp_ntz")
    ticks.write.parquet(str(tmp_path / "clock"))
    for part in (reqs.where("seq in (1, 3)"), reqs.where("seq in (2, 3, 4)")):
        part.coalesce(1).write.mode("append").parquet(src)
        streams.await_all(spark, streams.start_ledger(
            spark.readStream.schema(reqs.schema).parquet(src), catalogue(spark), out, ckpt, available_now=True,
            delay_seconds=7 * 365 * 86400, clock=spark.readStream.schema("ts timestamp_ntz").parquet(str(tmp_path / "clock"))))
    got = sorted((r["seq"], r["status"], r["cash_after_cents"]) for r in spark.read.parquet(f"{out}/stateful").collect())
    assert got == [(1, "ok", None), (2, "stale_request", None), (3, "ok", 500), (4, "ok", 1000)]


def test_ledger_stream_brings_its_state_store_and_leaves_the_setting(spark, tmp_path):
    from tests.ledger_support import catalogue, requests
    name = "spark.sql.streaming.stateStore.providerClass"
    before, other = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    reqs = requests(spark, [("open_account", {"user_id": "u1", "full_name": "User One"})] * 2)
    src, out = str(tmp_path / "src"), str(tmp_path / "journal")
    reqs.write.parquet(src)
    spark.conf.set(name, other)
    try:
        streams.await_all(spark, streams.start_ledger(
            spark.readStream.schema(reqs.schema).parquet(src), catalogue(spark), out, str(tmp_path / "ckpt"), available_now=True, delay_seconds=0))
        assert spark.conf.get(name) == other
    finally:
        spark.conf.set(name, before)
    assert spark.read.parquet(f"{out}/stateful").first().status == "ok"


def test_publishing_stream_reads_tables_of_many_files(spark, small, tmp_path):
    root = folders_of_files(spark, small, tmp_path, "account_requests", "asset_catalogue", "event_log")
    cols = ["timestamp", "key", "value"]
    got, want = (rows(job(spark, root), cols) for job in (jobs.stream_publish_ledger_events, jobs.publish_ledger_events))
    assert got and got == want


def test_each_event_is_published_once_when_a_batch_stops_midway(spark, tmp_path, monkeypatch):
    from tests.ledger_support import catalogue, requests
    journal = ledger.replay(requests(spark, [("default", None)] * 9), catalogue(spark))
    src, log, ckpt = (str(tmp_path / name) for name in ("journal", "log", "ckpt"))

    def publish():
        stream = spark.readStream.schema(journal.schema).parquet(src)
        streams.await_all(spark, [streams.start_publishing(stream, log, ckpt, first_offset=7, available_now=True)])

    journal.where("seq <= 4").coalesce(1).write.parquet(src)
    publish()
    journal.where("seq > 4").coalesce(1).write.mode("append").parquet(src)
    write = streams.write_version

    def stop_before_offsets(df, path, version):
        if path.endswith("next-offsets"):
            raise RuntimeError("stopped")
        write(df, path, version)

    monkeypatch.setattr(streams, "write_version", stop_before_offsets)
    with pytest.raises(Exception, match="stopped"):
        publish()
    monkeypatch.undo()
    publish()
    assert sorted(r.offset for r in spark.read.parquet(log).collect()) == list(range(7, 16))


def test_route_stream_reports_unroutable_records_per_batch(spark, odd, tmp_path):
    add = stage_files(f"{odd}/event_log.parquet", tmp_path / "src", 1)
    add(0)
    qs = streams.start_routes(read_stream(spark, str(tmp_path / "src"), "event_log"),
                              str(tmp_path / "landed"), str(tmp_path / "ckpt"), available_now=True)
    streams.await_all(spark, qs)
    metrics = [p["observedMetrics"]["routing"] for p in qs[0].recentProgress
               if p.get("observedMetrics")]
    unmatched = sum(m["unmatched"] for m in metrics)
    want = routing.unroutable_records(spark.read.parquet(f"{odd}/event_log.parquet")).count()
    assert unmatched == want
