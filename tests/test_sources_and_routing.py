"""Landed tables by name, the legacy layout, bounded log reads and the full key set."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillbook.operators import reports, routing
from tillbook.operators.records import distinct_records
from tillbook.schemas import EVENT_LOG_SCHEMA
from tillbook.sources.tables import read_event_log
from tillbook.streaming import jobs as streams

HEADERS = {"Accept": "*/*", "Host": "h1.example.com", "User-Agent": "fixture/1.0",
           "Content-Length": "34", "Content-Type": "application/json",
           "Accept-Encoding": "gzip", "Connection": "keep-alive"}


def log_of(spark, events):
    """A made-up message log: one JSON value (or raw text) per offset of partition 0."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, e in enumerate(events):
        text = e if isinstance(e, str) or e is None else json.dumps(e)
        rows.append((b"u1", None if text is None else text.encode(), "events", 0, i,
                     t0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def test_hyphenated_headers_land_and_legacy_leaves_them_null(spark):
    log = log_of(spark, [{"event_type": "make_deposit", "description": "u1 200.0", **HEADERS},
                         {"event_type": "return_account_information", "description": "u1",
                          **HEADERS}])
    new = {r["route"]: r for r in routing.route_records(log).collect()}
    assert new["cash_transactions"]["User_Agent"] == "fixture/1.0"
    assert new["cash_transactions"]["Content_Length"] == 34
    assert "asset_prices" in new and new["asset_prices"]["Content_Type"] is None
    old = routing.route_records(log, legacy=True).collect()
    assert [r["route"] for r in old] == ["cash_transactions"]
    assert [old[0][c] for c in ("User_Agent", "Content_Length", "Accept_Encoding",
                                "Content_Type")] == [None] * 4
    assert old[0]["Host"] == "h1.example.com" and old[0]["Connection"] == "keep-alive"


def test_malformed_and_typeless_records_go_to_quarantine(spark):
    # Made-up broken log values for the test.
    log = log_of(spark, [None, '{"event_type": "buy_as', "[1, 2]", '"text"', {"description": "x"},
                         {"event_type": "Make_Deposit"}, {"event_type": "buy_asset",
                                                          "description": "stk 1"}])
    reasons = {r["offset"]: (r["reason"], r["event_type"])
               for r in routing.unroutable_records(log).collect()}
    assert reasons == {0: ("null_value", None), 1: ("not_json_object", None),
                       2: ("not_json_object", None), 3: ("not_json_object", None),
                       4: ("no_event_type", None), 5: ("unrouted_type", "Make_Deposit")}


def test_landed_tables_answer_sql_by_name(spark, small, tmp_path):
    out = str(tmp_path / "landed")
    counts = routing.land_routes(spark, read_event_log(spark, small), out)
    with pytest.raises(FileExistsError):
        routing.land_routes(spark, read_event_log(spark, small), out)
    routing.register_tables(spark, out)
    names = {r["tableName"] for r in routing.list_tables(spark).collect()}
    assert {"asset_prices", "account_status", "asset_transactions", "cash_transactions"} <= names
    cols = [r["col_name"] for r in routing.describe(spark, "cash_transactions").collect()]
    assert cols[:3] == ["raw_event", "timestamp", "Accept"]
    n = spark.sql("SELECT count(*) AS n FROM cash_transactions").first()["n"]
    assert n == counts["cash_transactions"]
    by_type = {r["event_type"]: r["n_events"] for r in spark.sql(
        "SELECT event_type, count(event_type) AS n_events FROM cash_transactions "
        "GROUP BY event_type").collect()}
    assert by_type == {r["event_type"]: r["n_events"]
                       for r in reports.cash_activity(read_event_log(spark, small)).collect()}
    for name in ["asset_prices", "account_status", "asset_transactions", "cash_transactions"]:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_bounded_read_keeps_only_the_offset_range(spark, small):
    log = read_event_log(spark, small, start_offset=100, end_offset=200)
    offsets = {r["offset"] for r in log.select("offset").distinct().collect()}
    assert offsets and min(offsets) >= 100 and max(offsets) < 200


def test_extracted_events_keep_keys_that_appear_late(spark):
    log = log_of(spark, [{"event_type": "default"}] * 5 + [{"event_type": "x", "late_key": 7}])
    df = reports.extract_all_events(log)
    assert "late_key" in df.columns
    assert df.where(F.col("late_key") == "7").count() == 1


def test_one_failing_sink_stops_the_others(spark, tmp_path):
    src = tmp_path / "src"
    log_of(spark, [{"event_type": "make_deposit", "description": "u1 1"}]).write.parquet(str(src))
    stream = spark.readStream.schema(EVENT_LOG_SCHEMA).parquet(str(src))
    good = stream.writeStream.format("noop").trigger(processingTime="1 second") \
        .option("checkpointLocation", str(tmp_path / "c1")).start()

    def fail(batch, batch_id):
        raise RuntimeError("sink failed")

    bad = stream.writeStream.foreachBatch(fail) \
        .option("checkpointLocation", str(tmp_path / "c2")).start()
    with pytest.raises(Exception):
        streams.await_all(spark, [bad, good], timeout_s=60)
    assert not good.isActive and not bad.isActive


def test_copies_are_dropped_in_the_one_sort_that_the_write_needs(spark):
    # Made-up records: copies, null texts and a null key that two different records share.
    records = [("b", 0, 1, "x"), ("a", 0, 2, None), ("b", 0, 1, "x"), ("a", 0, 2, None), ("a", None, None, "y"), ("a", None, None, "z")]
    df = spark.createDataFrame(records, "route string, partition int, offset bigint, text string").repartition(3)
    found = distinct_records(df, sort_by="route")
    assert sorted(map(str, found.collect())) == sorted(map(str, distinct_records(df).collect()))
    plan = found.sortWithinPartitions("route")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Sort [") == 1


def test_landing_counts_routed_and_unmatched_records(spark, odd, tmp_path):
    counts = routing.land_routes(spark, read_event_log(spark, odd), str(tmp_path / "landed"))
    log = spark.read.parquet(f"{odd}/event_log.parquet")
    assert counts["unmatched"] == routing.unroutable_records(log).count()
    per_route = {r["route"]: r["count"] for r in routing.route_records(log).groupBy("route")
                 .count().collect()}
    assert {k: v for k, v in counts.items() if k != "unmatched"} == per_route
