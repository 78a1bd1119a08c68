"""Results worked out by hand for odd events, requests, amounts, documents and streams.

All events, requests and documents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.ledger_support import catalogue, requests
from tests.test_sources_and_routing import log_of
from tillbook import land_events
from tillbook.operators import ledger, pricing, reports, routing, snapshots, validation
from tillbook.plans import jobs
from tillbook.schemas import CATALOGUE_SCHEMA, EVENT_LOG_SCHEMA, REQUESTS_SCHEMA, SNAPSHOT_SCHEMA
from tillbook.session import is_one_process
from tillbook.streaming import jobs as streams


def test_only_whole_objects_with_string_types_are_events(spark):
    log = log_of(spark, [
        '{"event_type": 5}', "{'event_type': 'buy_asset'}", '{"event_type": "buy_asset"} junk', "{},{}", '{"a": 1}]',
        '{"event_type": "buy_asset", "description": 7, "Host": true}', '{"event_type": "x", "event_type": "buy_asset"}',
    ])
    reasons = {r.offset: r.reason for r in routing.unroutable_records(log).collect()}
    assert reasons == {0: "no_event_type", 1: "not_json_object", 2: "not_json_object", 3: "not_json_object", 4: "not_json_object"}
    landed = {r.offset: r for r in routing.route_records(log).collect()}
    assert landed.keys() == {5, 6} and landed[5].description is None and landed[5].Host is None


def test_text_that_only_looks_like_one_object_is_none(spark):
    event = '{"event_type": "buy_asset", "description": "a 1"}'
    log = log_of(spark, [f"{event},{{}}] junk", f"{event},{event}]}}", event[:-1] + ', "x": NaN}', event[:-1] + ', "x": +INF}', event[:-1] + ', "x": [1, "]"]}', event.replace("_asset", "\\u005fasset")])
    assert {r.offset: r.reason for r in routing.unroutable_records(log).collect()} == dict.fromkeys(range(4), "not_json_object")
    assert reports.trade_activity(log).first().n_events == 2


def test_numbers_are_read_as_written(spark):
    trade = '{"user_id": %s, "asset_name": "a", "number_of": %s}'
    bodies = [trade % ("1.50", "5.0"), trade % ("1.50", "5"), trade % ("1" * 42, ' "7"'), trade % ("-0.0", "1e1"), trade % ('{"user_id": 1}', "5")]
    rows = [(i, dt.datetime(2024, 5, 1), "buy_asset", b, None) for i, b in enumerate(bodies)]
    got = {r.seq: (r.status, r.user_id, r.number_of) for r in validation.validate_requests(spark.createDataFrame(rows, REQUESTS_SCHEMA)).collect()}
    bad = "invalid_request"
    assert got == {0: (bad, "1.50", None), 1: ("valid", "1.50", 5), 2: ("valid", "1" * 42, 7), 3: (bad, "-0.0", None), 4: (bad, None, None)}


def test_request_members_are_strings_or_numbers(spark):
    bodies = [
        '{"user_id": true, "amount": "5"}', '{"user_id": {"a": 1}, "amount": "5"}', "{'user_id': 'u', 'amount': '5'}",
        '{"user_id": "u", "amount": "5"} x', '{"user_id": 12, "amount": 1e3}', '{"user_id": "u", "amount": "1e3"}',
        '{"user_id": "u", "amount": 12345678.905}', " {} ", '{"user_id": "u", "amount": "5\\n"}',
    ]
    rows = [(i, dt.datetime(2024, 5, 1), "deposit", b, None) for i, b in enumerate(bodies)]
    got = {r.seq: (r.status, r.user_id, r.amount_cents) for r in validation.validate_requests(spark.createDataFrame(rows, REQUESTS_SCHEMA)).collect()}
    bad = "invalid_request"
    assert [got[i][0] for i in range(9)] == [bad, bad, bad, bad, "valid", bad, "valid", "empty_body", bad]
    assert got[4] == ("valid", "12", 100000) and got[6][2] == 1234567891


def test_no_amount_ends_a_report(spark):
    amounts = ["1", "9" * 20, "9" * 38, "9" * 60, "5\n", "2.005"]
    log = log_of(spark, [{"event_type": "make_deposit", "description": f"u{i} {a}"} for i, a in enumerate(amounts)])
    got = {r.user_id: (r.n_deposits, r.deposit_total and float(r.deposit_total), r.n_unparsed) for r in reports.cash_by_user(log).collect()}
    assert got == {"u0": (1, 1.0, 0), "u1": (1, None, 0), "u2": (1, None, 0), "u3": (1, None, 0), "u4": (0, 0.0, 1), "u5": (1, 2.01, 0)}
    day = reports.daily_cash_flow(log).first()
    assert (day.n_events, day.n_valid, day.total) == (6, 5, None)
    lone = log_of(spark, [{"event_type": "make_deposit", "description": "u 12.345"}])
    assert reports.approx_deposit_quantiles(lone).first().p50 == 12.345


def test_keys_that_differ_in_case_get_columns_of_their_own(spark):
    events = reports.extract_all_events(log_of(spark, [{"Host": "a", "host": "b"}]))
    row = events.first()
    assert (row["Host"], row["host_2"]) == ("a", "b")


def test_documents_with_empty_lots_and_assets_of_a_later_date(spark):
    day = dt.date(2024, 1, 1)
    assets = spark.createDataFrame([("bond_a", "bond", 1.0, day), ("late", "stock", 1.0, dt.date(2025, 1, 3))], CATALOGUE_SCHEMA)
    history = pricing.daily_price_history(assets)
    assert history.where("asset_name = 'late'").count() == 0 and history.count() == 366
    lots = [("bond_a", "bond", None, None, None, None), None, (None, None, None, None, 3.0, None)]
    saved = dt.datetime(2024, 2, 3, tzinfo=dt.timezone.utc)
    documents = spark.createDataFrame([("u", "n", "2024-02-03", saved, 0.0, 0.0, lots), ("v", "n", "2024-02-03", saved, 0.0, 0.0, None)], SNAPSHOT_SCHEMA)
    exposure = {r.asset_name: r.value_cents for r in snapshots.asset_exposure_at_date(documents, assets).collect()}
    assert exposure["bond_a"] == 0 and exposure[None] is None
    valued = {r.user_id: r.n_unpriced for r in snapshots.snapshot_valuation_at_date(documents, assets).collect()}
    assert valued == {"u": 3, "v": 0}
    ends = snapshots.month_end_valuations(documents, assets).collect()
    assert len(ends) == 22 and {(r.user_id, r.n_unpriced) for r in ends} == {("u", 3), ("v", 0)}


def test_a_sink_that_fails_last_in_line_stops_the_others(spark, tmp_path):
    log_of(spark, [{"event_type": "make_deposit"}]).write.parquet(str(tmp_path / "src"))
    stream = spark.readStream.schema(EVENT_LOG_SCHEMA).parquet(str(tmp_path / "src"))

    def fail(batch, batch_id):
        raise RuntimeError("sink failed")

    good = stream.writeStream.format("noop").trigger(processingTime="1 second").option("checkpointLocation", str(tmp_path / "a")).start()
    bad = stream.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(Exception, match="sink failed"):
        streams.await_all(spark, [good, bad])
    assert not good.isActive
    again = stream.writeStream.format("noop").trigger(processingTime="1 second").option("checkpointLocation", str(tmp_path / "c")).start()
    with pytest.raises(TimeoutError):
        streams.await_all(spark, [again], timeout_s=1)
    assert not again.isActive


def test_published_events_are_a_log_and_one_user_can_be_replayed(spark, tmp_path):
    u, v = {"user_id": "u", "full_name": "U"}, {"user_id": "v", "full_name": "V"}
    asked = requests(spark, [
        ("open_account", u), ("open_account", v), ("deposit", {"user_id": "u", "amount": "90071992547409.93"}),
        ("withdraw", {"user_id": "u", "amount": "1.5"}), ("withdraw", {"user_id": "v", "amount": "1"}),
    ])
    journal = ledger.replay(asked, catalogue(spark))
    log = ledger.event_log_records(ledger.ledger_events(journal), partitions=3)
    assert sorted(log.columns) == sorted(EVENT_LOG_SCHEMA.fieldNames())
    assert {tuple(r) for r in reports.cash_activity(log).collect()} == {("make_deposit", 1), ("make_withdrawal", 1)}
    one = ledger.replay(asked, catalogue(spark), columns=["seq", "status"], users=["v"])
    assert sorted(map(tuple, one.collect())) == [(2, "ok"), (5, "no_cash")]
    asked.write.parquet(str(tmp_path / "src"))
    source = spark.readStream.schema(asked.schema).parquet(str(tmp_path / "src"))
    streams.await_all(spark, streams.start_ledger(source, catalogue(spark), str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True, delay_seconds=0))
    cash = {r.seq: r.cash_after_cents for r in spark.read.parquet(str(tmp_path / "out/stateful")).collect()}
    assert cash[3] == 9007199254740993 and cash[4] == 9007199254740843


def test_landing_leaves_one_copy(spark, tmp_path):
    log = log_of(spark, [{"event_type": "make_deposit", "description": "u 1"}, {"event_type": "zzz"}])
    counts = routing.land_routes(spark, log, str(tmp_path / "landed"))
    assert counts["cash_transactions"] == 1 and counts["unmatched"] == 1
    assert sorted(p.name for p in (tmp_path / "landed").iterdir()) == ["account_status", "asset_transactions", "cash_transactions", "return_asset_price"]
    assert routing.read_landed(spark, str(tmp_path / "landed")).count() == 1


def test_only_a_single_process_may_use_a_folder_of_its_own():
    assert is_one_process("local[8]") and is_one_process("local")
    assert not is_one_process("local-cluster[3,2,1024]") and not is_one_process("spark://host:7077")


def test_account_info_is_one_live_account_at_a_date(spark, tmp_path):
    u = {"user_id": "u", "full_name": "U"}
    asked = requests(spark, [
        ("open_account", u), ("deposit", {"user_id": "u", "amount": "20"}), ("open_account", {"user_id": "U", "full_name": "U"}),
        ("delete_account", u, "2020-09-01"),
    ])
    asked.write.parquet(str(tmp_path / "account_requests.parquet"))
    catalogue(spark).write.parquet(str(tmp_path / "asset_catalogue.parquet"))
    (row,) = jobs.account_info(spark, str(tmp_path), "u", "2020-08-31").collect()
    assert (row.user_id, row.as_of, row.original_value, len(row.transactions)) == ("u", "2020-08-31", 20.0, 1)
    assert jobs.account_info(spark, str(tmp_path), "u", "2020-09-01").count() == 0
    assert jobs.account_info(spark, str(tmp_path), "nobody").count() == 0


def test_the_landing_job_goes_on_where_it_stopped(spark, tmp_path):
    arguments = ["--files", str(tmp_path / "log"), "--out", str(tmp_path / "landed"), "--checkpoints", str(tmp_path / "ckpt"), "--once"]
    log = log_of(spark, [{"event_type": "make_deposit", "description": "u 1"}, {"event_type": "buy_asset", "description": "a 1"}])
    for offset in (0, 1):
        log.where(f"offset <= {offset}").write.mode("append").parquet(str(tmp_path / "log"))
        land_events.main(arguments)
    assert sorted(r.offset for r in routing.read_landed(spark, str(tmp_path / "landed")).collect()) == [0, 1]
