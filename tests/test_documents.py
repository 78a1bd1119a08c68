"""Account documents: export and load round trips, upserts and normalisation."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tillbook.operators import snapshots
from tillbook.plans import jobs
from tillbook.schemas import SNAPSHOT_SCHEMA
from tillbook.sources import documents
from tillbook.sources.tables import read_snapshots
from tillbook.streaming.tables import current_view


def test_exported_statements_load_back(spark, small, tmp_path):
    docs = jobs.export_account_snapshots(spark, small)
    statements = jobs.account_statements(spark, small).drop("account_seq")
    key = ["user_id", "total_value", "original_value"]
    assert sorted(tuple(r) for r in docs.select(*key).collect()) == \
        sorted(tuple(r) for r in statements.select(*key).collect())
    accounts, lots = snapshots.load_account_snapshots(docs)
    assert accounts.count() == docs.count()
    assert lots.count() == docs.select(F.sum(F.size("transactions"))).first()[0]


def test_load_writes_accounts_with_and_without_lots(spark, odd):
    accounts, lots = snapshots.load_account_snapshots(read_snapshots(spark, odd))
    docs = read_snapshots(spark, odd).dropDuplicates(["user_id", "saved_at"])
    assert accounts.count() == docs.count()
    assert accounts.where("n_lots = 0").count() == docs.where(
        F.coalesce(F.size("transactions"), F.lit(0)) <= 0).count()


def test_keyed_documents_file(spark, tmp_path):
    # A made-up account document in the one-object-per-file layout.
    doc = {"u1": {"user_id": "u1", "full_name": "User One", "as_of": "2020-08-04",
                  "original_value": 190.0, "total_value": 190.0,
                  "transactions": [{"asset_name": "cash", "asset_type": "cash", "number_of": 147.56,
                                    "original_value": 147.56, "current_value": 147.56,
                                    "transaction_date": "2020-08-04"}]}}
    (tmp_path / "a.json").write_text(json.dumps(doc))
    (tmp_path / "b.json").write_text(json.dumps({"u2": {**doc["u1"], "user_id": "u2",
                                                        "transactions": []}}))
    df = documents.read_keyed_documents(spark, str(tmp_path))
    got = {r["user_id"]: r for r in df.collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"]["transactions"][0]["number_of"] == 147.56
    assert df.schema["transactions"].dataType == SNAPSHOT_SCHEMA["transactions"].dataType


def test_upsert_is_idempotent_and_keeps_newest(spark, odd, tmp_path):
    table = str(tmp_path / "current")
    docs = read_snapshots(spark, odd)
    newer, older = docs.where("saved_at >= '2024-06-01'"), docs.where("saved_at < '2024-06-01'")
    for batch in (newer, older, newer):
        jobs.merge_latest_snapshots(spark, table, batch)
    cols = ["user_id", "saved_at", "total_value", "n_lots"]
    got = sorted(tuple(r) for r in current_view(spark, table, ["user_id"], ["saved_at"])
                 .select(*cols).collect())
    want = sorted(tuple(r) for r in snapshots.latest_snapshots(docs).select(*cols).collect())
    assert got == want


def test_normalized_documents_round_trip(spark, odd, tmp_path):
    norm = snapshots.normalize_snapshots(read_snapshots(spark, odd))
    path = str(tmp_path / "norm")
    documents.write_documents(norm, path)
    back = documents.read_documents(spark, path)
    assert back.count() == norm.count()
    merged = back.select("user_id", F.explode("transactions").alias("t")) \
        .groupBy("user_id", "t.asset_name").count().where("count > 1")
    assert merged.count() == 0
