"""The stages of the corpus pipeline, one after another, on a small corpus with odd rows added."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_drops_what_it_should_and_keeps_the_columns(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    clean = documents.join(spark.read.parquet(f"{small}/labels.parquet").where("quality = 1"), "doc_id").orderBy(F.length("text").desc()).first().text
    # Made up for the test: a text with a benchmark item in it, a copy, and rows without text or id.
    added = [(10**9, f"{clean[:900]} {item} {clean[900:1800]}"), (10**9 + 1, clean), (10**9 + 2, None), (None, ""), (None, "a b")]
    rows = spark.createDataFrame(added, "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "null source", "1L n_chars")
    documents = documents.unionByName(rows).selectExpr("*", "'own' epoch", "'own' score", "'own' text_id", "'own' kept", "'own' copy")
    kept = [{r.doc_id for r in documents.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = documents
        documents = stage(spark, before, small).checkpoint()
        assert documents.dtypes == before.dtypes, name
        assert documents.where("epoch != 'own' or score != 'own' or text_id != 'own'").count() == 0
        kept.append({r.doc_id for r in documents.select("doc_id").collect()})
        assert kept[-1] <= kept[-2] and None in kept[-1]
    everything, good, single, uncontaminated, mixed = kept
    assert len(everything) > len(good) > len(single) > len(uncontaminated) == len(mixed)
    assert 10**9 in single and 10**9 not in uncontaminated
    assert 10**9 + 1 in good and 10**9 + 1 not in single
    packed = corpus_pipeline.pack(spark, documents, small).select(F.explode("doc_ids").alias("id")).distinct()
    assert {r.id for r in packed.collect()} | {10**9 + 2} >= mixed
    empty = documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small).count() == 0, name


def test_the_whole_run_returns_matrices(spark, small):
    matrices = corpus_pipeline.run(spark, small)
    assert "ids" in matrices.columns and matrices.count() > 0
