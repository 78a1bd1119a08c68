"""The quality classifier: held-out accuracy, its densities, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.quality_classifier import STATISTICS, fit, quality_scores, text_statistics


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "score", "predicted").collect()
    good = [r for r in rows if r.quality == 1]
    bad = [r for r in rows if r.quality == 0]
    assert len(bad) > 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    ordered = np.mean([g.score > b.score for g in good for b in bad])
    assert ordered > 0.98
    assert np.mean([r.predicted for r in good]) > 0.97 and np.mean([r.predicted for r in bad]) < 0.2


def test_scores_follow_the_normal_densities(spark):
    draw = np.random.default_rng(4)
    n = len(STATISTICS)
    samples = [draw.normal(k, 1 + k, (300, n)) for k in (0, 1)]
    rows = [(x.tolist(), k) for k in (0, 1) for x in samples[k]] + [([9.0] * n, 7), ([9.0] * n, None)]
    model = fit(spark.createDataFrame(rows, "statistics array<double>, label int"), own=1.0, spread=0.0)
    x = draw.normal(0, 1, (5, n))
    logs = []
    for s in samples:
        mean, covariance = s.mean(axis=0), np.cov(s.T, bias=True)
        away = x - mean
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away) - 0.5 * np.linalg.slogdet(covariance)[1])
    assert np.allclose(model.scores(x), 1 / (1 + np.exp((logs[0] - logs[1]) / n)), atol=1e-3)


def test_odd_rows(spark):
    texts = [None, "", "  ", "a", "é" * 5000, "word " * 30000, "!!!"]
    assert np.isfinite(text_statistics(pa.array(texts))).all()
    documents = spark.createDataFrame(
        [(None, "x", 1.0), *((i, t, 1.0) for i, t in enumerate(texts)), (1, "", 2.0)], "doc_id long, text string, score double"
    )
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality_scores(documents, known).collect()
        assert len(rows) == len(texts) + 2 and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(documents.limit(0), labels).count() == 0
