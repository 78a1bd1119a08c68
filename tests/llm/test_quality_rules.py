"""Quality rules: counts against a plain reading of the rules, ratios against their formula, held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tillbook.llm.quality_rules import quality_rules


def _expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed,
    )


def _texts() -> list[str | None]:
    pick = random.Random(11)
    noise = ["".join(pick.choices(["a", "b", "é", " ", "  ", "\n", "\t", "#", "a b c ", "\x1c", "　"], k=pick.randint(0, 200))) for _ in range(150)]
    return [None, "", " ", "\n\n", "one", "a b", "a b c", "a a a a", "x\nx\n\nx \n", "word " * 3000, " ".join(map(str, range(400))), *noise]


def test_counts_like_a_plain_reading(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)
    rows = quality_rules(documents, documents.limit(0).select("doc_id"), cells=64).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}
    assert all(r.ratio == 0 and r.kept == (not r.base_failed) for r in rows)


def test_ratios_by_their_formula(spark):
    documents = spark.createDataFrame([(1, "good good"), (2, "bad"), (None, "bad"), (2, "bad")], "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id long")
    rows = quality_rules(documents, trusted, cells=1 << 12).collect()
    ratios = {r.text: r.ratio for r in rows}
    assert len(rows) == 4 and ratios["good good"] > 0 > ratios["bad"]
    # Two tokens and two pairs (the last one with nothing) for each "good good"; one of each for "bad".
    cells = 1 << 12
    assert ratios["bad"] == pytest.approx(log(1 / (4 + cells)) - log((3 + 1) / (10 + cells)), abs=1e-6)


def test_labelled_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = quality_rules(documents, labels.where("quality = 1 and doc_id % 2 = 0")).where("not base_failed")
    share = scored.join(labels, "doc_id").where("doc_id % 2 = 1").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in share.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
    assert quality_rules(documents.limit(0), labels).count() == 0


def test_no_python_on_the_executors(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    plan = quality_rules(documents, documents.select("doc_id"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
