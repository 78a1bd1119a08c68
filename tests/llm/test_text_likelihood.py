"""Text likelihoods: exact counts, a model that sums to one, and better scores than word counts alone."""

from __future__ import annotations

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm.bytesets import texts_of
from tillbook.llm.context_mixing import Coded, Mixer, WordModel, context_counts
from tillbook.llm.text_likelihood import _stretches, text_likelihood


def _tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def _coded(words: list[str]) -> Coded:
    texts = texts_of(pa.array(words))
    return Coded.of(texts.data, texts.offsets[:-1], texts.offsets[1:])


def test_base_counts_and_better_scores(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, " \n"), (None, "The the"), (5 * 10**6, "x y x y x y"), (5 * 10**6, "x y x y x y")], "doc_id long, text string")
    documents = documents.unionByName(odd).repartition(3)
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    held = lambda i: i is None or crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in texts if not held(i) for w in _tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    rows = text_likelihood(documents).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: r for r in rows}
    for i, text in texts:
        words, row = _tokens(text), got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(i), len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), rel=1e-9)
        assert row.score < 0 and row.bits_per_byte > 0
    trained = [r for r in rows if not r.held_out]
    assert sum(r.score for r in trained) > sum(r.base_score for r in trained)
    assert text_likelihood(documents.limit(0)).count() == 0
    assert text_likelihood(documents.where("doc_id is null")).first().n_known == 0


def test_probabilities_of_all_words_sum_to_at_most_one():
    words = ["ab", "ba", "b", ""]
    counts = context_counts(_coded(words), np.array([5, 3, 2, 4]))
    mixer = Mixer()
    mixer.learn(counts, _coded(words), np.array([5, 3, 2, 4]))
    model = WordModel(counts, mixer)
    letters = [bytes([b]) for b in range(256) if b not in (10, 32)]
    column = pa.array([b"", *letters], pa.binary())
    offsets = np.concatenate([[0, 0], np.arange(1, 255)])
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    short = 10 ** model.log10(Coded.of(data, offsets[:-1], offsets[1:]))
    longer = 10 ** model.log10(_coded(["ab", "ba"]))
    assert short.sum() + longer.sum() <= 1.0001
    assert longer.sum() + short.max() > 0.3


def test_most_copied_passages_of_fifty_words_hold_two_stretches():
    pick = np.random.default_rng(4)
    prose = lambda n: " ".join(map(str, pick.integers(0, 10**6, n)))
    found = 0
    for _ in range(200):
        passage = prose(50)
        texts = [f"{prose(60)} {passage} {prose(60)}" for _ in range(2)]
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["text_id", "text"])
        rows = pa.Table.from_batches(_stretches(None)([batch])).to_pylist()
        pairs = [{(r["before"], r["stretch"]) for r in rows if r["text_id"] == i} for i in (1, 2)]
        found += bool(pairs[0] & pairs[1])
    assert found > 100


def test_a_few_words_teach_all_bits_of_a_byte():
    words, times = _coded(["some", "words", "", "zebra"]), np.array([5, 3, 2, 4])
    mixer = Mixer()
    mixer.learn(context_counts(words, times), words, times)
    learned = (mixer.came_true != Mixer().came_true).reshape(256, -1).any(axis=1)
    assert all(learned[1 << bit : 2 << bit].any() for bit in range(8))
