"""Source mixing: weights against their definition, budgets, and odd rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tillbook.llm.mixing import mix_sources, source_repeats


@pytest.fixture(scope="module")
def documents(spark):
    sizes = {"web": 600, "books": 150, None: 60, "code": 40}
    rows, n = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            rows.append((n, "word " * (n % 7 + 1), source, "x"))
            n += 1
    rows += [(n, None, "silent", "x"), (n + 1, " \n", "silent", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string").repartition(4)


def _weights(rows):
    tokens = Counter()
    for r in rows:
        tokens[r.source] += r.n_tokens
    return tokens


def test_every_document_stays_and_repeats_are_bounded(documents):
    rows = mix_sources(documents, max_repeats=2.5, blocks=16).collect()
    copies = defaultdict(set)
    for r in rows:
        copies[r.doc_id].add(r.epoch)
    assert sum(map(len, copies.values())) == len(rows)
    assert copies.keys() == {r.doc_id for r in documents.select("doc_id").collect()}
    before, after = _weights(documents.selectExpr("source", "size(split(trim(text), ' ')) n_tokens").where("source is distinct from 'silent'").collect()), _weights(rows)
    exponent = 1 - math.log(2.5) / math.log(before["web"] / before["code"])
    for source, tokens in before.items():
        expected = tokens * (tokens / before["web"]) ** (exponent - 1)
        assert expected - 8 <= after[source] <= expected + 1e-6
    assert all(0 <= r.position <= 1 for r in rows)
    early = _weights(r for r in rows if r.position < 0.5)
    assert early["web"] == pytest.approx(after["web"] / 2, rel=0.35)


def test_entropy_and_budget(documents):
    rows = mix_sources(documents, max_repeats=None, entropy=1.2, budget=2000, blocks=16).collect()
    tokens = _weights(rows)
    total = sum(tokens.values())
    assert 2000 - 4 * 8 <= total <= 2000
    assert -sum(t / total * math.log(t / total) for t in tokens.values() if t) == pytest.approx(1.2, abs=0.02)


def test_extremes(spark, documents):
    sums = documents.selectExpr("source", "doc_id n_tokens")
    even = source_repeats(sums, entropy=math.log(5)).collect()
    assert all(r.weight == pytest.approx(1 / 5, abs=1e-3) for r in even)
    same = source_repeats(sums, max_repeats=1.0).collect()
    assert all(r.repeats == pytest.approx(1, abs=1e-6) for r in same)
    assert mix_sources(documents.limit(0)).count() == 0
    alone = mix_sources(documents.where("source = 'books'")).collect()
    assert len(alone) == 150
    repeated = documents.where("doc_id = 0")
    assert mix_sources(repeated.unionByName(repeated)).count() == 2


def test_a_long_plan_joined_by_block_gives_the_same_rows(documents):
    few, many = (mix_sources(documents, max_repeats=2.5, blocks=16, broadcast_sources=n) for n in (1000, 0))
    assert few.count() > documents.count()
    assert few.exceptAll(many).count() == many.exceptAll(few).count() == 0
