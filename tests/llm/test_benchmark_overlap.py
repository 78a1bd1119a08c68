"""Benchmark items in documents: tiles against a plain search, whole, partial and reordered items."""

from __future__ import annotations

import random

import numpy as np

from tillbook.llm.benchmark_overlap import benchmark_overlap, contamination, greedy_tiles


def _plain_tiles(pattern: list[int], text: list[int], least: int) -> int:
    """Words of the pattern that greedy tiling covers, by comparing all free runs."""
    free_p, free_t, covered = [True] * len(pattern), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                n = 0
                while i + n < len(pattern) and j + n < len(text) and free_p[i + n] and free_t[j + n] and pattern[i + n] == text[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        free_p[i : i + n], free_t[j : j + n] = [False] * n, [False] * n
        covered += n


def test_tiles_cover_as_much_as_a_plain_search():
    pick = random.Random(2)
    for _ in range(150):
        pattern, text = pick.choices(range(4), k=pick.randint(0, 14)), pick.choices(range(4), k=pick.randint(0, 30))
        tiles = greedy_tiles(np.array(pattern, np.uint64) + np.uint64(9), np.array(text, np.uint64) + np.uint64(9), 2)
        for i, j, n in tiles:
            assert pattern[i : i + n] == text[j : j + n]
        assert len({i + k for i, _, n in tiles for k in range(n)}) == sum(n for *_, n in tiles)
        assert max((n for *_, n in tiles), default=0) == max(
            (n for n in range(2, 15) for i in range(len(pattern) - n + 1) for j in range(len(text) - n + 1) if pattern[i : i + n] == text[j : j + n]), default=0
        )
        if len(set(map(lambda t: t[2], tiles))) == len(tiles):
            assert sum(n for *_, n in tiles) >= _plain_tiles(pattern, text, 2) - 2


def _prose(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=4)) for _ in range(n)]


def test_whole_partial_and_reordered_items(spark):
    pick = random.Random(6)
    items = [_prose(pick, 40) for _ in range(5)] + [["too", "few"], []]
    one, two = items[0], items[1]
    texts = {
        1: _prose(pick, 30) + one + _prose(pick, 30),
        2: _prose(pick, 200),
        3: _prose(pick, 9) + two[20:] + _prose(pick, 9) + two[:20],  # reordered
        4: two[:12] + _prose(pick, 50),  # too little
        5: [w.upper() for w in one[:25]] + _prose(pick, 5) + items[2],
        6: ["too", "few", "words"],
    }
    rows = [(i, " ".join(t), 3.5) for i, t in texts.items()] + [(7, None, 1.0), (8, "", 1.0), (None, "\n".join(one), 1.0), (1, " ".join(texts[1]), 2.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, covered double").repartition(3)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, None), (0, " ".join(one))], "item_id long, text string")
    got = contamination(documents, bench)
    assert got.columns == ["doc_id", "text", "item_ids", "covered", "kept"]
    rows = got.collect()
    assert len(rows) == 10
    found = {r.doc_id: r.item_ids for r in rows}
    assert found == {1: [0], 2: [], 3: [1], 4: [], 5: [0, 2], 6: [], 7: [], 8: [], None: [0]}
    assert all(r.kept == (not r.item_ids) == (r.covered == 0) for r in rows)
    pairs = {(r.doc_id, r.item_id): r.covered for r in benchmark_overlap(documents, bench).collect()}
    assert pairs == {(1, 0): 1.0, (3, 1): 1.0, (5, 0): 25 / 40, (5, 2): 1.0, (None, 0): 1.0}
    assert contamination(documents.limit(0), bench).count() == 0
    assert contamination(documents, bench.limit(0)).where("kept").count() == 10


def test_an_item_made_of_a_refrain_is_found(spark):
    refrain = " ".join(["row row row your boat gently down the stream"] * 12)
    items = spark.createDataFrame([(1, refrain)], "item_id long, text string")
    documents = spark.createDataFrame([(7, f"they sang {refrain} all day"), (8, "row your boat")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.covered) for r in benchmark_overlap(documents, items).collect()] == [(7, 1, 1.0)]
