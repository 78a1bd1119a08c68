"""Repeated byte strings against a search of every window, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tillbook.llm.repeated_bytes import content_digest, remove_repeats


def _expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(gone[i] and not gone[i + 1] for i in range(len(d)))
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _texts() -> list[str | None]:
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdé", k=pick.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(12), prose(60)
    near = [base[:i] + "#" + base[i + 1 :] for i in range(0, len(base), 9)]
    shared = [prose(4) + passage + prose(4) for _ in range(40)]
    return [None, "", "a", "ab " * 80, "x" * 90, base, base, *near, *shared, prose(200), prose(3)]


def test_same_as_a_search_of_every_window(spark):
    texts = _texts()
    rows = [(i, t, "left alone", 7) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `odd name` string, n_bytes int").repartition(5)
    for length, pieces_in_part in ((12, 2048), (30, 2048), (30, 3), (5, 4)):
        kept = remove_repeats(documents, length, pieces_in_part=pieces_in_part)
        assert kept.columns == ["doc_id", "odd name", "n_bytes", "n_removed", "n_spans", "kept"]
        got = {r[0]: tuple(r[1:]) for r in content_digest(kept).collect()}
        assert got == dict(enumerate(_expected(texts, length)))


def test_short_loops_repeat_within_one_text(spark):
    texts = ["before " + "Orre " * n + f"after {n}" for n in range(5, 14, 2)] + ["abcdefghijklmnopqrstuvwxyz" * 2 + "!"]
    for i, text in enumerate(texts):
        alone = remove_repeats(spark.createDataFrame([(i, text)], "doc_id long, text string").coalesce(1), 30)
        assert [tuple(r)[1:] for r in content_digest(alone).collect()] == _expected([text], 30)
        if i % 4:
            continue
        longer = remove_repeats(spark.createDataFrame([(i, text)], "doc_id long, text string").coalesce(1), 9)
        assert [tuple(r)[1:] for r in content_digest(longer).collect()] == _expected([text], 9)


def test_loops_about_as_long_as_the_grams_of_a_window(spark):
    pick = random.Random(11)
    for period in (136, 137, 138):
        text = ("".join(pick.choices("abcdefgh ", k=period - 1)) + "\n") * 3
        alone = remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1))
        assert [tuple(r)[1:] for r in content_digest(alone).collect()] == _expected([text], 200)
        assert alone.first().n_removed == 3 * period


def test_rows_without_a_key_and_repeated_rows_are_documents_too(spark):
    text = "the same words in this long enough line"
    documents = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "short")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(documents, 20).collect())
    assert got == [(0, 39), (1, 39), (1, 39), (2, 0)]


def test_an_empty_table_stays_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
