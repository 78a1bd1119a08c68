"""Near copies against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tillbook.llm.bytesets import texts_of
from tillbook.llm.connected import components
from tillbook.llm.near_copies import near_copies
from tillbook.llm.sketches import shingle_sets, similarity_sketches


def _shingles(text: str | None, width: int) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _expected(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    sets = {i: _shingles(t, width) for i, t in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return {i: (len(s), least[i]) for i, s in sets.items()}


def _texts() -> dict[int, str | None]:
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghé", k=4)) for _ in range(400)]
    prose = lambda n: pick.choices(vocabulary, k=n)
    texts: list[str | None] = [None, "", " \n\t", "Word", "word", "WORD two", "word two", "É a", "é a"]
    for size in (12, 60, 200):
        base = prose(size)
        for edits in range(12):
            copy = list(base)
            for _ in range(edits * size // 100):
                copy[pick.randrange(size)] = pick.choice(vocabulary)
            texts += [" ".join(copy), "\n".join(copy).upper()]
    texts += [" ".join(prose(40)) for _ in range(20)]
    return dict(zip(pick.sample(range(1000), len(texts)), texts, strict=True))


def test_same_components_as_a_comparison_of_all_pairs(spark):
    texts = _texts()
    documents = spark.createDataFrame([(t, "x", i) for i, t in texts.items()], "text string, n_shingles string, doc_id long").repartition(3)
    for width, in_block in ((2, 1 << 20), (5, 1 << 20), (2, 300)):
        rows = near_copies(documents, width, shingles_in_block=in_block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _expected(texts, width)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a b c"), (None, "d e f"), (3, "a b c"), (3, "a b c"), (4, None), (5, "A b c")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True), (4, 4, True), (5, 3, False)
    ]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_regular_texts_that_share_nothing_are_not_linked(spark):
    # Strings of this kind have equal sums of powers modulo 2**64, whatever the base.
    letters = "".join("ab"[i.bit_count() % 2] for i in range(1 << 12))
    swapped = letters.translate(str.maketrans("ab", "ba"))
    rows = [(1, letters), (2, swapped), (3, " ".join(letters)), (4, " ".join(f"{c}b" for c in letters)), (5, letters.upper())]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}


def test_sketches_fill_up_and_estimate_similarity():
    numbers = [str(i) for i in range(600)]
    sets = shingle_sets(texts_of(pa.array(["one", " ".join(numbers[:450]), " ".join(numbers[50:500])])), 1)
    sketches = similarity_sketches(sets, 512)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert abs((sketches[1] == sketches[2]).mean() - 0.8) < 0.06


def test_components_of_chains_and_stars(spark):
    pick = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    links = [(b, a) if pick.random() < 0.5 else (a, b) for a, b in chain + star + [(7, 7)]]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == dict.fromkeys(range(100, 141), 100) | dict.fromkeys(range(500, 560), 500)
