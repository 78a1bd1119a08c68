"""The filter audit against a plain count over all orders, with made-up documents and odd rows."""

from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tillbook.llm.filter_audit import audit_filters, text_filters

# Made up for the test: texts that fail every combination of filters, copies, nulls and a very long text.
TEXTS = [
    "one two three four", "one two three four", "one one one one one", "ONE TWO three four", "one $ two three",
    "SHORT", "SHORT", "", None, None, "a a a a a A$", "x " * 30_000, "w0 w1 w2 w3 w4 w5", "É é É é ÀB c", "one two \x0b three\r\nfour",
]


def plain_failures(rows, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 4,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }
    return {letter for letter, failed in fails.items() if failed}


def plain_audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[at] == 1 and i is not None} for at in (0, 1))
    parts = {part or "" for *_, part in rows}
    out, total = {}, {}
    for part in parts:
        own = [(i, plain_failures(rows, i, t)) for i, t, p in rows if (p or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                total[part, letter] = total.get((part, letter), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


@pytest.fixture(scope="module")
def rows():
    langs = ["en", "de", None, ""]
    made = [(i * 7 % 15, text, langs[i % 4]) for i, text in enumerate(TEXTS)]
    return [*made, made[1], made[4], (None, "one two three four", "en"), (None, "SHORT", None)]


def test_equals_a_plain_count(spark, rows):
    labels = [(i, i % 2, i % 3 // 2) for i in range(12)] + [(3, 0, 1), (None, 1, 1), (4, None, None)]
    documents = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, lang string, step int, part string")
    found = audit_filters(
        documents.repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), text_filters(least_words=4), copies="E"
    )
    assert found.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()} == plain_audit(rows, labels)


def test_own_filters_and_no_rows(spark):
    documents = spark.createDataFrame([(1, "a", None), (2, None, 3)], "doc_id long, text string, lang int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit_filters(documents, labels, {"X": F.col("text") == "a"})
    assert sorted((r.part, r.kept, r.removed) for r in found.collect()) == [("", 0, 1), ("3", 1, 0)]
    assert audit_filters(documents.limit(0), labels, text_filters(), copies="E").count() == 0
