"""Removal of repeated passages, against a plain search of all sentence runs in small made-up texts."""

from __future__ import annotations

import random
import re

from tillbook.llm.sentence_spans import remove_repeated_passages


def _expected(texts: dict[int, str | None], sentences: int, words: int) -> dict[int, tuple[int, int, str | None]]:
    cut = {i: re.findall(r"\s*(?=\S)(?:.*?[.!?,;:](?=\s)|[^\n]*?(?=\s*(?:\n|$)))\s*", t or "", re.S) for i, t in texts.items()}
    first: dict = {}
    runs = []
    for i in sorted(cut):
        for at in range(len(cut[i])):
            end = at + sentences
            while end <= len(cut[i]) and len("".join(cut[i][at:end]).split()) < words:
                end += 1
            if end <= len(cut[i]):
                run = tuple("".join(cut[i][at:end]).lower().split())
                runs.append((first.setdefault(run, (i, at)), i, at, end))
    gone = {(i, k) for where, i, at, end in runs if where != (i, at) for k in range(at, end)}
    out = {}
    for i, parts in cut.items():
        left = "".join(p for k, p in enumerate(parts) if (i, k) not in gone)
        n = sum(j == i for j, _ in gone)
        out[i] = (len(parts), n, left if n else texts[i])
    return out


def _texts() -> dict[int, str | None]:
    pick = random.Random(8)

    def prose(n: int) -> str:
        return "".join("".join(pick.choices("abcdef", k=3)) + pick.choice([" ", " ", " ", ", ", ". ", ".\n"]) for _ in range(n))

    passage = prose(40)
    texts: list[str | None] = [None, "", "  ", "One.", ".", "a.\n\n\nb c! d", prose(50) + prose(3) * 12]
    texts += [prose(20) + passage[pick.randrange(20) :] + prose(20) for _ in range(12)]
    texts += [prose(60) for _ in range(5)] + [passage, passage.upper(), "  " + passage]
    return {i * 3: t for i, t in enumerate(texts)}


def test_same_as_a_plain_search(spark):
    texts = _texts()
    rows = [(t, i, "kept", None) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "text string, doc_id long, note string, n_removed string").repartition(4)
    for sentences, words in ((2, 15), (3, 1), (1, 6)):
        result = remove_repeated_passages(documents, sentences, words)
        assert result.columns == ["doc_id", "note", "n_sentences", "n_removed", "text"]
        got = {r.doc_id: (r.n_sentences, r.n_removed, r.text) for r in result.collect()}
        assert got == _expected(texts, sentences, words)


def test_repeated_rows_are_one_document_and_empty_tables_stay_empty(spark):
    line = "some words, that are long enough. to be a passage of their own, with a few more words here."
    rows = [(4, line), (4, line), (None, "x"), (9, line)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "x"), (4, line), (4, line), (9, "")]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_without_punctuation(spark):
    pick = random.Random(3)
    prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))
    whole, short, passage = prose(300), prose(18), prose(80)
    around = [(prose(60), prose(60)) for _ in range(12)]
    texts = [whole, whole, short, short, *(f"{a} {passage} {b}" for a, b in around), "so " * 200]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in remove_repeated_passages(documents).collect()}
    assert [left[i] for i in range(5)] == [whole, "", short, "", texts[4]]
    for i, (before, after) in enumerate(around[1:], 5):
        kept = left[i].split()
        assert kept[:60] == before.split() and kept[-60:] == after.split()
        assert len(kept) < 120 + 40
    assert 0 < len(left[16].split()) < 40
