"""Packing: exact round trips of made-up texts, and best fit against a plain search."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tillbook.llm.packing import best_fit_decreasing, pack_documents, unpack
from tillbook.llm.tokens import encoder


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts() -> list[str | None]:
    pick = random.Random(7)
    noise = ["".join(pick.choices(" \n\tab1'!é ", k=pick.randint(0, 15))) for _ in range(300)]
    return [None, "", " ", "a", "it's  12,5 ok!! ", "x　 y", "long words here " * 900, *noise]


def test_ids_are_those_of_whole_texts():
    with open(_vocabulary(), "rb") as file:
        encode = encoder(file.read())
    texts = _texts()
    ids, offsets = encode.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == encode.encoding.encode_ordinary(text or "")


def test_best_fit_like_a_plain_search():
    pick = random.Random(3)
    for _ in range(200):
        width = pick.randint(1, 40)
        lengths = [pick.randint(1, width) for _ in range(pick.randint(0, 60))]
        free: list[int] = []
        for length in sorted(lengths, reverse=True):
            room = [i for i, f in enumerate(free) if f >= length]
            if room:
                free[min(room, key=free.__getitem__)] -= length
            else:
                free.append(width - length)
        rows = best_fit_decreasing(lengths, width)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(width - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_every_text_comes_back(spark):
    texts = _texts()
    documents = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, ids string").repartition(3)
    matrices = pack_documents(documents, _vocabulary(), width=64, rows=5, tokens_in_block=1000).collect()
    with open(_vocabulary(), "rb") as file:
        encode = encoder(file.read())
    parts = defaultdict(dict)
    for m in matrices:
        assert m.cu_seqlens[0] == 0 and m.cu_seqlens[-1] == m.n_rows * 64 and m.position_resets == m.cu_seqlens[:-1]
        assert all(a // 64 == (b - 1) // 64 for a, b in zip(m.cu_seqlens[:-1], m.cu_seqlens[1:], strict=True))
        for (doc, offset), ids in unpack(m).items():
            parts[doc][offset] = ids
    assert parts.keys() == {i for i, t in enumerate(texts) if t}
    for doc, pieces in parts.items():
        ids = np.concatenate([pieces[k] for k in sorted(pieces)]).tolist()
        assert ids.pop() == encode.end and encode.encoding.decode(ids) == texts[doc]


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "one text"), (2, "two"), (2, "two")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    (matrix,) = pack_documents(documents, width=8).collect()
    assert sorted((d or 0, o) for d, o in zip(matrix.doc_ids, matrix.doc_offsets, strict=True) if o is not None) == [(0, 0), (2, 0), (2, 0)]
    assert pack_documents(documents.limit(0)).count() == 0


def test_texts_whose_hashes_collide_keep_their_own_ids():
    ab = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [ab, ab.translate(str.maketrans("ab", "ba")), "a b"]
    with open(_vocabulary(), "rb") as file:
        encode = encoder(file.read())
    ids, offsets = encode.encode(pa.array(texts))
    assert [encode.encoding.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == texts
