"""Remove passages that documents repeat, found as runs of consecutive sentences.

A sentence ends at . ! ? , ; : before white space, at a line end or at the end of the text. Commas
and colons count because a copied passage seldom begins and ends with full sentences; shorter
pieces let a run fit inside it. Where no such end is near, a sentence also ends between two words
whose hash is the smallest around, so text without punctuation is cut too, and copies of it alike.
From every sentence, the shortest run of at least ``sentences`` sentences and ``words`` words is
hashed, in lower case and whatever its white space; a text with fewer sentences is one run. Runs with
equal hashes meet in one grouped count, which is reduced before the shuffle, so a line in a third
of all documents costs one row per document and gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.bytesets import SubstringHashes, Texts, row_blocks, texts_of, words_of
from tillbook.session import checkpointed

_BLOCK = 2 << 20
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?,;:")] = True
#: Words without an end on both sides of a border that a hash may choose, and borders it is compared with.
_OPEN, _AROUND = 7, 3
_ADDED = T.StructType([
    T.StructField("n_sentences", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("text", T.StringType()),
])
Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(documents: DataFrame, sentences: int = 2, words: int = 15) -> DataFrame:
    """Cut every sentence that a repeated run covers, except where the run occurs first.

    Takes at least ``doc_id`` and ``text``. The first occurrence is the one with the smallest id,
    and within a text the earliest. ``text`` becomes what is left, ``n_sentences`` and
    ``n_removed`` count sentences before and among those cut; input columns with these two names
    are replaced and all others stay. Null and empty texts stay as they are, with no sentences.
    Rows that share an id, or have none, count as copies of one document: a run at the same place
    in several of them is one occurrence.
    """
    runs = documents.select("doc_id", "text").mapInArrow(_runs(sentences, words), "doc_id long, run long, place long")
    first = runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last")
    ).where("first != last").select("run", "first").transform(checkpointed)  # so that Spark can split a run that very many texts have
    later = (
        runs.join(first, "run")
        .where(F.struct("doc_id", "place") != F.col("first"))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set(F.struct("place", "run")).alias("later"))
    )
    others = [c for c in documents.columns if c not in _ADDED.fieldNames()]
    joined = documents.join(later, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text", "later"
    )
    cut = joined.mapInArrow(_cut(sentences, words), T.StructType([joined.schema["row"], *_ADDED]))
    return cut.select("row.*", *_ADDED.fieldNames())


@dataclass
class _Sentences:
    """Byte range of every sentence, and the runs that start at some of them."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    run_starts: np.ndarray
    run_ends: np.ndarray
    runs: np.ndarray


def _sentences(texts: Texts, sentences: int, words: int) -> _Sentences:
    """Split texts into sentences; each takes the white space after it along."""
    found = words_of(texts)
    n = len(found.starts)
    closes = np.zeros(n, bool)
    if n:
        closes = _ENDS_SENTENCE[texts.data[found.ends - 1]]
        lines = np.concatenate([[0], np.cumsum(texts.data == ord("\n"))])
        closes[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
        closes[found.first[1:][np.diff(found.first) > 0] - 1] = True
    lowered = texts.lower()
    hashes = SubstringHashes(SubstringHashes(lowered.data).of(found.starts, found.ends))
    closes[_chosen_borders(hashes.windows(2), closes)] = True
    last_word = np.flatnonzero(closes)
    first_word = np.concatenate([[0], last_word[:-1] + 1]) if n else last_word
    first = np.searchsorted(first_word, found.first)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    # White space before the first word of a text belongs to its first sentence.
    starts = found.starts[first_word]
    opens = first[:-1][np.diff(first) > 0]
    starts[opens] = texts.offsets[owner[opens]]
    ends = np.append(starts[1:], len(texts.data))
    ends = np.minimum(ends, texts.offsets[owner + 1])

    at = np.arange(len(starts))
    fewest = np.minimum(sentences, np.diff(first))[owner]
    until = np.maximum(np.searchsorted(last_word, first_word + words - 1), at + fewest - 1)
    whole = until < first[owner + 1]
    at, until = at[whole], until[whole]
    return _Sentences(starts, ends, first, at, until + 1, hashes.of(first_word[at], last_word[until] + 1))


def _chosen_borders(pairs: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Words after which a long sentence is cut; only the few words around each border decide.

    ``pairs`` has a hash of every word with the next one. Equal hashes are all chosen, so that a
    text that repeats a few words is cut as well.
    """
    ends = np.concatenate([[0], np.cumsum(closes)])
    width = 2 * _OPEN + 1
    at = np.flatnonzero(ends[width:] == ends[:-width]) + _OPEN
    least = pairs[at]
    for step in range(1, _AROUND + 1):
        least = np.minimum(least, np.minimum(pairs[at - step], pairs[at + step]))
    return at[pairs[at] == least]


def _runs(sentences: int, words: int) -> Callable[[Batches], Batches]:
    def runs(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                found = _sentences(texts_of(block.column(1)), sentences, words)
                row = np.searchsorted(found.first, found.run_starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(0).take(pa.array(row)),
                        pa.array(found.runs.view(np.int64)),
                        pa.array(found.run_starts - found.first[row]),
                    ],
                    ["doc_id", "run", "place"],
                )

    return runs


def _cut(sentences: int, words: int) -> Callable[[Batches], Batches]:
    """Drop the sentences of listed runs, where the text has that run at that place."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                yield _without(block, _sentences(texts_of(block.column(1)), sentences, words))

    return cut


def _without(block: pa.RecordBatch, found: _Sentences) -> pa.RecordBatch:
    data = texts_of(block.column(1)).data
    counts = np.diff(found.first)
    later = block.column(2)
    listed = later.flatten()
    row = np.repeat(np.arange(len(later)), later.value_lengths().fill_null(0).to_numpy())
    place = found.first[row] + listed.field(0).to_numpy()
    at = np.searchsorted(found.run_starts, place)
    same = (at < len(found.run_starts)) & (place < found.first[row + 1])
    at = at[same]
    same[same] = (found.run_starts[at] == place[same]) & (found.runs[at] == listed.field(1).to_numpy()[same].view(np.uint64))
    at = np.searchsorted(found.run_starts, place[same])
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, found.run_starts[at], 1)
    np.add.at(change, found.run_ends[at], -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = np.bincount(np.repeat(np.arange(len(counts)), counts)[gone], minlength=len(counts))
    texts = block.column(1).to_pylist()
    for i in np.flatnonzero(removed):
        own = slice(found.first[i], found.first[i + 1])
        kept = ~gone[own]
        spans = zip(found.starts[own][kept], found.ends[own][kept], strict=True)
        texts[i] = b"".join(data[a:b].tobytes() for a, b in spans).decode()
    return pa.RecordBatch.from_arrays(
        [block.column(0), pa.array(counts), pa.array(removed), pa.array(texts, pa.string())],
        ["row", *_ADDED.fieldNames()],
    )
