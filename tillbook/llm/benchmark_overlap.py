"""Find documents that contain benchmark items, also when their parts come in another order.

Runs of a few words that a document shares with an item are seeds. A Bloom filter of the items'
seeds, of fixed size, picks the documents and runs that can match while they are read; what is left
is joined exactly. Each pair that shares enough seeds is then tiled greedily: the longest run of
words that both still have free is marked in both, again and again. The share of the item that the
tiles cover decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytesets import SubstringHashes, Words, mix, row_blocks, texts_of, words_of
from tillbook.session import checkpointed

_BLOCK = 2 << 20
_PROBES = 4
Batches = Iterator[pa.RecordBatch]


def benchmark_overlap(
    documents: DataFrame, items: DataFrame, coverage: float = 0.5, min_words: int = 5, filter_bits: int = 24
) -> DataFrame:
    """Pairs of a document and an item of which it has at least a share ``coverage``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``text_id`` (a hash of id and text, which tells rows without an id apart), ``item_id``
    and ``covered``, the share of the item's words in tiles of at least ``min_words`` words. Words are
    compared in lower case (A-Z). Null texts and items with fewer words match nothing, and rows that
    are there several times give one pair.
    """
    seeds = items.select("item_id", "text").mapInArrow(_item_seeds(min_words), "item_id long, n_words long, seed long, times long").distinct()
    bits = _filter_of(seeds, filter_bits)
    found = (
        documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
        .mapInArrow(_possible(min_words, bits), "doc_id long, text string, text_id long, seeds array<long>")
        .transform(checkpointed)
    )
    shared = (
        found.select("text_id", F.explode(F.array_distinct("seeds")).alias("seed"))
        .distinct()
        .join(seeds, "seed")
        .groupBy("text_id", "item_id", "n_words")
        .agg(F.sum("times").alias("n_seeds"))
        .where(F.col("n_seeds") * min_words >= coverage * F.col("n_words"))
    )
    pairs = (
        shared.select("text_id", "item_id")
        .join(found.select("doc_id", "text", "text_id").dropDuplicates(["text_id"]), "text_id")
        .join(items.select("item_id", F.col("text").alias("item")).distinct(), "item_id")
        .select("doc_id", "text_id", "item_id", "text", "item")
    )
    covered = pairs.mapInArrow(_tile(min_words), "doc_id long, text_id long, item_id long, covered double")
    return covered.where(F.col("covered") >= coverage)


def contamination(documents: DataFrame, items: DataFrame, coverage: float = 0.5, min_words: int = 5) -> DataFrame:
    """Add to every document the items it contains and whether to keep it.

    ``item_ids`` lists them in order, ``covered`` is the largest share of one of them, and ``kept`` is
    true without any. Input columns of these names are replaced.
    """
    pairs = benchmark_overlap(documents, items, coverage, min_words)
    by_text = pairs.groupBy("text_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("covered").alias("covered")
    )
    own = [f"`{c}`" for c in documents.columns if c not in ("item_ids", "covered", "kept", "text_id")]
    return (
        documents.select(*own, F.xxhash64("doc_id", "text").alias("text_id"))
        .join(by_text, "text_id", "left")
        .select(
            *own,
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.coalesce("covered", F.lit(0.0)).alias("covered"),
            F.col("item_ids").isNull().alias("kept"),
        )
    )


def _word_hashes(column: pa.Array) -> tuple[Words, np.ndarray]:
    texts = texts_of(column).lower()
    words = words_of(texts)
    return words, SubstringHashes(texts.data).of(words.starts, words.ends)


def _seeds(column: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``min_words`` words, the text of each, and the number of words by text."""
    words, hashes = _word_hashes(column)
    runs = SubstringHashes(hashes).windows(min_words)
    owner = words.texts()
    inside = owner[: len(runs)] == owner[min_words - 1 :][: len(runs)]
    return runs[inside], owner[: len(runs)][inside], np.diff(words.first)


def _item_seeds(min_words: int) -> Callable[[Batches], Batches]:
    """The different seeds of every item, and how often it has each."""

    def seeds(batches: Batches) -> Batches:
        for batch in batches:
            runs, owner, n_words = _seeds(batch.column(1), min_words)
            pairs = np.rec.fromarrays([owner, runs], names="owner,run")
            kinds, times = np.unique(pairs, return_counts=True)
            owner, runs = np.ascontiguousarray(kinds["owner"]), np.ascontiguousarray(kinds["run"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(n_words[owner]), pa.array(runs.view(np.int64)), pa.array(times)],
                ["item_id", "n_words", "seed", "times"],
            )

    return seeds


def _places(seeds: np.ndarray, bits: int) -> np.ndarray:
    """The bits of the Bloom filter that stand for each seed."""
    return np.stack([mix(seeds + np.uint64(i)) >> np.uint64(64 - bits) for i in range(_PROBES)]).astype(np.int64)


def _filter_of(seeds: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of all seeds: at most ``2 ** bits`` bits, however many items there are."""

    def places(batches: Batches) -> Batches:
        for batch in batches:
            found = np.unique(_places(batch.column(0).to_numpy().view(np.uint64), bits))
            yield pa.RecordBatch.from_arrays([pa.array(found >> 3), pa.array(1 << (found & 7))], ["byte", "bit"])

    set_bytes = seeds.select("seed").mapInArrow(places, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    table = set_bytes.toArrow()
    filled = np.zeros(1 << (bits - 3), np.uint8)
    filled[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return filled


def _possible(min_words: int, filled: np.ndarray) -> Callable[[Batches], Batches]:
    """Documents with a run of words that some item may have, and these runs."""
    bits = len(filled).bit_length() + 2

    def possible(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                runs, owner, _ = _seeds(block.column(1), min_words)
                at = np.arange(len(runs))
                for i in range(_PROBES):
                    place = (mix(runs[at] + np.uint64(i)) >> np.uint64(64 - bits)).astype(np.int64)
                    at = at[(filled[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
                rows, first = np.unique(owner[at], return_index=True)
                if len(rows):
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(first, len(at)), pa.int32()), pa.array(runs[at].view(np.int64))
                    )
                    taken = block.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*taken.columns, lists], ["doc_id", "text", "text_id", "seeds"])

    return possible


def _tile(min_words: int) -> Callable[[Batches], Batches]:
    def tile(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                words, hashes = _word_hashes(block.column(3))
                item_words, item_hashes = _word_hashes(block.column(4))
                covered = []
                for i in range(block.num_rows):
                    item = item_hashes[item_words.first[i] : item_words.first[i + 1]]
                    tiles = greedy_tiles(item, hashes[words.first[i] : words.first[i + 1]], min_words)
                    covered.append(sum(n for _, _, n in tiles) / len(item))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), block.column(2), pa.array(covered, pa.float64())],
                    ["doc_id", "text_id", "item_id", "covered"],
                )

    return tile


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in pattern, place in text, length), longest first.

    Each round looks for the longest run that is free in both, by halving over its length with
    Karp-Rabin hashes of all free runs, and marks all runs of that length that do not overlap.
    """
    free = [np.ones(len(pattern), bool), np.ones(len(text), bool)]
    hashes = [SubstringHashes(pattern), SubstringHashes(text)]

    def open_runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free[side])])
        starts = np.flatnonzero(taken[length:] == taken[: len(taken) - length]) if len(taken) > length else np.zeros(0, int)
        return starts, hashes[side].of(starts, starts + length)

    tiles = []
    longest = min(len(pattern), len(text))
    while longest >= min_length:
        low, high = min_length - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(open_runs(0, middle)[1], open_runs(1, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < min_length:
            break
        starts, runs = open_runs(0, longest)
        text_starts, text_runs = open_runs(1, longest)
        common = np.isin(text_runs, runs)
        places: dict[int, list[int]] = {}
        for place, run in zip(text_starts[common].tolist(), text_runs[common].tolist(), strict=True):
            places.setdefault(run, []).append(place)
        for start, run in zip(starts.tolist(), runs.tolist(), strict=True):
            if not free[0][start : start + longest].all():
                continue
            for place in places.get(run, ()):
                if free[1][place : place + longest].all():
                    free[0][start : start + longest] = False
                    free[1][place : place + longest] = False
                    tiles.append((start, place, longest))
                    break
    return tiles
