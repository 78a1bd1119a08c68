"""Score texts by their probability under a language model of the corpus.

Three sources of evidence are combined. A context-mixing model of word spellings, learned from the
whole vocabulary with its counts, gives every word a probability. Within a text, two words that were
there before predict the word that followed them, the more surely the longer this has gone well. And
across texts, a stretch of about sixteen words predicts the stretch that most often follows it in the
corpus, which finds copied text. All of this grows with the corpus: its vocabulary and its stretches
are counted in grouped aggregates, and only the model of spellings, of fixed size, is sent to all tasks.

Word counts are exact. Texts are read in blocks, and each block sends its words to the part of the
vocabulary they belong to as a few arrays instead of a row per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytesets import SubstringHashes, Texts, mix, row_blocks, texts_of, words_of
from tillbook.llm.context_mixing import N_SLOTS, Coded, Mixer, WordModel, context_counts
from tillbook.llm.quality_classifier import part_of
from tillbook.session import checkpointed

_BLOCK = 1 << 20
_KEPT_WORDS = 1 << 19
_SLICE = 1 << 14
_SLICES = "at long, pairs binary"
_STRETCH, _LONGEST_STRETCH = 16, 64
Batches = Iterator[pa.RecordBatch]


def text_likelihood(documents: DataFrame, held_out: int = 1) -> DataFrame:
    """The log10 probability of every text, learned from the texts of four fifths of the ids.

    Takes ``doc_id`` and ``text``. Texts are seen as their words in lower case (A-Z) and one end, which
    counts as a token; a null or blank text has the end alone. Returns one row per input row with
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens`` (all tokens of those), ``base_score`` (the log10 probability under smoothed word
    counts alone), ``score`` and ``bits_per_byte`` of the words with one space or end each. Rows without
    an id are held out. With no training text at all, every word is new.

    A training text has been learned itself, so it scores far higher than a new one: compare scores
    only among held-out texts, or only among the others.
    """
    held = F.coalesce(part_of() == held_out, F.lit(True))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("text_id"), "text", held.alias("held_out"), "doc_id")
    known = texts.where("not held_out").select("text").mapInArrow(_count_words, "word binary, times long")
    vocabulary = known.groupBy("word").agg(F.sum("times").alias("times")).sortWithinPartitions(F.xxhash64("word")).transform(checkpointed)
    n_words, n_tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()

    base = _base_scores(texts, vocabulary).select(
        "text_id", "n_tokens", "n_known",
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(n_tokens + 0.5 * (n_words + 1)))).alias("base_score"),
    )
    score = _copy_scores(texts, fit_words(vocabulary))
    return (
        texts.select("doc_id", "text_id", "held_out")
        .join(base, "text_id")
        .join(score, "text_id")
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
            (-F.col("score") * float(np.log2(10)) / F.col("coded_bytes")).alias("bits_per_byte"),
        )
    )


@dataclass
class _Tokens:
    """The words of each text in order, and an empty one for its end."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> _Tokens:
        texts = texts_of(column).lower()
        words = words_of(texts)
        places = np.arange(len(words.starts)) + words.texts()
        starts = np.repeat(texts.offsets[1:], np.diff(words.first) + 1)
        ends = starts.copy()
        starts[places], ends[places] = words.starts, words.ends
        first = words.first + np.arange(len(words.first))
        return _Tokens(texts, starts, ends, first, SubstringHashes(texts.data).of(starts, ends))

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), np.diff(self.first))

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """Some tokens as binary values."""
        sizes = self.ends[chosen] - self.starts[chosen]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self.texts.data[np.repeat(self.starts[chosen] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_binary(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _blocks(batches: Batches, text: str = "text") -> Batches:
    for batch in batches:
        yield from row_blocks(batch, text, _BLOCK)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place for each distinct hash in ascending order, the number of that hash for all, and the order."""
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind, order


def _count_words(batches: Batches) -> Batches:
    """Count words over many blocks before anything is shuffled."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        hashes = np.concatenate([h for h, _, _ in held])
        first, kind, _ = _distinct(hashes)
        times = np.bincount(kind, np.concatenate([t for _, t, _ in held])).astype(np.int64)
        return hashes[first], times, pa.concat_arrays([w for _, _, w in held]).take(pa.array(first))

    def rows(times: np.ndarray, words: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(times)], ["word", "times"])

    for block in _blocks(batches):
        tokens = _Tokens.of(block.column(0))
        first, kind, _ = _distinct(tokens.hashes)
        held.append((tokens.hashes[first], np.bincount(kind), tokens.spelled(first)))
        if len(held) >= 16:
            held = [merged()]
            if len(held[0][0]) > _KEPT_WORDS:
                yield rows(*held.pop()[1:])
    if held:
        yield rows(*merged()[1:])


def _base_scores(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each text its tokens, known tokens, and the sum of log10(count + 0.5) over its tokens."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part int, block long, hashes binary, times binary, words binary, texts binary, text_ids binary"
    counts = vocabulary.mapInArrow(_vocabulary_parts(parts), schema)
    uses = texts.select("text_id", "text").mapInArrow(_text_parts(parts), schema)
    return (
        counts.unionByName(uses)
        .repartition(parts, "part")
        .sortWithinPartitions("part", "block")
        .mapInArrow(_look_up, "block long, text_ids binary, sums binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_add_up, "text_id long, rows long, n_tokens long, n_known long, logs double")
        .groupBy("text_id")
        .agg(F.sum("rows").alias("rows"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs")])
        # Equal rows have one id and were added up.
        .select("text_id", *[(F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_tokens", "n_known")], (F.col("logs") / F.col("rows")).alias("logs"))
    )


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the vocabulary begins among ascending hashes."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def _part_rows(parts: int, block: int, columns: Callable[[int], list[np.ndarray] | None]) -> pa.RecordBatch:
    rows = [(part, block, *[a.tobytes() for a in found]) for part in range(parts) if (found := columns(part)) is not None]
    names = ["part", "block", "hashes", "times", "words", "texts", "text_ids"]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _vocabulary_parts(parts: int) -> Callable[[Batches], Batches]:
    none = np.zeros(0, np.uint8)

    def split(batches: Batches) -> Batches:
        for batch in batches:
            words = _binary(batch.column(0))
            hashes = SubstringHashes(words.data).of(words.offsets[:-1], words.offsets[1:])
            order = np.argsort(hashes)
            hashes, times = hashes[order], batch.column(1).to_numpy()[order]
            cuts = _cuts(hashes, parts)
            yield _part_rows(parts, -1, lambda p: [hashes[cuts[p] : cuts[p + 1]], times[cuts[p] : cuts[p + 1]], none, none, none] if cuts[p] < cuts[p + 1] else None)

    return split


def _binary(column: pa.Array) -> Texts:
    return texts_of(column.cast(pa.string()))


def _text_parts(parts: int) -> Callable[[Batches], Batches]:
    """For each part of the vocabulary the distinct words of a block, and which texts have them how often."""

    def split(batches: Batches) -> Batches:
        for block in _blocks(batches):
            tokens = _Tokens.of(block.column(1))
            first, kind, _ = _distinct(tokens.hashes)
            uses = np.sort(kind * len(tokens.texts) + tokens.owner())
            new = np.flatnonzero(np.diff(uses, prepend=-1))
            times = np.diff(np.append(new, len(uses))).astype(np.uint32)
            word, text = np.divmod(uses[new], len(tokens.texts))
            hashes, ids = tokens.hashes[first], block.column(0).to_numpy()
            cuts = _cuts(hashes, parts)
            bounds = np.searchsorted(word, cuts)

            def columns(p: int) -> list[np.ndarray] | None:
                own = slice(bounds[p], bounds[p + 1])
                if bounds[p] == bounds[p + 1]:
                    return None
                present, short = np.unique(text[own], return_inverse=True)
                uses_of = np.diff(np.searchsorted(word[own], np.arange(cuts[p], cuts[p + 1] + 1)))
                return [hashes[cuts[p] : cuts[p + 1]], times[own], uses_of.astype(np.uint32), short.astype(np.uint32), ids[present]]

            yield _part_rows(parts, int(np.bitwise_xor.reduce(ids) & np.int64((1 << 62) - 1)), columns)

    return split


def _look_up(batches: Batches) -> Batches:
    """Read each part's vocabulary, then add up the counts of the words that texts send to it."""
    part, hashes, times, more = -1, np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    for batch in batches:
        for row in range(batch.num_rows):
            own, block = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            a, b, c, d, e = (batch.column(i)[row].as_buffer() for i in range(2, 7))
            if own != part:
                part, hashes, times, more = own, np.zeros(0, np.uint64), np.zeros(0, np.int64), []
            if block < 0:  # the vocabulary comes first
                more.append((np.frombuffer(a, np.uint64), np.frombuffer(b, np.int64)))
                continue
            if more:
                hashes = np.concatenate([h for h, _ in more])
                order = np.argsort(hashes)
                hashes, times, more = hashes[order], np.concatenate([t for _, t in more])[order], []
            words, often, ids = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint32), np.frombuffer(e, np.int64)
            count = np.zeros(len(words), np.int64)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                count = np.where(hashes[at] == words, times[at], 0)
            count = np.repeat(count, np.frombuffer(c, np.uint32))
            text = np.frombuffer(d, np.uint32)
            # The end of a text has hash 0 and is in exactly one part, so it counts the rows.
            ends = np.bincount(text, np.repeat(words == 0, np.frombuffer(c, np.uint32)) * often, len(ids))
            sums = [np.bincount(text, often * x, len(ids)) for x in (np.ones(len(count)), count > 0, np.log10(count + 0.5))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids.tobytes()], pa.binary()), pa.array([np.stack([ends, *sums]).tobytes()], pa.binary())],
                ["block", "text_ids", "sums"],
            )


def _add_up(batches: Batches) -> Batches:
    """Join what all parts of the vocabulary found for the texts of a block."""

    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, text = np.unique(np.concatenate([i for i, _ in found]), return_inverse=True)
        sums = [np.bincount(text, x) for x in np.concatenate([s for _, s in found], axis=1)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), *(pa.array(x.astype(np.int64)) for x in sums[:3]), pa.array(sums[3])],
            ["text_id", "rows", "n_tokens", "n_known", "logs"],
        )

    block, found = -1, []
    for batch in batches:
        for own, ids, sums in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            if own != block and found:
                yield rows(found)
                found = []
            block = own
            found.append((np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(sums.as_buffer(), float).reshape(4, -1)))
    if found:
        yield rows(found)


@dataclass
class FittedWords:
    """What the model of spellings has learned, small enough to send to all tasks."""

    counts: bytes
    mixer: Mixer

    def model(self) -> WordModel:
        return WordModel(_unpacked(self.counts), self.mixer)


def _packed(pairs: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(pairs, np.float32), codec="zstd", asbytes=True)


def _unpacked(data: bytes | pa.Buffer, n_pairs: int = N_SLOTS) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n_pairs, codec="zstd"), np.float32).reshape(-1, 2)


def fit_words(vocabulary: DataFrame) -> FittedWords:
    """Learn spellings from all words, each weighted by how often it occurs."""

    def spellings(batch: pa.RecordBatch) -> tuple[Coded, np.ndarray]:
        words = _binary(batch.column(0))
        return Coded.of(words.data, words.offsets[:-1], words.offsets[1:]), batch.column(1).to_numpy()

    def count(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            total = context_counts(*spellings(batch), total)
        if total is not None:
            yield _slices(total)

    counts = _packed(_summed(vocabulary.mapInArrow(count, _SLICES), N_SLOTS))
    fresh = Mixer()

    def learn(batches: Batches) -> Batches:
        mixer, seen = Mixer(), _unpacked(counts)
        for batch in batches:
            mixer.learn(seen, *spellings(batch))
        sure = mixer.curvature.ravel()
        yield _slices(np.concatenate([np.column_stack([mixer.weights.ravel() * sure, sure]), mixer.came_true - fresh.came_true]))

    learned = _summed(vocabulary.mapInArrow(learn, _SLICES), fresh.weights.size + len(fresh.came_true))
    weights, came_true = learned[: fresh.weights.size], learned[fresh.weights.size :]
    if weights[:, 1].all():
        fresh.weights = (weights[:, 0] / weights[:, 1]).reshape(fresh.weights.shape)
    fresh.came_true = fresh.came_true + came_true
    return FittedWords(counts, fresh)


def _slices(values: np.ndarray) -> pa.RecordBatch:
    """A table of pairs, cut into slices; those with zeros only are left out."""
    values = np.pad(values.astype(np.float32), ((0, -len(values) % _SLICE), (0, 0))).reshape(-1, 2 * _SLICE)
    at = np.flatnonzero(values.any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array([_packed(values[i]) for i in at], pa.binary())], ["at", "pairs"])


def _summed(slices: DataFrame, size: int) -> np.ndarray:
    """Add up the tables that tasks return, slice by slice; the sum has a fixed size."""

    def add(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, pairs in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[at] = sums.get(at, 0) + _unpacked(pairs.as_buffer(), _SLICE).astype(float)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([_packed(a) for a in sums.values()], pa.binary())], ["at", "pairs"])

    table = slices.repartition("at").mapInArrow(add, _SLICES).toArrow()
    total = np.zeros((-(-size // _SLICE), 2 * _SLICE), np.float32)
    for at, pairs in zip(table.column(0).to_pylist(), table.column(1), strict=True):
        total[at] = _unpacked(pairs.as_buffer(), _SLICE).ravel()
    return total.reshape(-1, 2)[:size]


def _copy_scores(texts: DataFrame, words: FittedWords) -> DataFrame:
    """Sum the scores of all stretches of a text, where its predecessor may predict a stretch."""
    schema = "text_id long, before long, stretch long, score double, coded_bytes long, is_first int"
    texts = texts.select("text_id", "text", "held_out")
    stretches = texts.mapInArrow(_stretches(words), schema)
    followers = (
        texts.where("not held_out").mapInArrow(_stretches(None), schema).where("is_first = 0")
        .groupBy("before", "stretch").agg(F.count("*").alias("n"))
        .groupBy("before").agg(F.max_by("stretch", F.struct("n", "stretch")).alias("likely"), (F.max("n") / (F.sum("n") + 1)).alias("chance"))
    )
    rest = F.log10(1 - F.col("chance"))
    return (
        stretches.join(followers, "before", "left")
        .select(
            "text_id", "coded_bytes", "is_first",
            F.when(F.col("likely").isNull(), F.col("score"))
            .when(F.col("likely") == F.col("stretch"), F.log10(F.col("chance") + (1 - F.col("chance")) * F.pow(F.lit(10.0), "score")))
            .otherwise(F.col("score") + rest).alias("score"),
        )
        .groupBy("text_id")
        .agg((F.sum("score") / F.sum("is_first")).alias("score"), (F.sum("coded_bytes") / F.sum("is_first")).alias("coded_bytes"))
    )


def _stretches(words: FittedWords | None) -> Callable[[Batches], Batches]:
    """The stretches of every text; without known words they have no scores."""

    def stretches(batches: Batches) -> Batches:
        model = words.model() if words else None
        known, scores = np.zeros(0, np.uint64), np.zeros(0)
        for block in _blocks(batches):
            tokens = _Tokens.of(block.column(1))
            if not model:
                yield _scored(block, tokens, np.zeros(len(tokens.starts)))
                continue
            first, kind, _ = _distinct(tokens.hashes)
            hashes = tokens.hashes[first]
            new = ~np.isin(hashes, known, assume_unique=True)
            fresh = first[new]
            found = model.log10(Coded.of(tokens.texts.data, tokens.starts[fresh], tokens.ends[fresh]))
            if len(known) > _KEPT_WORDS:
                known, scores = known[:0], scores[:0]
                new[:] = True
                found = model.log10(Coded.of(tokens.texts.data, tokens.starts[first], tokens.ends[first]))
            known, scores = np.concatenate([known, hashes[new]]), np.concatenate([scores, found])
            order = np.argsort(known)
            known, scores = known[order], scores[order]
            yield _scored(block, tokens, _repeats_within(tokens, scores[np.searchsorted(known, hashes)][kind]))

    return stretches


def _scored(block: pa.RecordBatch, tokens: _Tokens, score: np.ndarray) -> pa.RecordBatch:
    """Cut texts after pairs of words chosen by their hash, so that copies are cut alike, and score the stretches."""
    closes = np.zeros(len(tokens.hashes), bool)
    closes[1:] = SubstringHashes(tokens.hashes).windows(2) % np.uint64(_STRETCH) == 0
    closes[tokens.first[1:] - 1] = True
    at = np.arange(len(closes))
    opens = np.concatenate([[True], closes[:-1]])
    since = at - np.maximum.accumulate(np.where(opens, at, 0))
    opens |= since % _LONGEST_STRETCH == 0
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(closes))
    stretch = SubstringHashes(tokens.hashes).of(starts, ends)
    owner = np.searchsorted(tokens.first, starts, "right") - 1
    is_first = starts == tokens.first[owner]
    before = np.concatenate([[0], stretch[:-1]]).astype(np.uint64)
    ids = block.column(0).to_numpy()[owner]
    before[is_first] = mix(ids[is_first].view(np.uint64) + np.uint64(1))  # nothing comes before; no other text has this
    sizes = np.add.reduceat(tokens.ends - tokens.starts + 1, starts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids), pa.array(before.view(np.int64)), pa.array(stretch.view(np.int64)),
            pa.array(np.add.reduceat(score, starts)), pa.array(sizes), pa.array(is_first.astype(np.int32)),
        ],
        ["text_id", "before", "stretch", "score", "coded_bytes", "is_first"],
    )


def _repeats_within(tokens: _Tokens, score: np.ndarray) -> np.ndarray:
    """Let the two words before a token predict it, if the same text has had them in a row."""
    n = len(score)
    if n < 3:
        return score
    owner = tokens.owner()
    pairs = mix(SubstringHashes(tokens.hashes).windows(2)[: n - 2] + owner[2:].astype(np.uint64))
    bits = np.uint64(n.bit_length())
    at = np.arange(2, n, dtype=np.uint64)
    keys = np.sort((pairs << bits) | at)[:, None]
    place, pair = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:, 0], (keys >> bits)[:, 0]
    same = np.flatnonzero(pair[1:] == pair[:-1]) + 1
    now, earlier = place[same], place[same - 1]
    inside = (now - 2 >= tokens.first[owner[now]]) & (earlier - 2 >= tokens.first[owner[now]])
    now, earlier = now[inside], earlier[inside]
    right = np.zeros(n, bool)
    right[now] = tokens.hashes[now] == tokens.hashes[earlier]
    # How many tokens in a row were predicted right just before each one.
    wrong = np.maximum.accumulate(np.where(right, -1, np.arange(n)))
    run = (now - 1) - wrong[now - 1]
    chance = (run + 0.05) / (run + 1.1)
    out = score.copy()
    out[now] = np.where(right[now], np.log10(chance + (1 - chance) * 10 ** score[now]), score[now] + np.log10(1 - chance))
    return out
