"""A language model of words by logistic context mixing, bit by bit.

A word is coded as its bytes and one that ends it, each byte as eight yes-or-no decisions. Several
predictors each look the decision up in a table under a hash of their own context: the last one, two
or three bytes, or the word so far. A mixer adds their log odds with weights that a gate picks by how
often the two longest contexts were seen, and a last table, kept per place in the byte, corrects the
mixed odds to the rate at which such odds came true. Weights and corrections learn online: each batch
of words is predicted first and learned from afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tillbook.llm.bytesets import SubstringHashes

#: Table sizes in bits for contexts of one, two and three bytes and of the word so far.
TABLE_BITS = (16, 18, 20, 22)
N_SLOTS = sum(1 << b for b in TABLE_BITS)
_FIRST = np.cumsum([0, *(1 << b for b in TABLE_BITS)])
_N = len(TABLE_BITS)
_LEVELS, _PRIOR = 16, 0.3
_BUCKETS, _RANGE = 24, 12.0
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Coded:
    """Words as they are coded: bytes with an end each, and where each word starts."""

    data: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Coded:
        """A word ends with a space; an empty word stands for the end of a text, a line feed."""
        sizes = ends - starts
        places = np.cumsum(sizes + 1) - sizes - 1
        coded = np.full(len(sizes) + sizes.sum(), ord(" "), np.uint8)
        coded[places[sizes == 0]] = ord("\n")
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        coded[np.repeat(places, sizes) + step] = data[np.repeat(starts, sizes) + step]
        return Coded(coded, places)

    def decisions(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each bit of all bytes: the place in the byte, the bit, and a slot for each predictor."""
        n = len(self.data)
        start = np.repeat(self.starts, np.diff(np.append(self.starts, n)))
        at = np.arange(n)
        before = np.zeros(n, np.uint64)
        contexts = []
        for order in (1, 2, 3):
            inside = at - start >= order
            before[inside] |= self.data[at[inside] - order].astype(np.uint64) << np.uint64(8 * order)
            contexts.append((before + np.uint64(order)) * _SPREAD)
        contexts.append(SubstringHashes(self.data).of(start, at))
        for bit in range(8):
            place = (self.data.astype(np.int64) | 256) >> (8 - bit)
            step = place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            slots = [
                (((c ^ step) * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64) + first
                for c, bits, first in zip(contexts, TABLE_BITS, _FIRST, strict=False)
            ]
            yield place, (self.data >> (7 - bit)) & 1, slots


def in_chunks(words: Coded, times: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[Coded, np.ndarray]]:
    """Runs of whole words with about ``size`` bytes, which stay in the processor's cache."""
    at = 0
    while at < len(words.starts):
        end = max(at + 1, int(np.searchsorted(words.starts, words.starts[at] + size)))
        last = words.starts[end] if end < len(words.starts) else len(words.data)
        yield Coded(words.data[words.starts[at] : last], words.starts[at:end] - words.starts[at]), times[at:end]
        at = end


def context_counts(words: Coded, times: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """How often each slot saw a 0 and a 1, side by side, when every word occurs ``times`` times.

    Adds to ``total`` in place if there is one.
    """
    counts = np.zeros(2 * N_SLOTS) if total is None else total.reshape(-1)
    for part, often in in_chunks(words, times):
        weight = np.repeat(often.astype(float), np.diff(np.append(part.starts, len(part.data))))
        for _, bit, slots in part.decisions():
            for slot in slots:
                np.add.at(counts, 2 * slot + bit, weight)
    return counts.reshape(-1, 2)


@dataclass
class Mixer:
    """Gated weights and the table of corrections."""

    weights: np.ndarray = field(default_factory=lambda: _first_weights())
    came_true: np.ndarray = field(default_factory=lambda: _even_rates())
    curvature: np.ndarray = field(default_factory=lambda: np.full((_LEVELS * _LEVELS, _N), 100.0))

    def mixed(self, odds: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return np.clip(sum(weights[gate, k] * o for k, o in enumerate(odds)), -_RANGE, _RANGE)

    def corrections(self) -> np.ndarray:
        return np.log(self.came_true[:, 1] / self.came_true[:, 0]).astype(np.float32)

    def learn(self, counts: np.ndarray, words: Coded, times: np.ndarray) -> None:
        """Predict one batch of words after another and adjust to what they were.

        One occurrence of each word is taken out of the counts first, so that a word seen once is as
        new to the model as an unseen one. Steps shrink as a weight gathers evidence.
        """
        n = len(self.weights)
        for part, often in in_chunks(words, times, 1 << 14):
            weight = np.repeat(often.astype(np.float32), np.diff(np.append(part.starts, len(part.data))))
            for place, bit, slots in part.decisions():
                seen = [counts[s].astype(np.float32) for s in slots]
                for pair in seen:
                    pair[np.arange(len(bit)), bit] -= 1
                    np.maximum(pair, 0, out=pair)
                odds = [np.log((pair[:, 1] + _PRIOR) / (pair[:, 0] + _PRIOR)) for pair in seen]
                gate = _level(seen[-2].sum(axis=1)) * _LEVELS + _level(seen[-1].sum(axis=1))
                mixed = self.mixed(odds, gate)
                np.add.at(self.came_true.reshape(-1), 2 * _cell(place, mixed) + bit, weight)
                chance = 1 / (1 + np.exp(-mixed))
                error, curve = weight * (bit - chance), weight * chance * (1 - chance)
                for k, o in enumerate(odds):
                    self.curvature[:, k] += np.bincount(gate, curve * o * o, n)
                    self.weights[:, k] += np.bincount(gate, error * o, n) / (_N * self.curvature[:, k])


def _first_weights() -> np.ndarray:
    """Trust the word so far as much as it was seen, and the last three bytes for the rest."""
    trust = np.tile(np.minimum(np.arange(_LEVELS) / 4, 1), _LEVELS)
    return np.column_stack([0 * trust, 0.1 * (1 - trust), 0.9 * (1 - trust), trust])


def _even_rates() -> np.ndarray:
    """A few made-up events per cell, which leave the odds as they are."""
    centre = (np.arange(_BUCKETS) + 0.5) * 2 * _RANGE / _BUCKETS - _RANGE
    chance = np.tile(1 / (1 + np.exp(-centre)), 256)
    return np.column_stack([1 - chance, chance]) * 20


def _level(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1), _LEVELS - 1).astype(np.int64)


def _cell(place: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    bucket = np.minimum((mixed + _RANGE) * (_BUCKETS / (2 * _RANGE)), _BUCKETS - 1)
    return place * _BUCKETS + bucket.astype(np.int64)


class WordModel:
    """The finished model: log10 probabilities of words, which sum to 1 over all words and the end."""

    def __init__(self, counts: np.ndarray, mixer: Mixer):
        self._odds = np.log((counts[:, 1] + _PRIOR) / (counts[:, 0] + _PRIOR)).astype(np.float32)
        self._levels = _level(counts.sum(axis=1)).astype(np.uint8)
        self._mixer = mixer
        self._corrections = mixer.corrections()

    def log10(self, words: Coded) -> np.ndarray:
        """The log10 probability of every word."""
        out = [self._log10(part) for part, _ in in_chunks(words, words.starts)]
        return np.concatenate(out) / np.log(10) if out else np.zeros(0)

    def _log10(self, words: Coded) -> np.ndarray:
        total = np.zeros(len(words.data), np.float32)
        for place, bit, slots in words.decisions():
            gate = self._levels[slots[-2]].astype(np.int64) * _LEVELS + self._levels[slots[-1]]
            mixed = self._mixer.mixed([self._odds[s] for s in slots], gate)
            final = (mixed + self._corrections[_cell(place, mixed)]) / 2
            total -= np.log1p(np.exp(np.where(bit, -final, final)))
        return np.add.reduceat(total.astype(float), words.starts)
