"""Vectorised work on the UTF-8 bytes of an Arrow text column: words, hashes and slices.

A column is handled as one byte array with the offsets of its texts, so that words and
substrings of thousands of documents are found and hashed with a few numpy calls. A null
text counts as an empty one everywhere in this module.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME = (1 << 31) - 1
_PRIME_BASE = 0x2545F491 % _PRIME
_PRIME_INVERSE = pow(_PRIME_BASE, -1, _PRIME)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The texts with A-Z in lower case; other letters stay."""
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Byte ranges of all words, and for each text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """View a string column as bytes and offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def row_blocks(batch: pa.RecordBatch, text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text; a longer text is a run of its own."""
    offsets = texts_of(batch.column(batch.schema.get_field_index(text))).offsets
    at, n = 0, batch.num_rows
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), n)
        yield batch.slice(at, end - at)
        at = end


def words_of(texts: Texts) -> Words:
    """Words are maximal runs of bytes that are not in ``SPACES``; they end where a text ends."""
    inside = _IS_WORD[texts.data]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = texts.offsets[:-1] < texts.offsets[1:]
    before[texts.offsets[:-1][full]] = False
    after[texts.offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64 bits; different numbers stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, n: int, modulus: int = 1 << 64) -> np.ndarray:
    """The first n powers of base modulo 2**64 or a prime below 2**31, kept for the next call."""
    have = _powers.get((base, modulus), np.ones(1, np.uint64))
    while len(have) < n:
        more = have * np.uint64(pow(base, len(have), modulus))
        have = np.concatenate([have, more if modulus == 1 << 64 else more % np.uint64(modulus)])
        _powers[base, modulus] = have
    return have[:n]


class SubstringHashes:
    """64-bit hashes of any runs in an array, after one pass over it.

    Takes the bytes of a text, or 64-bit hashes of its words. A sum of powers modulo 2**64 alone is equal for some
    very regular strings whatever its base, so a second one modulo a prime goes into each hash.
    """

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        prime = np.uint64(_PRIME)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(data)), out=self._sums[1:])
        self._shift = _power(_BASE_INVERSE, len(data) + 1)
        self._prime_sums = np.zeros(len(data) + 1, np.uint64)
        codes = (_BYTE_CODES % prime)[data] if data.dtype == np.uint8 else data % prime
        np.cumsum(codes * _power(_PRIME_BASE, len(data), _PRIME) % prime, out=self._prime_sums[1:])
        self._prime_shift = _power(_PRIME_INVERSE, len(data) + 1, _PRIME)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the runs ``[start, end)``."""
        return _both(
            (self._sums[ends] - self._sums[starts]) * self._shift[starts],
            self._prime_sums[ends] - self._prime_sums[starts],
            self._prime_shift[starts],
        )

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all runs of one length, by start."""
        n = max(0, len(self._sums) - length)
        return _both(
            (self._sums[length:] - self._sums[:n]) * self._shift[:n],
            self._prime_sums[length:] - self._prime_sums[:n],
            self._prime_shift[:n],
        )


def _both(first: np.ndarray, second: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """One hash of two sums; the second is still to be brought to its start."""
    second = second % np.uint64(_PRIME) * shift % np.uint64(_PRIME)
    return mix(first ^ (second * np.uint64(_BASE)))


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int, max_bytes: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches into tables of whole groups, with the row at which each group ends.

    The first ``n_keys`` columns are the group's key. Tables have about ``max_bytes``; a larger
    group is a table of its own.
    """

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for i in range(n_keys):
            key = table.column(i).to_numpy()
            new |= key[1:] != key[:-1]
        return np.flatnonzero(new) + 1

    held: list[pa.RecordBatch] = []
    n_bytes = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            n_bytes += held[-1].nbytes
            if n_bytes >= max_bytes:
                table = pa.Table.from_batches(held).combine_chunks()
                ends = bounds(table)
                if len(ends):  # the last group may go on
                    yield table.slice(0, ends[-1]), ends
                    table = table.slice(ends[-1])
                held, n_bytes = table.to_batches(), table.nbytes
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows:
            yield table, np.append(bounds(table), table.num_rows)
