"""Word shingle sets of texts and their similarity sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.bytesets import SubstringHashes, Texts, mix, words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Sets:
    """Sets of 64-bit members laid end to end: set i is ``members[offsets[i]:offsets[i + 1]]``, sorted."""

    members: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self) -> np.ndarray:
        """The set that each member belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def shingle_sets(texts: Texts, width: int) -> Sets:
    """The distinct runs of ``width`` words of every text, A-Z in lower case.

    A text with fewer words has its whole word sequence as the only member; one without
    words has an empty set.
    """
    texts = texts.lower()
    words = words_of(texts)
    hashes = SubstringHashes(texts.data).of(words.starts, words.ends)
    counts = np.diff(words.first)
    width_of = np.minimum(counts, width)
    n_shingles = np.where(counts > 0, counts - width_of + 1, 0)
    owner = np.repeat(np.arange(len(counts)), n_shingles)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + words.first[:-1][owner]
    shingles = width_of[owner].astype(np.uint64)
    for i in range(width):
        more = i < width_of[owner]
        shingles[more] = mix(shingles[more] * _STEP + hashes[start[more] + i])
    # Owners and the leading bits of shingles fit one number, which sorts much faster than two.
    bits = np.uint64(max(1, len(counts).bit_length()))
    order = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - bits) | shingles >> bits)
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return Sets(shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1)))


def set_identity(sets: Sets, seed: int) -> np.ndarray:
    """One number per set that equal sets share."""
    spread = mix(sets.members ^ np.uint64(seed))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    return mix(sums[sets.offsets[1:]] - sums[sets.offsets[:-1]])


def similarity_sketches(sets: Sets, size: int) -> np.ndarray:
    """A row of ``size`` coordinates per set; two sets agree in a coordinate with their Jaccard similarity.

    In each round every member of a set falls into one hashed bin with a hashed value, and a
    bin keeps the least pair of round and value. Rounds go on only while a bin of the set is
    empty. After ``size`` such rounds, round ``size + i`` sends all members to bin i, so every
    coordinate of a set that is not empty gets filled, however small the set is.
    """
    empty = np.iinfo(np.uint64).max
    sketches = np.full((len(sets), size), empty, np.uint64)
    flat = sketches.reshape(-1)
    members, owner = sets.members, sets.owner()
    low = np.uint64((1 << 48) - 1)
    for turn in range(2 * size):
        if not len(members):
            break
        drawn = mix(members + np.uint64((turn + 1) * int(_STEP) % (1 << 64)))
        value = (drawn & low) | np.uint64(turn << 48)
        if turn < size:
            place = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        np.minimum.at(flat, owner * size + place, value)
        open_sets = (sketches == empty).any(axis=1) if turn % 8 == 0 or turn < 8 else None
        if open_sets is not None and not open_sets.all():
            going = open_sets[owner]
            members, owner = members[going], owner[going]
    return sketches


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` neighbouring coordinates; keys of different bands differ."""
    n_bands = sketches.shape[1] // rows
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for i in range(rows):
        keys = mix(keys * _STEP + sketches[:, i : n_bands * rows : rows])
    return keys


def shared_members(sets: Sets, columns: int = 4096) -> np.ndarray:
    """How many members every two of the sets share, as a square matrix.

    Members of one set only share nothing and are left out; the others are counted some
    columns at a time, so memory depends on the number of sets alone.
    """
    kinds, column, copies = np.unique(sets.members, return_inverse=True, return_counts=True)
    column = (np.cumsum(copies > 1) - 1)[column]
    common = (copies > 1)[np.searchsorted(kinds, sets.members)]
    owner, column = sets.owner()[common], column[common]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        part = slice(*np.searchsorted(column, [first, first + columns]))
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[part], column[part] - first] = 1
        shared += present @ present.T
    return shared.astype(np.int64)
