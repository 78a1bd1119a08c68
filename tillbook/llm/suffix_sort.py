"""Two-stage suffix sorting of a block of bytes, and the repeated windows it shows."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successors are sorted directly. Every other suffix
    is its first byte followed by a suffix that comes earlier in the order, so one scan
    over the buckets of first bytes puts them in place.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    smaller = _smaller_than_successor(data)
    direct = _sorted_directly(data, np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_predecessors(sorted_suffixes: np.ndarray) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            first = data[before]
            before = before[np.argsort(first, kind="stable")]
            ends = np.cumsum(np.bincount(first, minlength=256))
            for byte in np.unique(first):
                waiting[byte].append(before[ends[byte - 1] if byte else 0 : ends[byte]])

    # The last suffix has no successor; the empty suffix before everything places it.
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        queue, at = waiting[byte], 0
        while at < len(queue):  # runs of one byte add to their own bucket
            order.append(queue[at])
            place_predecessors(queue[at])
            at += 1
        order.append(direct[bounds[byte] : bounds[byte + 1]])
        place_predecessors(order[-1])
    return np.concatenate(order)


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later; never for the last."""
    n = len(data)
    differs = np.flatnonzero(data[1:] != data[:-1])  # the last byte of each run but the final one
    rises = np.zeros(n, bool)
    if len(differs):
        of_run = np.searchsorted(differs, np.arange(n))
        inside = of_run < len(differs)
        end = differs[of_run[inside]]
        rises[inside] = data[end] < data[end + 1]
    return rises


def _sorted_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort some suffixes by their first ``depth`` bytes, eight at a time.

    Each step looks only at suffixes that still tie with a neighbour, and sorts only
    those ties that the next eight bytes break.
    """
    padded = np.zeros(len(data) + depth + 8, np.uint8)
    padded[: len(data)] = data
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    word = words[starts].astype(np.uint64)
    order = np.argsort(word)
    starts, word = starts[order], word[order]
    at = np.arange(len(starts))  # places in the order whose suffixes may still tie
    new = np.ones(len(starts), bool)  # whether a place begins a group of ties
    new[1:] = word[1:] != word[:-1]
    for offset in range(8, depth, 8):
        last = np.append(new[1:], True)
        tied = ~(new & last)
        at, new = at[tied], new[tied]
        if not len(at):
            break
        word = words[starts[at] + offset].astype(np.uint64)
        breaks = np.zeros(len(at), bool)
        breaks[1:] = (word[1:] != word[:-1]) & ~new[1:]
        group = np.cumsum(new) - 1
        broken = np.zeros(group[-1] + 1, bool)
        broken[group[breaks]] = True
        part = np.flatnonzero(broken[group])
        if len(part):
            order = part[np.lexsort((word[part], group[part]))]
            starts[at[part]] = starts[at[order]]
            word[part] = word[order]
            new[part[1:]] |= word[part[1:]] != word[part[:-1]]
    return starts


def same_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` share their first ``length`` bytes.

    All of them must have that many bytes.
    """
    width = min(8, length)
    if width < 8:
        same = np.ones(len(left), bool)
        for i in range(length):
            same &= data[left + i] == data[right + i]
        return same
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    alive = np.arange(len(left))
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[left[alive] + at] == words[right[alive] + at]]
    same = np.zeros(len(left), bool)
    same[alive] = True
    return same


def equal_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, a number that it shares with exactly the starts of equal windows.

    ``starts`` is a mask over the bytes; other bytes get -1.
    """
    order = suffix_order(data, length)
    order = order[starts[order]]
    groups = np.full(len(data), -1)
    if len(order):
        new = np.ones(len(order), bool)
        new[1:] = ~same_prefix(data, order[:-1], order[1:], length)
        groups[order] = np.cumsum(new) - 1
    return groups
