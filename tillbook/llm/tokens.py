"""Token ids of whole text columns with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from tillbook.llm.bytesets import SPACES, SubstringHashes, texts_of, words_of

#: How the vocabularies of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_OTHER_SPACE = re.compile(r"[^\S \t-\r]")


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder for the content of a rank file; a process builds it once."""
    return Encoder(ranks)


class Encoder:
    """Encodes each different word of a block once, with the white space before it.

    No token reaches over the end of a word into white space, so this gives the ids of the
    whole text. Texts with white space outside ASCII are encoded as one piece.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = max(table.values()) + 1
        self._sizes = np.zeros(self.end, np.int64)
        for token, rank in table.items():
            self._sizes[rank] = len(token)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offsets of the texts in them."""
        texts = texts_of(column)
        # A chunk is a word with the white space before it, or white space that ends a text.
        is_bound = np.zeros(len(texts.data) + 1, bool)
        is_bound[texts.offsets] = True
        is_bound[words_of(texts).ends] = True
        bounds = np.flatnonzero(is_bound)
        starts, ends = bounds[:-1], bounds[1:]
        hashes = SubstringHashes(texts.data).of(starts, ends)
        order = np.argsort(hashes)
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        first = order[new]
        ids, begins, counts, odd = self._encode_chunks(texts.data, starts[first], ends[first])
        # Different chunks can have equal hashes; a text with such a chunk is encoded as one piece too.
        sizes, same = ends - starts, first[kind]
        other = np.repeat(starts[same] - starts, sizes) + np.arange(len(texts.data))
        differs = texts.data != texts.data[np.minimum(other, len(texts.data) - 1)]
        odd = odd[kind] | (sizes != sizes[same])
        odd[np.searchsorted(ends, np.flatnonzero(differs), "right")] = True
        lengths = counts[kind]
        chunk_of = np.searchsorted(starts, texts.offsets)
        places = np.concatenate([[0], np.cumsum(lengths)])
        out = ids[np.repeat(begins[kind] - places[:-1], lengths) + np.arange(places[-1])]
        offsets = places[chunk_of]
        redo = np.unique(np.searchsorted(chunk_of, np.flatnonzero(odd), "right") - 1) if odd.any() else []
        if len(redo):
            parts = [out[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            for i in redo:
                parts[i] = np.array(self.encoding.encode_ordinary(column[int(i)].as_py()), np.int64)
            out = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return out, offsets

    def _encode_chunks(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks, where each begins, how many it has, and which hold other white space."""
        blank = _IS_SPACE[data[ends - 1]]
        words = np.flatnonzero(~blank)
        # A line feed before a word is a token of its own and keeps words apart.
        glued = (~_IS_SPACE[data[starts[words]]]).astype(np.int64)
        sizes = ends[words] - starts[words]
        places = np.cumsum(sizes + glued)
        joined = np.full(places[-1] if len(places) else 0, ord("\n"), np.uint8)
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        joined[np.repeat(places - sizes, sizes) + step] = data[np.repeat(starts[words], sizes) + step]
        text = joined.tobytes().decode()
        ids = np.array(self.encoding.encode_ordinary(text), np.int64)
        last = np.searchsorted(np.cumsum(self._sizes[ids]), places, "right")
        begins, counts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begins[words] = np.concatenate([[0], last[:-1]])[: len(last)] + glued
        counts[words] = last - begins[words]
        odd = np.zeros(len(starts), bool)
        at = place = 0
        for found in _OTHER_SPACE.finditer(text):
            place += len(text[at : found.start()].encode())
            at = found.start()
            odd[words[np.searchsorted(places, place, "right")]] = True
        parts = [ids]
        for i in np.flatnonzero(blank):
            begins[i] = sum(map(len, parts))
            parts.append(np.array(self.encoding.encode_ordinary(data[starts[i] : ends[i]].tobytes().decode()), np.int64))
            counts[i] = len(parts[-1])
        return np.concatenate(parts), begins, counts, odd
