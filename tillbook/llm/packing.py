"""Pack token ids of documents into matrices of fixed width, ready to train on.

Documents are tokenised and packed where they are read: every task packs a few million tokens at a
time by best-fit decreasing, so nothing is shuffled and a lost task is simply run again. Best fit
finds the fullest row that still has room in a segment tree over the free places of all open rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.bytesets import row_blocks
from tillbook.llm.tokens import encoder

_PACKED = (
    "n_rows int, width int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)
Batches = Iterator[pa.RecordBatch]


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, width: int = 2048, rows: int = 64, tokens_in_block: int = 1 << 22
) -> DataFrame:
    """Turn ``doc_id`` and ``text`` into matrices of token ids: up to ``rows`` rows of ``width`` ids each.

    ``vocabulary`` is a rank file, by default the multilingual one in the folder that TOKENIZER_DIR
    names; only the driver reads it. An end-of-text id follows every document. ``ids`` holds a matrix
    row after row, as little-endian 16-bit numbers, or 32-bit ones for a vocabulary beyond 65,536.

    A document longer than a row is cut into full rows and a rest, without loss. Its segments, like all
    others, lie end to end: segment i is ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` of the whole matrix,
    belongs to ``doc_ids[i]`` and starts at token ``doc_offsets[i]`` of that document. Positions start
    from 0 again at every place in ``position_resets``. Free places at the end of a row are filled with
    the end id and are a segment with a null document. Null and empty texts have no segment, a document
    without an id keeps a null id and a real offset, and a row that is there twice is packed twice.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return documents.select("doc_id", "text").mapInArrow(_pack(ranks, width, rows, tokens_in_block), _PACKED)


def _pack(ranks: bytes, width: int, rows: int, tokens_in_block: int) -> Callable[[Batches], Batches]:
    def pack(batches: Batches) -> Batches:
        encode = encoder(ranks)
        held: list[tuple] = []
        n_held = 0
        for batch in batches:
            for block in row_blocks(batch, "text", 2 << 20):
                ids, offsets = encode.encode(block.column(1))
                held.append((block.column(0), ids.astype("<u2" if encode.end < 1 << 16 else "<u4"), offsets))
                n_held += len(ids)
                if n_held >= tokens_in_block:
                    yield from _matrices(held, width, rows, encode.end)
                    held, n_held = [], 0
        if held:
            yield from _matrices(held, width, rows, encode.end)

    return pack


def _matrices(held: list[tuple], width: int, rows: int, end: int) -> Batches:
    """Pack one block of documents and lay out its rows as matrices."""
    documents = pa.concat_arrays([d for d, _, _ in held])
    sizes = np.concatenate([np.diff(offsets) for _, _, offsets in held])
    n_tokens = np.where(sizes > 0, sizes + 1, 0)
    ends = np.cumsum(n_tokens)
    stream = np.full(ends[-1] if len(ends) else 0, end, held[0][1].dtype)
    own = np.ones(len(stream), bool)
    own[ends[sizes > 0] - 1] = False
    stream[own] = np.concatenate([ids for _, ids, _ in held])

    n_pieces = -(-n_tokens // width)
    owner = np.repeat(np.arange(len(sizes)), n_pieces)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    lengths = np.minimum(width, n_tokens[owner] - part * width)
    starts = (ends - n_tokens)[owner] + part * width
    packed = best_fit_decreasing(lengths.tolist(), width)
    for at in range(0, len(packed), rows):
        chosen = packed[at : at + rows]
        matrix = np.full((len(chosen), width), end, stream.dtype)
        cuts, pieces = [0], []
        for row, members in enumerate(chosen):
            place = 0
            for piece in members:
                matrix[row, place : place + lengths[piece]] = stream[starts[piece] : starts[piece] + lengths[piece]]
                place += int(lengths[piece])
                cuts.append(row * width + place)
                pieces.append(piece)
            if place < width:
                cuts.append((row + 1) * width)
                pieces.append(-1)
        pieces = np.array(pieces)
        filler = pieces < 0
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(chosen)], pa.int32()),
                pa.array([width], pa.int32()),
                pa.array([matrix.tobytes()], pa.binary()),
                pa.array([cuts], pa.list_(pa.int32())),
                pa.array([cuts[:-1]], pa.list_(pa.int32())),
                _one_list(documents.take(pa.array(owner[pieces], mask=filler))),
                _one_list(pa.array(part[pieces] * width, mask=filler)),
            ],
            ["n_rows", "width", "ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"],
        )


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """Put each length, from the longest on, into the fullest row that has room for it.

    Returns the rows as lists of indices into ``lengths``, none of which may exceed ``width``.
    """
    leaves = 1 << width.bit_length()
    tree = [0] * (2 * leaves)  # the number of open rows below each node; leaf c has those with c free places
    open_rows: list[list[int]] = [[] for _ in range(width + 1)]
    packed: list[list[int]] = []

    def count(free: int, change: int) -> None:
        node = leaves + free
        while node:
            tree[node] += change
            node >>= 1

    def least_free(length: int) -> int:
        """The smallest free capacity of at least ``length`` that a row has, or -1."""
        node = leaves + length
        if tree[node]:
            return length
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return -1

    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        free = least_free(length)
        if free < 0:
            row, free = len(packed), width
            packed.append([])
        else:
            row = open_rows[free].pop()
            count(free, -1)
        packed[row].append(piece)
        if free > length:
            open_rows[free - length].append(row)
            count(free - length, 1)
    return packed


def unpack(matrix) -> dict[tuple, np.ndarray]:
    """The token ids of every segment of one packed row, by document id and offset."""
    ids = np.frombuffer(matrix.ids, "<u2" if len(matrix.ids) == 2 * matrix.n_rows * matrix.width else "<u4")
    cuts = matrix.cu_seqlens
    return {
        (doc, offset): ids[a:b]
        for doc, offset, a, b in zip(matrix.doc_ids, matrix.doc_offsets, cuts[:-1], cuts[1:], strict=True)
        if offset is not None
    }
