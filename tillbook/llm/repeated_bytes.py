"""Find and remove long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes belongs to the smallest hash of the short grams inside it.
Equal windows have equal smallest grams, so neighbouring windows with the same smallest gram
travel together as one piece, and only pieces that share it with another piece can repeat.
Those pieces meet by gram; a two-stage suffix sort of their bytes puts equal windows next to
each other, and the common prefixes of neighbours tell which ones repeat. The comparison is
exact: hashes only choose which bytes are compared.

A piece that many texts share is sorted once, with its number of occurrences. A gram with very
many different pieces is sorted in parts, which then exchange one fingerprint per distinct
window. So neither copies of a document nor a passage in a third of all documents gathers in
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.bytesets import SubstringHashes, row_blocks, texts_of, whole_groups
from tillbook.llm.suffix_sort import equal_windows
from tillbook.session import checkpointed

_BLOCK = 2 << 20
_PIECES = "gram long, piece long, text_id long, n_bytes long, start long, n_windows long, loops boolean"
_SPANS = "array<struct<first:long,last:long>>"
_ADDED = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")),
    T.StructField("kept", T.BinaryType()),
])


def remove_repeats(
    documents: DataFrame, length: int = 200, text: str = "text", pieces_in_part: int = 2048
) -> DataFrame:
    """Replace every text by what is left after all bytes covered by a repeated string are removed.

    A string of ``length`` bytes repeats if it also starts anywhere else in the corpus, the same
    text included; all its occurrences go. Every row counts as a document of its own, so a row
    that is there twice is a repeat. Null and empty texts have nothing to remove. The columns
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left,
    which may cut a character) replace the text and any input columns of these names; the other
    columns stay as they are.
    """
    others = [c for c in documents.columns if c not in (text, *_ADDED.fieldNames())]
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).withColumns({"text_id": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long")})
    spans = repeated_spans(marked.select("text_id", "n_bytes", "text"), length, pieces_in_part)
    joined = marked.join(spans, ["text_id", "n_bytes"], "left").select("row", "text", "spans")
    cut = joined.mapInArrow(_remove, T.StructType([joined.schema["row"], *_ADDED]))
    return cut.select("row.*", *_ADDED.fieldNames())


def repeated_spans(texts: DataFrame, length: int, pieces_in_part: int = 2048) -> DataFrame:
    """Byte ranges [first, last) that repeated strings cover, for every text that has any.

    Takes text_id, n_bytes and text, and returns text_id, n_bytes and spans, which may overlap.
    """
    gram = max(1, min(64, length // 3))
    pieces = texts.mapInArrow(_cut_pieces(length, gram), _PIECES)
    # A piece repeats windows of its own only if it loops: its gram occurs in it again.
    shared = (
        pieces.groupBy("gram")
        .agg(F.count("*").alias("n"), F.max("loops").alias("loops"))
        .where((F.col("n") > 1) | F.col("loops"))
        .select("gram")
    )
    met = pieces.join(shared, "gram", "left_semi").transform(checkpointed)

    kinds = met.groupBy("gram", "piece", "n_windows").agg(
        F.count("*").alias("n"), F.max("loops").alias("loops"), F.min(F.struct("text_id", "n_bytes", "start")).alias("at")
    )
    groups = kinds.groupBy("gram").agg(F.count("*").alias("n_kinds"))
    kinds = kinds.join(groups, "gram")
    alone = (F.col("n_kinds") == 1) & ~F.col("loops")
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("n_windows").alias("last"))
    same = kinds.where(alone & (F.col("n") > 1)).select("gram", "piece", F.array(whole).alias("spans"))
    compared = _compare(kinds.where(~alone), texts, length, pieces_in_part).transform(checkpointed)
    found = same.unionByName(compared.select("gram", "piece", "spans")).unionByName(_across_parts(compared))
    return (
        met.join(found, ["gram", "piece"])
        .select("text_id", "n_bytes", "start", F.explode("spans").alias("span"))
        .select(
            "text_id",
            "n_bytes",
            (F.col("start") + F.col("span.first")).alias("first"),
            (F.col("start") + F.col("span.last") + length - 1).alias("last"),
        )
        .distinct()
        .groupBy("text_id", "n_bytes")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )


def _compare(kinds: DataFrame, texts: DataFrame, length: int, pieces_in_part: int) -> DataFrame:
    """Sort the bytes of different pieces that share a gram, and mark the windows that repeat."""
    wanted = kinds.select(
        "gram", "piece", "n", "n_windows", "at.*",
        F.ceil(F.col("n_kinds") / pieces_in_part).alias("n_parts"),
    ).withColumn("part", F.pmod("piece", "n_parts"))
    one_of_each = texts.dropDuplicates(["text_id", "n_bytes"])
    cut = wanted.join(one_of_each, ["text_id", "n_bytes"]).select(
        "gram", "part", "piece", "n", "n_windows", (F.col("n_parts") > 1).alias("open"),
        F.substring(
            F.col("text").cast("binary"), F.col("start") + 1, F.col("n_windows") + length - 1
        ).alias("bytes"),
    )
    return (
        cut.repartition("gram", "part")
        .sortWithinPartitions("gram", "part")
        .mapInArrow(
            _sort_pieces(length),
            f"gram long, piece long, spans {_SPANS}, unique array<struct<at:long,window:long>>",
        )
    )


def _across_parts(compared: DataFrame) -> DataFrame:
    """Windows that repeat between the parts of a gram that was sorted in several."""
    windows = compared.select("gram", "piece", F.explode("unique").alias("u")).select("gram", "piece", "u.*")
    repeated = windows.groupBy("gram", "window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(repeated, ["gram", "window"], "left_semi").groupBy("gram", "piece").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("last"))).alias("spans")
    )


Batches = Iterator[pa.RecordBatch]


def _cut_pieces(length: int, gram: int) -> Callable[[Batches], Batches]:
    """Cut texts into maximal runs of windows with the same smallest gram hash."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                texts = texts_of(block.column(2))
                if len(texts.data) < length:
                    continue
                hashes = SubstringHashes(texts.data)
                grams, width = hashes.windows(gram), length - gram + 1
                least = _sliding_min(grams, width)
                loops = np.concatenate([[0], np.cumsum(_holds_least_twice(grams, least, width))])
                inside = np.zeros(len(least) + 1, bool)  # windows that end in their own text
                for first, last in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
                    inside[first : max(first, last - length + 1)] = True
                inside = inside[:-1]
                change = np.ones(len(least) + 1, bool)
                change[1:-1] = (least[1:] != least[:-1]) | ~inside[:-1]
                change[texts.offsets[:-1][texts.offsets[:-1] < len(least)]] = True
                starts = np.flatnonzero(change[:-1] & inside)
                ends = np.flatnonzero((change[1:] | ~np.append(inside[1:], False)) & inside) + 1
                row = np.searchsorted(texts.offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least[starts].view(np.int64)),
                        pa.array(hashes.of(starts, ends + length - 1).view(np.int64)),
                        block.column(0).take(pa.array(row)),
                        block.column(1).take(pa.array(row)),
                        pa.array(starts - texts.offsets[row]),
                        pa.array(ends - starts),
                        pa.array(loops[ends] > loops[starts]),
                    ],
                    ["gram", "piece", "text_id", "n_bytes", "start", "n_windows", "loops"],
                )

    return cut


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def _holds_least_twice(grams: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Windows after which the smallest gram may come again in the same piece; none such is left out.

    That is so where a window holds it twice, and where it comes again just as the last window with
    the one before ends: the next window has the same smallest gram.

    A gram is the smallest of some window if it equals the greatest minimum of the windows around it.
    Between two equal ones in a window no other such gram lies.
    """
    none = np.zeros(width - 1, np.uint64)
    greatest = ~_sliding_min(~np.concatenate([none, least, none]), width)
    at = np.flatnonzero(greatest == grams)
    twice = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= width))
    edges = np.zeros(len(least) + 1, np.int64)
    np.add.at(edges, np.maximum(np.minimum(at[twice + 1] - width + 1, at[twice]), 0), 1)
    np.add.at(edges, np.minimum(at[twice] + 1, len(least)), -1)
    return np.cumsum(edges[:-1]) > 0


def _sort_pieces(length: int) -> Callable[[Batches], Batches]:
    """Sort the bytes of whole groups, about a block at a time."""

    def sort(batches: Batches) -> Batches:
        for table, _ in whole_groups(batches, 2, _BLOCK // 2):
            yield _marked(table, length)

    return sort


def _marked(pieces: pa.Table, length: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(pieces.column(6).to_pylist()), np.uint8)
    n_windows = pieces.column(4).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(n_windows + length - 1)])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[offsets[:-1]] = 1
    edges[offsets[:-1] + n_windows] = -1
    starts = np.cumsum(edges[:-1]).astype(bool)
    window = equal_windows(data, starts, length)

    copies = np.bincount(window[starts])
    repeated = np.zeros(len(data) + 1, bool)
    repeated[:-1][starts] = copies[window[starts]] > 1
    for piece in np.flatnonzero(pieces.column(3).to_numpy() > 1):
        repeated[offsets[piece] : offsets[piece] + n_windows[piece]] = True
    turns = np.flatnonzero(np.diff(repeated, prepend=False))
    first, last = turns[::2], turns[1::2]
    spans = _lists(offsets, first, {"first": first, "last": last})

    # One window of each kind speaks for this part of its gram.
    opened = np.repeat(pieces.column(5).to_numpy(zero_copy_only=False), n_windows)
    places = np.flatnonzero(starts)[opened]
    places = places[np.unique(window[places], return_index=True)[1]]
    places.sort()
    marks = SubstringHashes(data).of(places, places + length) if len(places) else np.zeros(0, np.uint64)
    unique = _lists(offsets, places, {"at": places}, {"window": marks.view(np.int64)})
    return pa.RecordBatch.from_arrays(
        [pieces.column(0).combine_chunks(), pieces.column(2).combine_chunks(), spans, unique],
        ["gram", "piece", "spans", "unique"],
    )


def _lists(offsets: np.ndarray, places: np.ndarray, positions: dict, values: dict | None = None) -> pa.ListArray:
    """For each piece the structs that lie in it; positions count from the start of the piece."""
    bounds = np.searchsorted(places, offsets)
    start = np.repeat(offsets[:-1], np.diff(bounds))
    fields = {k: pa.array(v - start) for k, v in positions.items()} | {k: pa.array(v) for k, v in (values or {}).items()}
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _remove(batches: Batches) -> Batches:
    """Cut the union of its spans out of every text."""
    for batch in batches:
        counts, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_buffer().to_pybytes()
            parts, at, removed, runs = [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                if first > at or not runs:
                    parts.append(data[at:first])
                    runs += 1
                    removed += last - first
                    at = last
                elif last > at:
                    removed += last - at
                    at = last
            parts.append(data[at:])
            counts.append((len(data), removed, runs))
            kept.append(b"".join(parts))
        numbers = np.array(counts, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(numbers[:, i]) for i in range(3)), pa.array(kept, pa.binary())],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def content_digest(kept: DataFrame) -> DataFrame:
    """Sizes of what was removed from each document, and a digest of what is left."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
