"""Near copies of documents: sketches find candidates, full word-shingle sets decide.

Documents with equal shingle sets are one class from the start. Classes whose sketches agree in
a band are candidates, and candidates that hang together form a family. A family's texts meet in
blocks of bounded size, where the exact overlap of every two sets is one matrix product, and only
a spanning set of links leaves a block. So a group of copies of any size costs one row per copy
and band, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytesets import row_blocks, texts_of, whole_groups
from tillbook.llm.connected import components
from tillbook.llm.sketches import Sets, band_keys, set_identity, shared_members, shingle_sets, similarity_sketches
from tillbook.session import checkpointed

_BLOCK = 2 << 20
_CLASS = ["set_a", "set_b", "n_shingles"]
Batches = Iterator[pa.RecordBatch]


def near_copies(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    bands: int = 48,
    rows: int = 7,
    shingles_in_block: int = 1 << 20,
) -> DataFrame:
    """Group documents whose sets of word shingles are similar: one row per row of ``documents``.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles``, ``component_id`` and
    ``kept``. Two documents are linked if their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the document that has
    it. Null, empty and blank texts are linked with nothing. Rows that share an id are one
    document. A row without an id belongs to the component of documents with the same shingles,
    and is kept if there are none.

    A pair at the limit of 80 percent is missed by all 48 bands once in 80,000 times; more bands
    or fewer rows miss less and compare more.
    """
    signed = (
        documents.select("doc_id", "text")
        .mapInArrow(
            _sign(words, bands, rows),
            "doc_id long, set_a long, set_b long, n_shingles long, bands array<long>",
        )
        .transform(checkpointed)
    )
    classes = signed.where("n_shingles > 0").groupBy(*_CLASS).agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")
    ).where("node is not null")
    links = _links(_families(classes), documents, words, percent, shingles_in_block)
    found = classes.drop("bands").join(components(links), "node", "left").select(
        *_CLASS, F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("bands").join(found, _CLASS, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def _families(classes: DataFrame) -> DataFrame:
    """Classes that agree in a band, or hang together by such agreements: node and family."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = components(banded.join(first, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    sized = classes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    return candidates.select("node", F.col("component").alias("family")).join(sized, "node")


def _links(families: DataFrame, documents: DataFrame, words: int, percent: int, shingles_in_block: int) -> DataFrame:
    """Compare all members of each family, two parts of it at a time."""
    parts = families.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / shingles_in_block, F.count("*") / 1024)).alias("n_parts")
    )
    placed = families.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))
    texts = (
        documents.select("doc_id", "text")
        .join(placed, F.col("doc_id") == F.col("node"))
        .dropDuplicates(["doc_id", "text"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
        .select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id", "text")
    )
    return (
        texts.repartition("family", "i", "j")
        .sortWithinPartitions("family", "i", "j")
        .mapInArrow(_compare(words, percent), "a long, b long")
    )


def _sign(words: int, bands: int, rows: int) -> Callable[[Batches], Batches]:
    """Shingle count, identity and sketch bands of every text."""

    def sign(batches: Batches) -> Batches:
        for batch in batches:
            for block in row_blocks(batch, "text", _BLOCK):
                sets = shingle_sets(texts_of(block.column(1)), words)
                keys = band_keys(similarity_sketches(sets, bands * rows), rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(0),
                        pa.array(set_identity(sets, 1).view(np.int64)),
                        pa.array(set_identity(sets, 2).view(np.int64)),
                        pa.array(np.diff(sets.offsets)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))
                        ),
                    ],
                    [*("doc_id", "set_a", "set_b", "n_shingles", "bands")],
                )

    return sign


def _compare(words: int, percent: int) -> Callable[[Batches], Batches]:
    """Link every text of a group to the least id that it reaches within the group."""

    def compare(batches: Batches) -> Batches:
        for table, ends in whole_groups(batches, 3, _BLOCK):
            ids = table.column(3).to_numpy()
            sets = shingle_sets(texts_of(table.column(4)), words)
            a, b = [], []
            for first, last in zip([0, *ends[:-1]], ends, strict=True):
                offsets = sets.offsets[first : last + 1]
                group = Sets(sets.members[offsets[0] : offsets[-1]], offsets - offsets[0])
                a.append(ids[first:last])
                b.append(_least_linked(group, ids[first:last], percent))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return compare


def _least_linked(sets: Sets, ids: np.ndarray, percent: int) -> np.ndarray:
    shared = shared_members(sets)
    sizes = np.diff(sets.offsets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    linked &= shared > 0
    least = np.empty_like(ids)
    waiting = np.ones(len(ids), bool)
    while waiting.any():
        reached = np.zeros(len(ids), bool)
        edge = np.array([np.argmax(waiting)])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
        least[reached] = ids[reached].min()
        waiting &= ~reached
    return least
