"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is a normal distribution of a few transformed statistics. The
score of a text compares its log densities under both. Means and covariances come from sums over
all labelled rows, so training reads the corpus once and sends the driver two small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytesets import row_blocks, texts_of, words_of
from tillbook.llm.sketches import shingle_sets

STATISTICS = ["symbols", "capitals", "digits", "exclamations", "repeated_pairs", "word_length", "words"]

_SYMBOLS, _CAPITALS, _DIGITS, _EXCLAMATIONS = 1, 2, 3, 4
_KIND = np.zeros(256, np.int64)
_KIND[list(b"#*$%&|<>~^=+_{}[]\\@")] = _SYMBOLS
_KIND[list(range(65, 91))] = _CAPITALS
_KIND[list(range(48, 58))] = _DIGITS
_KIND[ord("!")] = _EXCLAMATIONS
#: Bytes, and word pairs, that a text is taken to have besides its own: shares in short texts vary less.
_PRIOR_BYTES, _PRIOR_PAIRS = 100, 20


def text_statistics(text: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are arcsine transformed, sizes logarithms."""
    out = [np.zeros((0, len(STATISTICS)))]
    for block in row_blocks(pa.RecordBatch.from_arrays([text], ["text"]), "text", 2 << 20):
        texts = texts_of(block.column(0))
        sizes = np.diff(texts.offsets)
        owner = np.repeat(np.arange(len(texts)) * 5, sizes)
        kinds = np.bincount(owner + _KIND[texts.data], minlength=5 * len(texts)).reshape(-1, 5)
        words = words_of(texts)
        n_words = np.diff(words.first)
        letters = np.bincount(words.texts(), words.ends - words.starts, len(texts))
        pairs = np.maximum(n_words - 1, 0)
        repeated = np.maximum(pairs - np.diff(shingle_sets(texts, 2).offsets), 0)
        shares = np.column_stack([kinds[:, 1:] / (sizes + _PRIOR_BYTES)[:, None], repeated / (pairs + _PRIOR_PAIRS)])
        out.append(np.column_stack([np.arcsin(np.sqrt(shares)), np.log((letters + 50) / (n_words + 10)), np.log(n_words + 10)]))
    return np.concatenate(out)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log normalisers of the classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 where both classes are equally likely.

        The log density difference is divided by the number of statistics, which depend on each
        other: undivided, nearly every score would round to 0 or 1.
        """
        logs = [
            offset - 0.5 * np.square((statistics - mean) @ whiten.T).sum(axis=1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / statistics.shape[1], -700, 700)))

    def score(self, text: Column) -> Column:
        """The score of a text column; a null text counts as an empty one."""

        def score(text: pa.Array) -> pa.Array:
            return pa.array(self.scores(text_statistics(text)))

        return F.arrow_udf(score, "double")(text)


def fit(labelled: DataFrame, own: float = 0.9, spread: float = 0.02) -> Discriminant:
    """Learn from the columns ``text`` statistics (an array named ``statistics``) and ``label``, 0 or 1.

    A class covariance is ``own`` parts its own and the rest the pooled one, with ``spread`` of the
    pooled variances added to the diagonal. Rows with another label or none are passed over. With
    no rows of a class, that class gets the moments of all rows, so only the prior tells them apart.
    """
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    sums = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(a) for a in x]).alias("x"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(n) for j in range(n)]).alias("xx"),
    )
    counts, first, second = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for row in sums.collect():
        counts[row.label], first[row.label] = row.n, row.x
        second[row.label] = np.reshape(row.xx, (n, n))
    everything = max(counts.sum(), 1)
    mean = first.sum(axis=0) / everything
    pooled = second.sum(axis=0) / everything - np.outer(mean, mean) + 1e-6 * np.eye(n)
    means, whiten, offsets = [], [], []
    for k in (0, 1):
        if counts[k]:
            means.append(first[k] / counts[k])
            covariance = own * (second[k] / counts[k] - np.outer(means[k], means[k])) + (1 - own) * pooled
        else:
            means.append(mean)
            covariance = pooled
        factor = np.linalg.cholesky(covariance + spread * np.diag(np.diag(pooled)))
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log((counts[k] + 1) / (everything + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(offsets))


def part_of(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """A fixed part of the documents by id, to hold some out; null without an id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: int = 0) -> Discriminant:
    """Learn ``labels.quality`` from all labelled documents outside one fifth of the ids."""
    statistics = F.arrow_udf(
        lambda text: pa.array(list(text_statistics(text)), pa.list_(pa.float64())), "array<double>"
    )
    known = documents.where(part_of() != held_out).select("doc_id", statistics("text").alias("statistics"))
    return fit(known.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, held_out: int = 0) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` (1 from the threshold on) to every document.

    Needs ``doc_id`` and ``text``; input columns with these three names are replaced. Documents
    without an id or a label are scored like all others and count as held out from training.
    """
    scored = documents.withColumns({
        "held_out": F.coalesce(part_of() == held_out, F.lit(True)),
        "score": fit_quality(documents, labels, held_out).score(F.col("text")),
    })
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
