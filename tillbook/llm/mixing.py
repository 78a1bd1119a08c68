"""Mix sources by temperature: weights from exponentiated token shares, realised document by document.

A source with share q of all tokens gets a weight in proportion to q ** exponent. Exponent 1 keeps
the corpus as it is, 0 gives all sources the same weight. The exponent is found by bisection, so
that the mixture has a wanted entropy or repeats no source more often than a limit.

Each source is then read in whole passes and one partial pass. A pass goes through the source's
blocks in an order of its own; the partial one stops where the source's token budget is used up.
Blocks are hashed from ids, so a document finds its place from its own row and one row per source:
nothing but sums by block is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook.session import checkpointed

#: Every job of the search tries this many exponents, so it halves the interval four times.
_TRIED = 15


def mix_sources(
    documents: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    blocks: int = 4096,
    seed: int = 0,
    broadcast_sources: int = 100_000,
) -> DataFrame:
    """Repeat documents so that every source has its weight: one row per copy.

    Needs ``doc_id``, ``text`` and ``source``. Adds ``n_tokens`` (words), ``epoch`` (the pass over
    the source, from 0) and ``position`` (0 to 1; reading all rows in this order has the same
    mixture throughout); input columns with these names are replaced.

    ``max_repeats`` bounds the passes over any source and ``entropy`` is the wanted entropy of the
    weights in nats; given both, the bound wins. ``budget`` is the number of tokens to return; by
    default it is the least with which every document appears, so no text is lost. A null source
    is a source of its own, and one without any word is passed through once. ``blocks`` sets how
    finely a source is cut; one block of it is sorted in one task. Up to ``broadcast_sources`` sources,
    the plan of a few numbers for each is broadcast; a longer plan is joined by source and block. The
    rows are the same.
    """
    own = [c for c in documents.columns if c not in ("n_tokens", "epoch", "position")]
    cut = documents.select(*[F.col(f"`{c}`") for c in own]).withColumns({
        "n_tokens": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long"),
        "block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)),
    })
    sums = cut.groupBy("source", "block").agg(F.sum("n_tokens").alias("n_tokens")).transform(checkpointed)
    repeats = source_repeats(sums, max_repeats, entropy, budget).transform(checkpointed)
    is_small = repeats.count() <= broadcast_sources
    plan = _last_pass(cut, sums, repeats, seed, is_small)
    block_at, document_at = _fraction(seed, "source", "epoch", "block"), _fraction(seed, "doc_id", "epoch")
    return (
        _with_plan(cut, plan, None if is_small else sums)
        .fillna({"repeats": 1.0, "whole": 1})
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
        .where((F.col("epoch") < F.col("whole")) | _taken(block_at, document_at))
        .withColumn("position", F.least((F.col("epoch") + block_at + document_at / blocks) / F.col("repeats"), F.lit(1.0)))
        .select(*[F.col(f"`{c}`") for c in own], "n_tokens", "epoch", "position")
    )


def source_repeats(
    sums: DataFrame, max_repeats: float | None = None, entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """How often each source with any token is read: columns source, n_tokens, weight and repeats."""
    totals = sums.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0")
    corpus = totals.agg(F.sum("n_tokens")).first()[0] or 1
    totals = totals.withColumn("share", F.col("n_tokens") / corpus).transform(checkpointed)
    exponent = 0.0
    if entropy is not None:
        exponent = _least_exponent(totals, budget, corpus, lambda found, _: found <= entropy, 8.0)
    if max_repeats is not None:
        exponent = max(exponent, _least_exponent(totals, budget, corpus, lambda _, most: most <= max_repeats, 1.0))
    _, _, scale, norm = _mixture(totals, [exponent], budget, corpus)[0]
    return totals.select(
        "source",
        "n_tokens",
        (F.pow("share", F.lit(exponent)) / norm).alias("weight"),
        (F.pow("share", F.lit(exponent - 1)) * scale).alias("repeats"),
    )


def _mixture(totals: DataFrame, exponents: list[float], budget: int | None, corpus: int) -> list[tuple]:
    """For each exponent: entropy, passes over the most repeated source, scale of passes, sum of powers."""
    q = F.col("share")
    row = totals.agg(*[
        F.struct(
            F.sum(F.pow(q, F.lit(a))), F.sum(F.pow(q, F.lit(a)) * F.log(q)),
            F.min(F.pow(q, F.lit(a - 1))), F.max(F.pow(q, F.lit(a - 1))),
        ).alias(f"e{i}")
        for i, a in enumerate(exponents)
    ]).first()
    out = []
    for a, (norm, logs, least, most) in zip(exponents, row, strict=True):
        if not norm:
            out.append((0.0, 0.0, 1.0, 1.0))
            continue
        scale = 1 / least if budget is None else budget / corpus / norm
        out.append((math.log(norm) - a * logs / norm, most * scale, scale, norm))
    return out


def _least_exponent(totals: DataFrame, budget: int | None, corpus: int, meets: Callable[[float, float], bool], high: float) -> float:
    """Bisect for the smallest exponent whose entropy and repeats meet a condition; ``high`` if none does."""
    low = 0.0
    for _ in range(8):
        tried = [low + (high - low) * i / (_TRIED + 1) for i in range(_TRIED + 1)]
        good = [meets(found, most) for found, most, *_ in _mixture(totals, tried, budget, corpus)]
        if good[0]:
            return tried[0]
        first = good.index(True) if True in good else len(tried)
        low, high = tried[first - 1], tried[first] if first < len(tried) else high
    return high


def _fraction(seed: int, *columns: str) -> Column:
    """A hash of some columns, spread evenly from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), *columns), 11) / float(1 << 53)


def _taken(block_at: Column, document_at: Column) -> Column:
    """Whether the last pass, which a source reads in part, comes to a document."""
    return (block_at < F.col("until_block")) | (
        (block_at == F.col("until_block")) & (document_at < F.col("until_document"))
    )


def _with_plan(table: DataFrame, plan: DataFrame, sums: DataFrame | None) -> DataFrame:
    """Add the plan of its source, if it has one, to every row.

    The plan is broadcast, or, given the ``sums`` by source and block, first dealt to all blocks, so
    that the rows of a large source are joined by many tasks.
    """
    plan = plan.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    if sums is None:
        return table.join(F.broadcast(plan), same, "left").drop("of")
    by_block = sums.select("source", F.col("block").alias("of_block")).join(plan, same).drop("source")
    return table.join(by_block, same & (F.col("block") == F.col("of_block")), "left").drop("of", "of_block")


def _last_pass(cut: DataFrame, sums: DataFrame, repeats: DataFrame, seed: int, is_small: bool) -> DataFrame:
    """One row per source: its whole passes, and the block and document before which the last one stops."""
    planned = repeats.withColumn("whole", F.floor(F.col("repeats") + 1e-9).cast("int")).select(
        "source", "repeats", "whole", ((F.col("repeats") - F.col("whole")) * F.col("n_tokens")).alias("left")
    )

    def stop(pieces: DataFrame, at: str) -> DataFrame:
        """The first piece, by its place in the pass, that would exceed what is left."""
        before = F.sum("n_tokens").over(Window.partitionBy("source").orderBy(at)) - F.col("n_tokens")
        over = pieces.withColumn("before", before).where(F.col("before") + F.col("n_tokens") > F.col("left"))
        return over.groupBy("source").agg(F.min(F.struct(at, (F.col("left") - F.col("before")).alias("left"))).alias("stop"))

    def of_source(table: DataFrame, other: DataFrame) -> DataFrame:
        """Join two tables with at most one row per source and block."""
        return table.join(other.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    in_order = of_source(sums, planned).withColumn("epoch", F.col("whole")).withColumn("at", _fraction(seed, "source", "epoch", "block"))
    blocks = stop(in_order, "at").select("source", F.col("stop.at").alias("until_block"), F.col("stop.left").alias("left"))
    split = _with_plan(
        cut.select("doc_id", "source", "block", "n_tokens"), of_source(planned.drop("left"), blocks), None if is_small else sums
    ).withColumn("epoch", F.col("whole")).where(_fraction(seed, "source", "epoch", "block") == F.col("until_block"))
    documents = stop(split.withColumn("at", _fraction(seed, "doc_id", "epoch")), "at").select(
        "source", F.col("stop.at").alias("until_document")
    )
    plan = of_source(planned.drop("left"), blocks.drop("left"))
    return plan.join(documents.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
