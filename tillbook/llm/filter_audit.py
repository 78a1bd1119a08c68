"""How filters of documents interact: what each removes, in any order, and what it costs in good documents.

Every filter has a table of the documents that fail it. What a filter removes after others is its table
without the rows that also stand in one of theirs (a left-anti join); what it finds already removed is the
rows that do (a left-semi join). Both joins carry all sets of earlier filters at once, as bits, so the
number of joins does not depend on the number of orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillbook.session import checkpointed

_COUNTS = ["removed", "redundant", "good_lost", "toxic_lost"]


def text_filters(
    least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3, signs: str = "#$%&*|"
) -> dict[str, Column]:
    """Conditions under which the text of a document fails, by the letter of the filter.

    A: too few words; B: too small a share of distinct words; C: too many capitals A-Z for its code points;
    D: any of some signs. Words are separated by white space and compared exactly. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    found = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    words = F.transform(F.array(found), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return {
        "A": words["n"] < least_words,
        "B": 100 * words["distinct"] < distinct_percent * words["n"],
        "C": 100 * capitals > capital_percent * F.length(text),
        "D": F.length(F.translate(text, signs, "")) < F.length(text),
    }


def audit_filters(
    documents: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str | None = None, part: str = "lang"
) -> DataFrame:
    """What every filter does at every place of every order, for each part of the documents.

    ``filters`` maps single letters to conditions under which a row of ``documents`` fails. With ``copies``, a
    further filter of that letter removes texts that a smaller ``doc_id`` has too, anywhere in the table.
    ``part`` names the column whose values are audited apart; null counts as an empty string.

    One row per ``part``, ``filter_order`` (all letters, applied left to right) and ``step`` (from 1), zeros
    included. ``kept`` documents pass this step and all before; ``removed`` ones fail here first; ``redundant``
    ones fail here but were removed before. ``unique_fails`` counts those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` removed ones that ``labels`` marks with quality or toxic 1, and ``shapley``
    is the sum of what the filter removes over all orders.

    Every row of ``documents`` counts, repeated ones too. A row without a ``doc_id`` has no labels and is never a
    copy. Of several labels of one document, any mark counts. A null condition is no failure. Long texts are
    judged whole. Without rows the result is empty.
    """
    letters = [*filters, *([copies] if copies else [])]
    failed, n_rows = _failing_rows(documents, labels, filters, copies, part)
    removals = _removals(failed, letters).transform(checkpointed)

    steps = F.array(*[
        F.struct(
            F.lit("".join(order)).alias("filter_order"),
            F.lit(at + 1).alias("step"),
            F.lit(1 << letters.index(letter)).alias("filter"),
            F.lit(sum(1 << letters.index(x) for x in order[:at])).alias("earlier"),
        )
        for order in permutations(letters)
        for at, letter in enumerate(order)
    ])
    before = F.bit_count("earlier")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(letters) - 1 - k)) for k in range(len(letters))]), before + 1)
    of_filter = removals.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders).alias("shapley"),
        F.sum(F.when(before == len(letters) - 1, F.col("removed"))).alias("unique_fails"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (
        n_rows.select("part", "n_rows", F.inline(steps))
        .join(removals, ["part", "filter", "earlier"], "left")
        .join(of_filter, ["part", "filter"], "left")
        .fillna(0)
        .withColumn("kept", F.col("n_rows") - F.sum("removed").over(so_far))
        .select(
            "part", "filter_order", "step",
            *[F.col(c).cast("long").alias(c) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")],
        )
    )


def _failing_rows(
    documents: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str | None, part: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """A table of failing rows for each filter, and the number of rows of each part.

    The texts are read once. A number given to each row stands for it from then on.
    """
    judged = documents.select(
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        "doc_id",
        *[F.coalesce(condition, F.lit(False)).alias(f"fails_{letter}") for letter, condition in filters.items()],
        *([F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")] if copies else []),
        F.monotonically_increasing_id().alias("row"),
    ).transform(checkpointed)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    failed = {letter: judged.where(f"fails_{letter}") for letter in filters}
    if copies:
        known = judged.where("doc_id is not null")
        firsts = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        failed[copies] = known.join(firsts, ["digest", "doc_id"], "left_anti")
    return {
        letter: rows.select("doc_id", "row", "part").join(marks, "doc_id", "left").drop("doc_id").transform(checkpointed)
        for letter, rows in failed.items()
    }, judged.groupBy("part").agg(F.count("*").alias("n_rows"))


def _removals(failed: dict[str, DataFrame], letters: list[str]) -> DataFrame:
    """Counts by part, filter and set of earlier filters, without rows of zeros; filters are bits, sets their sums."""
    tables = [failed[letter].withColumn("filter", F.lit(1 << i)) for i, letter in enumerate(letters)]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    # Dealt once by row, so that the joins below find both sides in place.
    rows = rows.repartition("row")
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1)), lambda earlier: earlier.bitwiseAND(F.col("filter")) == 0)
    after = rows.withColumn("earlier", F.explode(sets))
    others = rows.select(F.col("row").alias("other_row"), F.col("filter").alias("other"))
    fails_earlier = (F.col("row") == F.col("other_row")) & (F.col("earlier").bitwiseAND(F.col("other")) != 0)
    key = ["part", "filter", "earlier"]
    removed = after.join(others, fails_earlier, "left_anti").groupBy(*key).agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )
    redundant = after.join(others, fails_earlier, "left_semi").groupBy(*key).agg(F.count("*").alias("redundant"))
    return removed.join(redundant, key, "full").fillna(0, _COUNTS)
