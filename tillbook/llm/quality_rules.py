"""Rules that keep or drop a document: counted properties, and how much it resembles trusted text.

Everything is a column expression, so texts never leave the JVM. Resemblance is the log-likelihood ratio
of a document's hashed words and word pairs between two multinomials, one of trusted documents and one of
the whole corpus, divided by their number. The two tables have a fixed number of cells whatever the
corpus, and only their ratio is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word, and white space, for rules that count words.
WORD = r"[^ \t-\r]+"
_SYMBOLS = "#*$%&|<>"
#: For resemblance, letters and signs are separate tokens, so that odd punctuation shows.
_TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"


def quality_rules(
    documents: DataFrame, trusted: DataFrame, least_ratio: float = -0.25, cells: int = 1 << 12, least_words: int = 50
) -> DataFrame:
    """Add the counted properties, ``ratio`` and ``kept`` to every document; all columns else stay.

    ``trusted`` has the ids (``doc_id``) of documents known to be good. Added are ``n_words``;
    ``word_chars``, the characters of all words; ``n_symbols``, characters among # * $ % & | < >;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in runs of three
    that the text has more than once; ``base_failed``, for fewer than ``least_words`` words or more than half
    of them in such runs; ``ratio``, the mean log-likelihood ratio; and ``kept``, for texts that pass both.
    Input columns of these names are replaced. Null texts count as empty, and rows without an id are never
    trusted. Without any trusted document all ratios are 0, which passes.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = _ratio_table(documents, trusted, cells)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    counted = documents.withColumns({
        # Most texts have no symbol, and looking for one is cheaper than taking all out.
        "n_symbols": F.when(text.rlike(r"[#*$%&|<>]"), symbols).otherwise(0).cast("long"),
        "n_dup_lines": _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
        "_words": _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            _let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("repeated"),
        )),
        "ratio": _mean_ratio(text, ratios, cells),
    })
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumns({"n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"), "n_repeat_words": F.col("_words.repeated")})
        .drop("_words")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times, also inside functions of array elements."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur more than once."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return _let(placed, lambda p: F.aggregate(F.sort_array(_tied(p)), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), _add, lambda a: a["n"]))

    def _tied(placed: Column) -> Column:
        run = lambda i: F.get(placed, i)["run"]
        same = F.filter(
            F.sequence(F.lit(0), F.size(placed) - 1),
            lambda i: F.coalesce(run(i) == run(i - 1), F.lit(False)) | F.coalesce(run(i) == run(i + 1), F.lit(False)),
        )
        return F.transform(same, lambda i: F.get(placed, i)["at"])

    def _add(total: Column, at: Column) -> Column:
        return F.struct(at.alias("last"), (total["n"] + F.least(F.lit(3), at - total["last"])).alias("n"))

    # Most texts repeat nothing; only the others are sorted.
    return F.when(n >= 3, _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))).otherwise(0)


def _hashed_tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def _token_cell(token: Column, cells: int) -> Column:
    return F.pmod(token, F.lit(cells)).cast("int")


def _pair_cell(token: Column, following: Column, cells: int) -> Column:
    """The cell of a token and the next one; the last token of a text pairs with nothing."""
    return F.pmod(F.xxhash64(token, following), F.lit(cells)).cast("int")


def _mean_ratio(text: Column, ratios: Column, cells: int) -> Column:
    """The mean over all tokens and pairs of a text."""

    def mean(tokens: Column) -> Column:
        both = F.transform(tokens, lambda t, i: F.get(ratios, _token_cell(t, cells)) + F.get(ratios, _pair_cell(t, F.get(tokens, i + 1), cells)))
        return F.when(F.size(tokens) > 0, F.aggregate(both, F.lit(0.0), lambda total, x: total + x) / (2 * F.size(tokens))).otherwise(0.0)

    return _let(_hashed_tokens(text), mean)


def _ratio_table(documents: DataFrame, trusted: DataFrame, cells: int) -> Column:
    """Log-likelihood ratio of every cell between trusted documents and all, as a constant array."""
    good = trusted.select(F.col("doc_id").alias("good")).where("good is not null").distinct()
    found = _let(_hashed_tokens(F.coalesce("text", F.lit(""))), lambda h: F.concat(
        F.transform(h, lambda t: _token_cell(t, cells)), F.transform(h, lambda t, i: _pair_cell(t, F.get(h, i + 1), cells))
    ))
    rows = (
        documents.select("doc_id", "text")
        .join(good.hint("merge"), F.col("doc_id") == F.col("good"), "left")  # labels grow with the corpus
        .select(F.col("good").isNotNull().cast("long").alias("trusted"), F.explode(found).alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("n"), F.sum("trusted").alias("n_trusted"))
        .collect()  # one row per cell
    )
    counts = {row.cell: (row.n_trusted, row.n) for row in rows}
    n_trusted, n = (sum(count[i] for count in counts.values()) for i in (0, 1))
    ratios = [0.0] * cells
    if n_trusted:
        for cell in range(cells):
            own, every = counts.get(cell, (0, 0))
            ratios[cell] = log((own + 1) / (n_trusted + cells)) - log((every + 1) / (n + cells))
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
