"""Ordered scans per key that stay parallel when one key holds most rows.

A window partitioned by a key puts the whole key in one task.  These helpers split each
key into buckets that grow with the order column (a day, a block of offsets), run the
window inside each (key, bucket), and carry what a bucket needs from earlier buckets
through a per-bucket summary, which is small: one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order`` within ``keys``.

    ``bucket`` must not decrease along ``order``.  The first row of a key gets null.
    """
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    order_struct = F.struct(*[F.col(c) for c in order])
    tails = (df.groupBy(*keys, bucket)
             .agg(F.max_by(F.col(value), order_struct).alias("_tail"))
             .withColumn("_carry", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(bucket)))
             .drop("_tail"))
    return (df.withColumn("_pos", F.row_number().over(w_in))
            .withColumn("_lag", F.lag(value).over(w_in))
            .join(tails, [*keys, bucket], "left")
            .withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_pos", "_lag", "_carry"))


def numbered_rows(df: DataFrame, keys: list[str], bucket: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the place of each row in ``order`` within ``keys``, from 1.

    ``bucket`` must not decrease along ``order``; each (keys, bucket) is numbered on its own and
    starts after the rows of earlier buckets.
    """
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_carry", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size"))
    return (df.withColumn("_in", F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order)))
            .join(sizes, [*keys, bucket])
            .withColumn(out, F.col("_in") + F.col("_carry")).drop("_in", "_carry"))


def running_max_before(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows (by ``order``) of the same keys."""
    w_in = (Window.partitionBy(*keys, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
              .withColumn("_carry", F.max("_bmax").over(w_b))
              .drop("_bmax"))
    return (df.withColumn("_in", F.max(value).over(w_in))
            .join(blocks, [*keys, bucket], "left")
            .withColumn(out, F.greatest("_in", "_carry"))
            .drop("_in", "_carry"))


def sessionize(df: DataFrame, keys: list[str], bucket: str, order: list[str], ts: str,
               gap_seconds: int, out: str) -> DataFrame:
    """Add ``out``: the 1-based session number of each row within ``keys``.

    A row starts a session when it is the key's first or comes more than
    ``gap_seconds`` after the previous row.  One window pass per (keys, bucket) finds
    the starts after each bucket's first row; a per-bucket summary (first and last
    time, starts inside) decides each bucket's first row and carries the count of
    earlier starts.  ``bucket`` must not decrease along ``order`` (a day of ``ts``).
    """
    gap = F.expr(f"INTERVAL '{gap_seconds}' SECOND")
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = (df.withColumn("_pos", F.row_number().over(w_in))
            .withColumn("_lag", F.lag(ts).over(w_in))
            .withColumn("_gap_start", ((F.col("_pos") > 1)
                                       & ((F.col(ts) - F.col("_lag")) > gap)).cast("int"))
            .withColumn("_in", F.sum("_gap_start").over(
                w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    buckets = (rows.groupBy(*keys, bucket).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_gap_start").alias("_n_in"))
        .withColumn("_prev_last", F.lag("_last").over(w_b))
        .withColumn("_first_start", (F.col("_prev_last").isNull()
                                     | ((F.col("_first") - F.col("_prev_last")) > gap)).cast("int"))
        .withColumn("_carry", F.coalesce(F.sum(F.col("_n_in") + F.col("_first_start")).over(
            w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(*keys, bucket, "_carry", "_first_start"))
    return (rows.join(buckets, [*keys, bucket], "inner")
            .withColumn(out, (F.col("_carry") + F.col("_first_start") + F.col("_in")).cast("bigint"))
            .drop("_pos", "_lag", "_gap_start", "_in", "_carry", "_first_start"))
