"""Keyed tables kept current by appending versions, for sinks without MERGE support.

A keyed table is a Parquet folder partitioned by ``_version``.  Each write appends the
changed rows of one batch under a new (or, on retry, the same) version; the current
view keeps, per key, the row of the greatest version.  Re-writing a version replaces it
(dynamic partition overwrite), so a retried micro-batch or a re-merged batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.routing import path_exists


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Append (or replace) version ``version`` of a keyed table."""
    (df.withColumn("_version", F.lit(int(version)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_version").parquet(path))


def current_view(spark: SparkSession, path: str, keys: list[str],
                 order: list[str] | None = None, below: int | None = None,
                 schema: str | None = None) -> DataFrame:
    """Per key, the row with the greatest (``order``..., version), of versions ``below`` a given one.

    A table to which only empty batches were written has no files to take columns from; it can be
    read if ``schema`` declares its columns.
    """
    reader = spark.read.schema(f"{schema}, _version bigint") if schema else spark.read
    df = reader.parquet(path)
    if below is not None:
        df = df.where(F.col("_version") < below)
    cols = [c for c in df.columns if c not in keys and c != "_version"]
    rank = F.struct(*[F.col(c) for c in (order or [])], F.col("_version"))
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("r"))
            .select(*keys, "r.*"))


def next_version(spark: SparkSession, path: str) -> int:
    if not path_exists(spark, path):
        return 0
    v = spark.read.parquet(path).agg(F.max("_version")).first()[0]
    return 0 if v is None else int(v) + 1
