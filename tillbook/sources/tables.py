"""Batch and streaming readers for the four input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import (CATALOGUE_SCHEMA, EVENT_LOG_SCHEMA, REQUESTS_SCHEMA,
                              SNAPSHOT_SCHEMA)
from tillbook.session import table_path

SCHEMAS = {
    "event_log": EVENT_LOG_SCHEMA,
    "account_requests": REQUESTS_SCHEMA,
    "asset_catalogue": CATALOGUE_SCHEMA,
    "account_snapshots": SNAPSHOT_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of Parquet table ``name`` under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_event_log(spark: SparkSession, root: str, start_offset: int | None = None,
                   end_offset: int | None = None) -> DataFrame:
    """The message log, optionally bounded to offsets in [start_offset, end_offset).

    The offset bounds are pushed to the Parquet scan.
    """
    log = read_table(spark, root, "event_log")
    if start_offset is not None:
        log = log.where(F.col("offset") >= start_offset)
    if end_offset is not None:
        log = log.where(F.col("offset") < end_offset)
    return log


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_requests")


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_catalogue")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshots")


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` with table ``name``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
