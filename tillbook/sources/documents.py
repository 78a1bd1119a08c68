"""Account documents as JSON: one account per line, or one object keyed by user id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.schemas import SNAPSHOT_SCHEMA

_DOC_FIELDS = [f for f in SNAPSHOT_SCHEMA.fields if f.name != "saved_at"]
DOCUMENT_SCHEMA = T.StructType(_DOC_FIELDS)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write account documents as JSON lines, one account per line; refuses to overwrite."""
    docs.write.mode("errorifexists").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines account documents (files are read in parallel)."""
    schema = T.StructType(SNAPSHOT_SCHEMA.fields)
    return spark.read.schema(schema).json(path)


def read_keyed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON object mapping user id to its document.

    Each file is one record (``wholetext``); the map is exploded into one row per
    account, so many files are parsed in parallel.
    """
    text = spark.read.option("wholetext", "true").text(path)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), DOCUMENT_SCHEMA)))
                         .alias("key", "doc"))
    return parsed.select(F.coalesce("doc.user_id", "key").alias("user_id"), "doc.full_name",
                         "doc.as_of", F.lit(None).cast("timestamp").alias("saved_at"),
                         "doc.original_value", "doc.total_value", "doc.transactions")
