"""Decoded, de-duplicated log records: the common first step of every log job.

A consumer overlap can deliver one (partition, offset) several times; those copies are
identical rows.  Jobs derive the narrow columns they need first and only then drop
copies, so the de-duplicating shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.events import event_members, value_text
from tillbook.functions.json import json_object

RECORD_KEY = ["partition", "offset"]


def with_event(log: DataFrame, members: list[str] | None = None) -> DataFrame:
    """Add ``text`` (the value as UTF-8), ``is_object`` and ``ev``, its string members.

    Only the listed ``members`` are read: by default the event type and description.
    """
    members = members or ["event_type", "description"]
    return (log.withColumn("text", value_text(F.col("value")))
            .withColumn("_json", json_object(F.col("text"), members))
            .withColumns({"is_object": F.col("_json").isNotNull(),
                          "ev": event_members(F.col("_json"), members, F.col("text"))})
            .drop("_json"))


def _atomic(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.ArrayType)):
        return False
    if isinstance(dt, T.StructType):
        return all(_atomic(f.dataType) for f in dt.fields)
    return True


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``, for inputs whose rows sharing a key are identical copies.

    With only atomic columns this is ``distinct()``, planned as a hash aggregate with
    map-side partial aggregation; otherwise ``dropDuplicates(key)``.
    """
    if all(_atomic(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(key)


def distinct_records(df: DataFrame, sort_by: str | None = None) -> DataFrame:
    """One row per (partition, offset).

    With ``sort_by``, each task's rows also come in the order of that column, as a write partitioned
    by it needs them. Copies are then neighbours in this one sort, so a task holds its rows once and
    not also in hash tables before and after the shuffle.
    """
    if sort_by is None:
        return drop_copies(df, RECORD_KEY)
    others = [c for c in df.columns if c not in (sort_by, *RECORD_KEY)]
    copies = Window.partitionBy(sort_by, *RECORD_KEY, *others).orderBy("offset")
    return (df.repartition(*RECORD_KEY).withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))


def events_of_types(log: DataFrame, types: list[str], **columns: Column) -> DataFrame:
    """Distinct records whose string member ``event_type`` is one of ``types``.

    Returns partition, offset, event_type and the extra ``columns`` (built from ``ev``,
    ``text`` and the envelope).
    """
    # A cheap look at the text spares most records the parse; a type may be written with escapes.
    text = value_text(F.col("value"))
    may_match = F.contains(text, F.lit("\\"))
    for name in types:
        may_match = may_match | F.contains(text, F.lit(name))
    decoded = with_event(log.where(may_match))
    return distinct_records(
        decoded.where(F.col("ev.event_type").isin(types))
        .select(*RECORD_KEY, F.col("ev.event_type").alias("event_type"),
                *[c.alias(n) for n, c in columns.items()]))


# Reference SQL (DuckDB) shared by the log jobs: one row per (partition, offset), the
# value text, the JSON object (null unless the text is one) and its string members.
RECORDS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value, "timestamp"
  FROM event_log
), txt AS (
  SELECT *, decode(value) AS raw FROM rec
), obj AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw::JSON) = 'OBJECT'
      -- DuckDB takes NaN and infinity for JSON numbers, which they are not
      AND NOT regexp_matches(regexp_replace(raw, '"(\\\\.|[^"\\\\])*"', '', 'g'), '(?i)nan|inf')
      THEN raw::JSON END AS j
  FROM txt
), ev AS (
  SELECT *,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j ->> '$.event_type' END AS event_type,
    CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN j ->> '$.description' END AS description,
    CAST(timezone('UTC', "timestamp") AS DATE) AS utc_day
  FROM obj
)
"""
