"""Health checks of the message log: offsets, redeliveries, producer retries, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import previous_value, running_max_before
from tillbook.operators.records import RECORD_KEY, distinct_records

# Offsets per block when scanning a partition in order; each block is one window task.
DEFAULT_BLOCK = 1 << 16


def log_offset_summary(log: DataFrame) -> DataFrame:
    """Per log partition: distinct offsets, their range, gaps, time span and null values."""
    recs = distinct_records(log.select(*RECORD_KEY, "timestamp",
                                       F.col("value").isNull().alias("null_value")))
    return (recs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("null_value"), 1)).alias("n_null_values"))
        .withColumn("missing_offsets",
                    F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
        .select("partition", "n_records", "min_offset", "max_offset", "missing_offsets",
                "first_time", "last_time", "n_null_values"))


def event_redeliveries(log: DataFrame) -> DataFrame:
    """(partition, offset) pairs delivered more than once, with the number of copies."""
    return (log.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def producer_retries(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose key and value repeat those of the record at the previous offset.

    Each record is compared with its predecessor in offset order, found by a window per
    block of ``block`` offsets (the first record of a block takes the last record of the
    previous one from a per-block summary).  Redelivered copies sort next to each other
    and are identical, so only the first copy of an offset is reported and no separate
    de-duplicating shuffle is needed: the log is shuffled once, by (partition, block).
    """
    recs = log.select(*RECORD_KEY, "key", "value", "timestamp",
                      F.floor(F.col("offset") / block).alias("_block"))
    recs = recs.withColumn("_rec", F.struct("offset", "key", "value", "timestamp"))
    scanned = previous_value(recs, ["partition"], "_block", ["offset"], "_rec", "_prev")
    prev = F.col("_prev")
    return (scanned
            .where(prev.isNull() | (prev["offset"] != F.col("offset")))
            .where(F.col("value").isNotNull() & (prev["offset"] == F.col("offset") - 1)
                   & F.col("key").eqNullSafe(prev["key"]) & (F.col("value") == prev["value"]))
            .select(*RECORD_KEY, prev["offset"].alias("previous_offset"),
                    (F.unix_micros("timestamp") - F.unix_micros(prev["timestamp"]))
                    .alias("delay_us")))


def late_events(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records written after a record of the same partition that carries a later time.

    The running maximum of earlier timestamps is computed per block of ``block`` offsets
    and carried across blocks from a per-block summary, so one busy partition is scanned
    by many tasks instead of one.  Copies of a record carry the same time and cannot
    raise the maximum above it, so the scan runs on the raw log and only the (few) late
    rows are de-duplicated.
    """
    recs = log.select(*RECORD_KEY, "timestamp", F.floor(F.col("offset") / block).alias("_block"))
    scanned = running_max_before(recs, ["partition"], "_block", ["offset"], "timestamp",
                                 "latest")
    return distinct_records(
        scanned.where(F.col("timestamp") < F.col("latest"))
        .select(*RECORD_KEY, F.col("timestamp").alias("event_time"),
                (F.unix_micros("latest") - F.unix_micros("timestamp")).alias("lateness_us")))


LOG_OFFSET_SUMMARY_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") * FROM event_log)
SELECT "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  min("timestamp") AS first_time, max("timestamp") AS last_time,
  count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM rec GROUP BY "partition"
"""

EVENT_REDELIVERIES_SQL = """
SELECT "partition", "offset", count(*) AS copies FROM event_log
GROUP BY "partition", "offset" HAVING count(*) > 1
"""

PRODUCER_RETRIES_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") * FROM event_log)
SELECT r."partition", r."offset", p."offset" AS previous_offset,
  epoch_us(r."timestamp") - epoch_us(p."timestamp") AS delay_us
FROM rec r JOIN rec p ON p."partition" = r."partition" AND p."offset" = r."offset" - 1
WHERE r.value IS NOT NULL AND r.value = p.value AND r.key IS NOT DISTINCT FROM p.key
"""

LATE_EVENTS_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") * FROM event_log),
w AS (
  SELECT "partition", "offset", "timestamp",
    max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM rec
)
SELECT "partition", "offset", "timestamp" AS event_time,
  epoch_us(latest) - epoch_us("timestamp") AS lateness_us
FROM w WHERE "timestamp" < latest
"""
