"""Message-log sources and sinks on Kafka.

The envelope Spark's Kafka connector produces (key, value, topic, partition, offset,
timestamp, timestampType) is the same one the Parquet copies of the log carry, so every
operator works on either.  The connector jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_batch(spark: SparkSession, servers: str, topic: str,
                   starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """Bounded read of a topic, from ``starting`` to ``ending`` offsets."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load())


def read_log_stream(spark: SparkSession, servers: str, topic: str,
                    starting: str = "latest", max_offsets_per_trigger: int | None = None
                    ) -> DataFrame:
    """Unbounded read of a topic."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_log_batch(events: DataFrame, servers: str, topic: str) -> None:
    """Append ``key``/``value`` rows to a topic."""
    (events.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
