"""Live sources: text lines from a socket or folder, rate ticks, topics.

These are thin declarations over Spark's own sources; the transport is
Spark's.  The topic reader needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, fmt: str = "text", path: str | None = None,
               **options: str) -> DataFrame:
    """Stream of text lines in column ``value``.

    ``fmt="text"`` watches a folder of text files (replayable, so it can be
    checkpointed); ``fmt="socket"`` with ``host``/``port`` options reads a TCP
    feed, which cannot replay and suits only demos.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    df = reader.load(path) if path else reader.load()
    return df.select(F.col("value").cast("string").alias("value"))


def read_ticks(spark: SparkSession, rows_per_second: int = 1,
               repeatable: bool = False) -> DataFrame:
    """Stream of ``(timestamp, value)`` ticks with ``value`` = 0, 1, 2, ...

    ``repeatable=True`` uses the micro-batch rate source, whose timestamps
    follow the batch number rather than the wall clock.
    """
    if repeatable:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", str(rows_per_second)).load())
    return (spark.readStream.format("rate")
            .option("rowsPerSecond", str(rows_per_second)).load())


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Replay a topic from ``starting_offsets`` with the broker's row schema."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())
