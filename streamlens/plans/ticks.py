"""Jobs over rate-source ticks (``ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import progress as progress_ops
from streamlens.operators.windows import window_counts
from streamlens.session import run_folder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import runner
from streamlens.streaming.progress import LOG_SCHEMA

TABLE = "ticks"


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def tick_window_counts(spark: SparkSession, folder: str, trigger: dict = runner.BOUNDED,
                       max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Ticks per 10-second window sliding by 5 seconds and per tick value,
    kept as the stream's complete result in table ``tick_window_counts``."""
    run = run_folder(spark, "tick_window_counts")
    stream = window_counts(stream_table(spark, folder, TABLE, max_files), "timestamp", ["value"])
    return runner.complete_result_table(stream, "tick_window_counts", f"{run}/table",
                                        f"{run}/checkpoint", trigger)


_TICK_WINDOWS = "(epoch_us(timestamp) // 5000000 - r.k) * 5000000"

TICK_WINDOW_COUNTS_SQL = f"""
WITH k AS (SELECT {_TICK_WINDOWS} AS s, value FROM ticks, range(2) r(k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       value, count(*) AS count FROM k GROUP BY s, value
"""


def tick_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum of ticks per 10-second window sliding by 5 seconds."""
    return window_counts(ticks(spark, folder), "timestamp", sum_of="value")


TICK_WINDOW_TOTALS_SQL = f"""
WITH k AS (SELECT {_TICK_WINDOWS} AS s, value FROM ticks, range(2) r(k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       count(*) AS count, CAST(sum(value) AS BIGINT) AS total FROM k GROUP BY s
"""


def tick_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum of ticks per non-overlapping 10-second window."""
    return window_counts(ticks(spark, folder), "timestamp", size="10 seconds", slide=None,
                         sum_of="value")


TICK_TUMBLING_COUNTS_SQL = """
WITH k AS (SELECT epoch_us(timestamp) // 10000000 * 10000000 AS s, value FROM ticks)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       count(*) AS count, CAST(sum(value) AS BIGINT) AS total FROM k GROUP BY s
"""


def tick_window_progress(spark: SparkSession, folder: str, max_files: int | None = None
                         ) -> DataFrame:
    """Run the sliding tick window count as a stream and report its progress
    per micro-batch: input rows, rates, trigger time and state size.

    The progress records the query reports are kept as a log table (as a
    progress listener would write them) and read with the progress
    operators.
    """
    run = run_folder(spark, "tick_window_progress")
    stream = window_counts(stream_table(spark, folder, TABLE, max_files), "timestamp", ["value"])
    runner.complete_result_table(stream, "tick_window_progress_counts", f"{run}/table",
                                 f"{run}/checkpoint", progress_path=f"{run}/progress")
    return _progress_rows(spark, run)


def _progress_rows(spark: SparkSession, run: str) -> DataFrame:
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{run}/progress")
    recs = progress_ops.records(log)
    return progress_ops.metrics(recs).select(
        "batch_id", "input_rows", "input_rate", "processed_rate", "trigger_ms", "state_rows",
        "state_bytes").orderBy("batch_id")
