"""Logging streaming progress records.

A :class:`ProgressLog` is a ``StreamingQueryListener`` that writes the JSON
progress record of every finished micro-batch, with the time it was logged, to
a ``progress_log`` table (``logged_at timestamp, value string``) that the
progress operators read.  Only records of the last few batches are held on the
driver until they are written.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

LOG_SCHEMA = "logged_at timestamp, value string"


class ProgressLog(StreamingQueryListener):
    """Appends progress records to the table at ``path``, ``batch`` at a time.

    Records of all queries of the session are logged, or only those of one run
    after :meth:`follow`.
    """

    def __init__(self, spark: SparkSession, path: str, batch: int = 50) -> None:
        self._spark, self._path, self._batch = spark, path, batch
        self._lines: list[tuple[str, dt.datetime, str]] = []
        self._run: str | None = None
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._changed:
            self._lines.append((str(event.progress.runId), dt.datetime.now(dt.timezone.utc), event.progress.json))
            full = len(self._lines) >= self._batch
        if full:
            self.flush()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.flush()
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def follow(self, query: StreamingQuery) -> None:
        """Keep only the records of this run of ``query``."""
        self._run = str(query.runId)

    def flush(self) -> None:
        """Write the records logged so far."""
        with self._changed:
            lines = [(at, value) for run, at, value in self._lines if self._run in (None, run)]
            self._lines.clear()
            if lines:
                self._spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._path)

    def finish(self, timeout: float = 60.0) -> None:
        """Wait until the followed run has reported its end, then stop listening.

        Raises ``TimeoutError`` if it hasn't by then, as later records are lost.
        """
        with self._changed:
            ended = self._changed.wait_for(lambda: self._run in self._ended, timeout)
        detach(self._spark, self)
        if not ended:
            raise TimeoutError(f"run {self._run} has not reported its end within {timeout} seconds")


def attach(spark: SparkSession, path: str) -> ProgressLog:
    """Log the session's streaming progress to ``path`` from now on."""
    log = ProgressLog(spark, path)
    spark.streams.addListener(log)
    return log


def detach(spark: SparkSession, log: ProgressLog) -> None:
    """Stop logging and write what is left."""
    spark.streams.removeListener(log)
    log.flush()
