"""Start, run and finish streaming queries.

Every runner takes a streaming DataFrame, a checkpoint folder and an output
location, and by default runs with ``availableNow`` (process everything that
has arrived, in as many micro-batches as the source limits allow, then
stop).  Pass ``trigger={"processingTime": "5 seconds"}`` to keep a query
running instead; the call then returns the live ``StreamingQuery``.

Offsets and state live in the checkpoint, so stopping a query and starting
it again on the same checkpoint carries on with no lost or repeated input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamlens.streaming.progress import attach
from streamlens.streaming.versioned import BatchOutputs, KeyedTable, VersionedTable

BOUNDED = {"availableNow": True}

# How long a replaced result stays readable for those who opened it earlier.
RETAIN_SECONDS = 3600.0

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Deduplication and aggregation state grows with the number of distinct
    keys; RocksDB keeps it off the JVM heap and, with changelog
    checkpointing, uploads only each batch's changes.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
        if spark.conf.get(CHANGELOG, None) is None:
            spark.conf.set(CHANGELOG, "true")


def _bounded(trigger: dict) -> bool:
    return bool(trigger.get("availableNow") or trigger.get("once"))


def _run(writer, trigger: dict, name: str | None,
         progress_path: str | None = None) -> StreamingQuery:
    log = attach(SparkSession.getActiveSession(), progress_path) if progress_path else None
    query = _start(writer, trigger, name)
    if log:
        log.follow(query)
    if _bounded(trigger):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if log:
            log.finish()
    return query


def _start(writer, trigger: dict, name: str | None) -> StreamingQuery:
    use_rocksdb_state(SparkSession.getActiveSession())
    writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def complete_result_table(
    stream: DataFrame,
    name: str,
    location: str,
    checkpoint: str,
    trigger: dict = BOUNDED,
    progress_path: str | None = None,
) -> DataFrame | StreamingQuery:
    """Keep a streaming aggregate's complete result as a named table.

    Every trigger replaces the whole result (complete output mode).  The
    result is stored durably under ``location`` rather than in driver memory
    and registered as temporary view ``name`` after every trigger, so it can
    be queried while the stream runs; returns that view's DataFrame for
    bounded runs, the running query otherwise.  With ``progress_path``, the
    progress record of every batch is appended there as a progress log table.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, location, retain_seconds=RETAIN_SECONDS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        table.read().createOrReplaceTempView(name)

    writer = (stream.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    query = _run(writer, trigger, name, progress_path)
    if not _bounded(trigger):
        return query
    result = table.latest_before(None)
    if result is None:
        result = spark.createDataFrame([], stream.schema)
    result.createOrReplaceTempView(name)
    return spark.table(name)


def memory_result_table(
    stream: DataFrame,
    name: str,
    mode: str = "complete",
    checkpoint: str | None = None,
    trigger: dict = BOUNDED,
) -> DataFrame | StreamingQuery:
    """Keep a small result in driver memory as table ``name`` (demos only).

    The memory sink holds the whole result on the driver; use
    :func:`complete_result_table` for anything that grows with the input.
    """
    writer = stream.writeStream.outputMode(mode).format("memory")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    query = _run(writer, trigger, name)
    if not _bounded(trigger):
        return query
    return stream.sparkSession.table(name)


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict = BOUNDED,
    name: str | None = None,
) -> StreamingQuery:
    """Append rows to part files under ``path`` (``parquet``, ``json``, ``text``).

    The file sink keeps a ``_spark_metadata`` commit log, so readers of
    ``path`` see only committed files and a restarted query writes no row
    twice.  The text format takes exactly one string column.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _run(writer, trigger, name)


def upsert_table(
    stream: DataFrame,
    location: str,
    checkpoint: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    schema: str,
    trigger: dict = BOUNDED,
    name: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> KeyedTable | StreamingQuery:
    """Merge each micro-batch into a durable table keyed by its first column.

    ``prepare(batch)`` turns a micro-batch into rows of the table, and
    ``merge(current, rows)`` leaves one row per key of the stored rows (``None``
    where there are none) and the new ones.  Only the parts of the table that
    hold the batch's keys are read and written again.  Replaying a batch
    rebuilds the same parts, so updates are neither lost nor applied twice.
    """
    table = KeyedTable(stream.sparkSession, location, schema, retain_seconds=RETAIN_SECONDS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch), batch_id, merge)

    writer = (stream.writeStream.outputMode("append").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    query = _run(writer, trigger, name)
    if not _bounded(trigger):
        return query
    return table


def per_batch(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "append",
    trigger: dict = BOUNDED,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch (``foreachBatch``)."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger, name)


def batch_outputs(spark: SparkSession, path: str, schema: str) -> BatchOutputs:
    """Handle on an output kept as one folder per micro-batch."""
    return BatchOutputs(spark, path, schema)


def publish_topic(
    messages: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    trigger: dict = BOUNDED,
) -> StreamingQuery:
    """Publish a stream of ``key, value`` rows (binary or string) to a topic.

    Uses Spark's Kafka sink; the checkpoint records which input was
    published, so a restart publishes nothing twice from Spark's side.
    """
    writer = (messages.select("key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger, None)


def query_result_table(spark: SparkSession, name: str, sql: str | None = None) -> DataFrame:
    """Read a named result table, or run ``sql`` over it (it may refer to
    the table by ``name``), as an ordinary batch query."""
    return spark.sql(sql) if sql else spark.table(name)
