"""Operators over logged streaming progress records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.progress import iso_utc, parse_progress

RECORD_KEY = ["query_id", "run_id", "batch_id"]


def parse_log(log: DataFrame) -> DataFrame:
    """Log rows with ``record`` (parsed) and ``complete`` (one whole object)."""
    return log.select("logged_at", "value", parse_progress("value").alias("_p")).select(
        "logged_at", "value", "_p.record", "_p.complete")


def records(log: DataFrame) -> DataFrame:
    """Complete, distinct records: one row per (query, run, batch)."""
    r = parse_log(log).where("complete").select(
        F.col("record.id").alias("query_id"), F.col("record.runId").alias("run_id"),
        F.col("record.batchId").alias("batch_id"), "record")
    return r.dropDuplicates(RECORD_KEY)


def rejects(log: DataFrame) -> DataFrame:
    """Log rows that are not one complete record, copied as they are."""
    return parse_log(log).where(~F.col("complete")).select("logged_at", "value")


def metrics(recs: DataFrame) -> DataFrame:
    """One row per batch: input, rates, trigger time, state size, watermark."""
    ops = F.col("record.stateOperators")
    has_ops = F.size(ops) > 0
    return recs.select(
        "query_id", "run_id", F.col("record.name").alias("name"), "batch_id",
        iso_utc(F.col("record.timestamp")).alias("batch_time"),
        F.col("record.numInputRows").alias("input_rows"),
        F.col("record.inputRowsPerSecond").alias("input_rate"),
        F.col("record.processedRowsPerSecond").alias("processed_rate"),
        F.col("record.durationMs").getItem("triggerExecution").alias("trigger_ms"),
        F.when(has_ops, F.aggregate(ops, F.lit(0).cast("long"),
                                    lambda acc, o: acc + F.coalesce(o["numRowsTotal"], F.lit(0))))
        .alias("state_rows"),
        F.when(has_ops, F.aggregate(ops, F.lit(0).cast("long"),
                                    lambda acc, o: acc + F.coalesce(o["memoryUsedBytes"], F.lit(0))))
        .alias("state_bytes"),
        F.col("record.eventTime.watermark").isNotNull().alias("has_watermark"),
    )


def phase_durations(recs: DataFrame) -> DataFrame:
    """One row per record and ``durationMs`` key, names kept as written."""
    return recs.select(*RECORD_KEY, F.explode("record.durationMs").alias("phase", "ms"))


def state_operators(recs: DataFrame) -> DataFrame:
    """One row per record and stateful operator."""
    ops = recs.select(*RECORD_KEY, F.posexplode("record.stateOperators").alias("i", "op"))
    return ops.select(
        *RECORD_KEY, F.col("i").cast("int").alias("operator_index"),
        F.col("op.numRowsTotal").alias("rows_total"),
        F.col("op.numRowsUpdated").alias("rows_updated"),
        F.col("op.memoryUsedBytes").alias("memory_bytes"),
        F.col("op.customMetrics").getItem("stateOnCurrentVersionSizeBytes").alias("version_bytes"),
        F.col("op.numRowsDroppedByWatermark").alias("dropped_by_watermark"))


def sources(recs: DataFrame) -> DataFrame:
    """One row per record and source, offsets as their JSON text."""
    src = recs.select(*RECORD_KEY, F.posexplode("record.sources").alias("i", "s"))
    return src.select(
        *RECORD_KEY, F.col("i").cast("int").alias("source_index"),
        F.col("s.description").alias("description"),
        F.col("s.numInputRows").alias("input_rows"),
        F.col("s.startOffset").alias("start_offset"),
        F.col("s.endOffset").alias("end_offset"))


def watermark_lag(recs: DataFrame) -> DataFrame:
    """How far the watermark trails the latest event time, per batch."""
    et = F.col("record.eventTime")
    r = recs.where(et.getField("max").isNotNull() & et.getField("watermark").isNotNull())
    ops = F.col("record.stateOperators")
    dropped = F.aggregate(F.coalesce(ops, F.array()), F.lit(0).cast("long"),
                          lambda acc, o: acc + F.coalesce(o["numRowsDroppedByWatermark"], F.lit(0)))
    out = r.select(*RECORD_KEY, iso_utc(et.getField("max")).alias("event_max"),
                   iso_utc(et.getField("watermark")).alias("watermark"),
                   dropped.alias("dropped_rows"))
    lag = (F.unix_micros("event_max") - F.unix_micros("watermark")) / F.lit(1000)
    return out.select(*RECORD_KEY, "event_max", "watermark",
                      F.floor(lag).cast("long").alias("lag_ms"), "dropped_rows")


def run_summary(m: DataFrame) -> DataFrame:
    """One row per (query, run): batches, input, span, idle batches, peak state."""
    return m.groupBy("query_id", "run_id").agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.sum("input_rows").alias("input_rows"),
        F.count(F.when(F.col("input_rows") == 0, F.lit(1))).alias("idle_batches"),
        F.min("batch_time").alias("started"), F.max("batch_time").alias("ended"),
        F.max("state_rows").alias("max_state_rows"),
        F.avg("trigger_ms").alias("mean_trigger_ms"))


def restarts(m: DataFrame) -> DataFrame:
    """Per query: runs, restarts and the batch ids that more than one run reported."""
    per_batch = m.groupBy("query_id", "batch_id").agg(
        F.count_distinct("run_id").alias("_runs"))
    batches = per_batch.groupBy("query_id").agg(
        F.count(F.when(F.col("_runs") > 1, F.lit(1))).alias("replayed_batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"))
    runs = m.groupBy("query_id").agg(F.count_distinct("run_id").alias("runs"))
    return runs.join(batches, "query_id").select(
        "query_id", "runs", (F.col("runs") - 1).alias("restarts"), "replayed_batches",
        "first_batch", "last_batch", "batches")
