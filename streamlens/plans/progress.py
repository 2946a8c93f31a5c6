"""Jobs over logged streaming progress records (``progress_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import progress as ops
from streamlens.operators import sketches
from streamlens.sources.tables import read_table

TABLE = "progress_log"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.records(read_table(spark, folder, TABLE))


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.metrics(_records(spark, folder))


def progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query, run and batch: input, rates, trigger time, state."""
    return _metrics(spark, folder)


def progress_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that are not one complete record, kept for inspection."""
    return ops.rejects(read_table(spark, folder, TABLE))


def progress_phase_durations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch and execution phase, names as each version wrote them."""
    return ops.phase_durations(_records(spark, folder))


def progress_state_operators(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch and stateful operator."""
    return ops.state_operators(_records(spark, folder))


def progress_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch and source."""
    return ops.sources(_records(spark, folder))


def progress_watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark lag behind the latest event time, per batch."""
    return ops.watermark_lag(_records(spark, folder))


def query_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query run."""
    return ops.run_summary(_metrics(spark, folder))


def query_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Restarted queries and the batches a restart ran again."""
    return ops.restarts(_metrics(spark, folder))


def batch_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of trigger time per query name."""
    m = _metrics(spark, folder)
    q = sketches.approx_quantiles("trigger_ms", [0.5, 0.95])
    return (m.groupBy("name").agg(F.count(F.lit(1)).alias("batches"), q.alias("q"))
            .select("name", "batches", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms")))


_RECORDS_CTE = """
r0 AS (SELECT logged_at, value FROM progress_log
       WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
r AS (SELECT DISTINCT ON (value ->> 'id', value ->> 'runId', CAST(value ->> 'batchId' AS BIGINT))
             value ->> 'id' AS query_id, value ->> 'runId' AS run_id,
             CAST(value ->> 'batchId' AS BIGINT) AS batch_id, value AS rec
      FROM r0)
"""

PROGRESS_METRICS_SQL = f"""WITH {_RECORDS_CTE}
SELECT query_id, run_id, rec ->> 'name' AS name, batch_id,
       CAST(strptime(rec ->> 'timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS batch_time,
       CAST(rec ->> 'numInputRows' AS BIGINT) AS input_rows,
       CAST(rec ->> 'inputRowsPerSecond' AS DOUBLE) AS input_rate,
       CAST(rec ->> 'processedRowsPerSecond' AS DOUBLE) AS processed_rate,
       CAST(rec -> 'durationMs' ->> 'triggerExecution' AS BIGINT) AS trigger_ms,
       CASE WHEN json_array_length(rec -> 'stateOperators') > 0 THEN
         CAST(list_sum(list_transform(CAST(rec -> 'stateOperators' AS JSON[]),
              lambda x: coalesce(CAST(x ->> 'numRowsTotal' AS BIGINT), 0))) AS BIGINT) END AS state_rows,
       CASE WHEN json_array_length(rec -> 'stateOperators') > 0 THEN
         CAST(list_sum(list_transform(CAST(rec -> 'stateOperators' AS JSON[]),
              lambda x: coalesce(CAST(x ->> 'memoryUsedBytes' AS BIGINT), 0))) AS BIGINT) END AS state_bytes,
       (rec -> 'eventTime' ->> 'watermark') IS NOT NULL AS has_watermark
FROM r
"""

PROGRESS_REJECTS_SQL = """
SELECT logged_at, value FROM progress_log
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

PROGRESS_PHASE_DURATIONS_SQL = f"""WITH {_RECORDS_CTE}
SELECT query_id, run_id, batch_id, k AS phase, CAST(rec -> 'durationMs' ->> k AS BIGINT) AS ms
FROM (SELECT *, unnest(json_keys(rec -> 'durationMs')) AS k FROM r)
"""

PROGRESS_SOURCES_SQL = f"""WITH {_RECORDS_CTE},
s AS (SELECT query_id, run_id, batch_id,
             unnest(CAST(rec -> 'sources' AS JSON[])) AS src,
             generate_subscripts(CAST(rec -> 'sources' AS JSON[]), 1) - 1 AS i FROM r)
SELECT query_id, run_id, batch_id, CAST(i AS INTEGER) AS source_index,
       src ->> 'description' AS description, CAST(src ->> 'numInputRows' AS BIGINT) AS input_rows,
       CASE WHEN json_type(src, '$.startOffset') IN ('VARCHAR') THEN src ->> 'startOffset'
            WHEN json_type(src, '$.startOffset') <> 'NULL' THEN CAST(src -> 'startOffset' AS VARCHAR)
            END AS start_offset,
       CASE WHEN json_type(src, '$.endOffset') IN ('VARCHAR') THEN src ->> 'endOffset'
            WHEN json_type(src, '$.endOffset') <> 'NULL' THEN CAST(src -> 'endOffset' AS VARCHAR)
            END AS end_offset
FROM s
"""

PROGRESS_STATE_OPERATORS_SQL = f"""WITH {_RECORDS_CTE},
s AS (SELECT query_id, run_id, batch_id,
             unnest(CAST(rec -> 'stateOperators' AS JSON[])) AS op,
             generate_subscripts(CAST(rec -> 'stateOperators' AS JSON[]), 1) - 1 AS i FROM r)
SELECT query_id, run_id, batch_id, CAST(i AS INTEGER) AS operator_index,
       CAST(op ->> 'numRowsTotal' AS BIGINT) AS rows_total,
       CAST(op ->> 'numRowsUpdated' AS BIGINT) AS rows_updated,
       CAST(op ->> 'memoryUsedBytes' AS BIGINT) AS memory_bytes,
       CAST(op -> 'customMetrics' ->> 'stateOnCurrentVersionSizeBytes' AS BIGINT) AS version_bytes,
       CAST(op ->> 'numRowsDroppedByWatermark' AS BIGINT) AS dropped_by_watermark
FROM s
"""

PROGRESS_WATERMARK_LAG_SQL = f"""WITH {_RECORDS_CTE},
w AS (SELECT query_id, run_id, batch_id,
             CAST(strptime(rec -> 'eventTime' ->> 'max', '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS event_max,
             CAST(strptime(rec -> 'eventTime' ->> 'watermark', '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS watermark,
             coalesce(CAST(list_sum(list_transform(CAST(coalesce(rec -> 'stateOperators', '[]') AS JSON[]),
                  lambda x: coalesce(CAST(x ->> 'numRowsDroppedByWatermark' AS BIGINT), 0))) AS BIGINT), 0)
               AS dropped_rows
      FROM r WHERE (rec -> 'eventTime' ->> 'max') IS NOT NULL
        AND (rec -> 'eventTime' ->> 'watermark') IS NOT NULL)
SELECT query_id, run_id, batch_id, event_max, watermark,
       CAST(floor((epoch_us(event_max) - epoch_us(watermark)) / 1000) AS BIGINT) AS lag_ms,
       dropped_rows
FROM w
"""

QUERY_RUN_SUMMARY_SQL = f"""WITH {_RECORDS_CTE},
m AS (SELECT query_id, run_id, batch_id, rec ->> 'name' AS name,
             CAST(strptime(rec ->> 'timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS batch_time,
             CAST(rec ->> 'numInputRows' AS BIGINT) AS input_rows,
             CAST(rec -> 'durationMs' ->> 'triggerExecution' AS BIGINT) AS trigger_ms,
             CASE WHEN json_array_length(rec -> 'stateOperators') > 0 THEN
               CAST(list_sum(list_transform(CAST(rec -> 'stateOperators' AS JSON[]),
                    lambda x: coalesce(CAST(x ->> 'numRowsTotal' AS BIGINT), 0))) AS BIGINT) END AS state_rows
      FROM r)
SELECT query_id, run_id, any_value(name) AS name, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       CAST(sum(input_rows) AS BIGINT) AS input_rows,
       count(*) FILTER (WHERE input_rows = 0) AS idle_batches,
       min(batch_time) AS started, max(batch_time) AS ended,
       max(state_rows) AS max_state_rows, avg(trigger_ms) AS mean_trigger_ms
FROM m GROUP BY query_id, run_id
"""

QUERY_RESTARTS_SQL = f"""WITH {_RECORDS_CTE},
b AS (SELECT query_id, batch_id, count(DISTINCT run_id) AS runs FROM r GROUP BY ALL)
SELECT q.query_id, q.runs, q.runs - 1 AS restarts, b2.replayed_batches, b2.first_batch,
       b2.last_batch, b2.batches
FROM (SELECT query_id, count(DISTINCT run_id) AS runs FROM r GROUP BY ALL) q
JOIN (SELECT query_id, count(*) FILTER (WHERE runs > 1) AS replayed_batches,
             min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS batches
      FROM b GROUP BY ALL) b2 USING (query_id)
"""
