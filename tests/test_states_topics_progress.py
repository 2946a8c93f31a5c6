"""Aircraft states, broker messages, ticks and progress records."""

import datetime as dt
import json

from pyspark.sql import functions as F
from streamlens.operators import progress as progress_ops
from streamlens.plans import states, ticks
from tests.conftest import data_dir, duck

T0 = dt.datetime(2026, 3, 2)


def test_regional_feed_lines_parse_back_to_the_states(spark):
    folder = data_dir("sf0.001")
    lines = states.regional_flight_feed(spark, folder).collect()
    got = sorted((tuple(json.loads(r.value).values()) for r in lines), key=repr)
    assert all(list(json.loads(r.value)) == ["callsign", "country", "longitude", "latitude",
                                              "velocity", "vertical_rate"] for r in lines)
    expected = duck(folder, """
        SELECT callsign, origin_country, longitude, latitude, velocity, vertical_rate
        FROM (SELECT DISTINCT * FROM state_vectors)
        WHERE latitude BETWEEN 36.173357 AND 44.024422
          AND longitude BETWEEN -10.137019 AND 1.736138""")
    assert got == sorted(expected, key=repr)


def test_tick_window_progress_accounts_for_every_tick(spark):
    folder = data_dir("sf0.001")
    rows = ticks.tick_window_progress(spark, folder).collect()
    n = spark.read.parquet(f"{folder}/ticks.parquet").count()
    assert rows and sum(r.input_rows for r in rows) == n
    assert rows[-1].state_rows == 2 * n


# Made-up progress records for the test: an older engine's phase names, a
# newer one's, a duplicate line and a record cut off mid-way.
OLD = {"id": "q1", "runId": "r1", "name": None, "timestamp": "2026-03-02T00:00:01.500Z",
       "batchId": 3, "numInputRows": 5, "inputRowsPerSecond": 1.0,
       "durationMs": {"triggerExecution": 40, "getEndOffset": 1, "setOffsetRange": 2},
       "stateOperators": [], "sources": [{"description": "src", "startOffset": None,
                                          "endOffset": 15, "numInputRows": 5}],
       "sink": {"description": "memory"}}
NEW = {"id": "q2", "runId": "r9", "name": "w", "timestamp": "2026-03-02T00:00:02.000Z",
       "batchId": 0, "numInputRows": 0, "inputRowsPerSecond": 0.0,
       "processedRowsPerSecond": 0.0,
       "durationMs": {"triggerExecution": 7, "latestOffset": 1, "commitOffsets": 3},
       "eventTime": {"max": "2026-03-02T00:00:10.000Z", "watermark": "2026-03-02T00:00:09.000Z"},
       "stateOperators": [{"numRowsTotal": 4, "numRowsUpdated": 1, "memoryUsedBytes": 100,
                           "numRowsDroppedByWatermark": 2,
                           "customMetrics": {"stateOnCurrentVersionSizeBytes": 50}},
                          {"numRowsTotal": 6, "numRowsUpdated": 0, "memoryUsedBytes": 10,
                           "customMetrics": {}}],
       "sources": [{"description": "a", "startOffset": {"logOffset": 1}, "endOffset": {"logOffset": 2},
                    "numInputRows": 0}],
       "sink": {"description": "files"}}


def progress_log(spark):
    lines = [json.dumps(OLD, separators=(",", ":")), json.dumps(NEW, separators=(",", ":")),
             json.dumps(NEW, separators=(",", ":")), json.dumps(NEW)[:60]]
    return spark.createDataFrame([(T0, v) for v in lines], "logged_at timestamp, value string")


def test_progress_metrics_and_rejects(spark):
    log = progress_log(spark)
    recs = progress_ops.records(log)
    m = {r.query_id: r for r in progress_ops.metrics(recs).collect()}
    assert set(m) == {"q1", "q2"}
    assert m["q1"].trigger_ms == 40 and m["q1"].state_rows is None and m["q1"].processed_rate is None
    assert m["q1"].batch_time == dt.datetime(2026, 3, 2, 0, 0, 1, 500000)
    assert m["q2"].state_rows == 10 and m["q2"].state_bytes == 110 and m["q2"].has_watermark
    assert progress_ops.rejects(log).count() == 1
    phases = {(r.query_id, r.phase): r.ms for r in progress_ops.phase_durations(recs).collect()}
    assert phases[("q1", "getEndOffset")] == 1 and phases[("q2", "latestOffset")] == 1
    src = {r.query_id: (r.start_offset, r.end_offset) for r in progress_ops.sources(recs).collect()}
    assert src == {"q1": (None, "15"), "q2": ('{"logOffset":1}', '{"logOffset":2}')}
    lag = progress_ops.watermark_lag(recs).collect()
    assert [(r.query_id, r.lag_ms, r.dropped_rows) for r in lag] == [("q2", 1000, 2)]
    ops = {r.operator_index: (r.version_bytes, r.dropped_by_watermark)
           for r in progress_ops.state_operators(recs).collect()}
    assert ops == {0: (50, 2), 1: (None, None)}


def test_state_operators_from_a_real_stream(spark):
    got = ticks.tick_window_progress(spark, data_dir("odd"))
    assert got.where(F.col("state_rows").isNull()).count() == 0
