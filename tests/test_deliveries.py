"""Jobs over several deliveries, restarted in between, equal one delivery."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamlens.functions.feed import encode_record, parse_feed_line
from streamlens.functions.progress import parse_progress
from streamlens.functions.text import is_blank
from streamlens.operators import feed as ops
from streamlens.operators.ordering import previous_in_key
from streamlens.operators.sketches import approx_distinct
from streamlens.plans import feed, ticks
from streamlens.session import RUN_SETTING
from streamlens.sources.tables import read_table
from streamlens.streaming import runner
from tests.conftest import data_dir, rows_of


@pytest.fixture
def named_run(spark, scratch):
    spark.conf.set(RUN_SETTING, os.path.basename(scratch))
    yield
    spark.conf.unset(RUN_SETTING)


def test_every_batch_leaves_its_progress(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "ticks")
    rows.repartition(6).write.parquet(f"{scratch}/ticks.parquet")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        found = ticks.tick_window_progress(spark, scratch, max_files=1).agg(F.sum("input_rows")).first()[0]
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert found == rows.count()


def test_a_flight_counts_once_per_window_over_batches(spark, scratch):
    for i, (callsign, second) in enumerate([("AB1", 1), ("AB1", 2), ("AB1", 3), ("AB1", 4), ("AB2", 4), ("END", 59)]):
        value = json.dumps({"callsign": callsign, "country": "Spain"})
        frame = spark.createDataFrame([(i, value)], "line_id bigint, value string")
        frame.select("line_id", F.expr(f"timestamp'2026-03-02 10:00:{second:02d}'").alias("sent_at"), "value").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/flight_feed.parquet")
    stream = ops.finalised_flights_by_window(ops.parse_feed(feed.feed_stream(spark, scratch, 1)))
    runner.append_files(stream, f"{scratch}/out", f"{scratch}/c")
    assert max(r["flights"] for r in spark.read.parquet(f"{scratch}/out").collect()) == 2


@pytest.mark.parametrize("line,valid", [
    ('{"callsign":"A"}', True), (' {"callsign":"A"}\t', True), ("{}", True),
    ('{"callsign":"A"} {"callsign":"B"}', False), ('{"callsign":"A"} junk }', False), ('{"callsign":"A"}}', False),
    ("[1]", False), ("", False), ('{"callsign":"A"', False), ("null", False),
])
def test_only_one_whole_object_is_a_record(spark, line, valid):
    # Deliberately damaged lines, made up for this test.
    row = spark.createDataFrame([(line,)], "value string").select(
        parse_feed_line("value")["is_object"].alias("feed"), parse_progress("value")["complete"].alias("progress")).first()
    assert (row["feed"], row["progress"]) == (valid, valid)


def test_values_that_were_misread(spark):
    progress = spark.createDataFrame([('{"batchId":3,"stateOperators":[{"customMetrics":{"x":1.5}}]}',)], "value string")
    parsed = progress.select(parse_progress("value").alias("p")).select("p.complete", "p.record.batchId").first()
    assert tuple(parsed) == (True, 3)
    blank = spark.createDataFrame([(" \t\r",), ("",), (" ",), ("\u0085",), ("\n",)], "value string")
    assert [r[0] for r in blank.select(is_blank("value")).collect()] == [True, True, False, False, False]
    speeds = spark.createDataFrame([("NaN", float("nan")), ("A", 1.5), (None, None)], "callsign string, velocity double")
    lines = speeds.select(encode_record(callsign=F.col("callsign"), velocity=F.col("velocity")).alias("value"))
    back = lines.select(parse_feed_line("value").alias("p")).select("p.callsign", "p.velocity", "p.malformed")
    assert rows_of(back.collect()) == rows_of([("NaN", float("nan"), False), ("A", 1.5, False), (None, None, False)])
    tokens = spark.createDataFrame([("",), ("a",), (None,)], "word string")
    assert round(tokens.agg(approx_distinct("word")).first()[0]) == 2
    far = spark.createDataFrame([(True, 1e12, 1.0, "A"), (True, 1.5, 2.5, "A")],
                                "is_object boolean, latitude double, longitude double, callsign string")
    assert [tuple(r) for r in ops.grid_density(far).collect()] == [(1, 2, 1, 1)]
    steps = spark.sql("select * from values (null, timestamp'2026-03-02 10:00:00', 1), (null, timestamp'2026-03-02 11:00:00', 2) t(k, at, n)")
    found = previous_in_key(steps.withColumn("k", F.col("k").cast("string")), "k", "at", [], ["n"]).orderBy("at").collect()
    assert [r["prev_n"] for r in found] == [None, 1]
