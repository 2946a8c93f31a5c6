"""Streams over several deliveries: equal to batch, restartable, watermarks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamlens.operators import feed as feed_ops
from streamlens.operators import words
from streamlens.plans import feed as feed_jobs
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import runner
from streamlens.streaming.versioned import BatchOutputs, VersionedTable
from tests.conftest import data_dir, rows_of

LINE_SCHEMA = "line_id bigint, stamped_at timestamp, value string"


def deliver(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` part folders in ``order_col`` order."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        (df.where(F.floor((F.col(order_col) - lo) / width) == i)
         .write.parquet(os.path.join(folder, f"part-{i}")))


def test_word_counts_stream_equals_batch(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "text_lines")
    deliver(lines, f"{scratch}/in", 3, "line_id")
    stream = words.word_counts(words.distinct_lines(
        spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1")
        .parquet(f"{scratch}/in/*")))
    got = runner.complete_result_table(stream, "wc_three_batches", f"{scratch}/t", f"{scratch}/c")
    expected = words.word_counts(words.distinct_lines(lines))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    assert len(VersionedTable(spark, f"{scratch}/t").committed_versions()) >= 3


def test_current_flights_stream_over_batches_equals_batch(spark, scratch):
    feed = read_table(spark, data_dir("odd"), "flight_feed")
    deliver(feed, f"{scratch}/in", 3, "line_id")
    rows = feed_ops.flight_messages(feed_ops.parse_feed(
        spark.readStream.schema("line_id bigint, sent_at timestamp, value string")
        .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in/*"))).select(
        *feed_ops.CURRENT_COLUMNS)
    table = runner.upsert_table(rows, f"{scratch}/t", f"{scratch}/c", feed_ops.merge_current,
                                feed_jobs.CURRENT_SCHEMA)
    expected = feed_ops.current_flights(feed_ops.messages(feed)).select(*feed_ops.CURRENT_COLUMNS)
    assert rows_of(table.read().collect()) == rows_of(expected.collect())


def test_file_sink_restart_writes_nothing_twice(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "text_lines")
    deliver(lines, f"{scratch}/all", 2, "line_id")
    for i in range(2):
        spark.read.parquet(f"{scratch}/all/part-{i}").write.parquet(f"{scratch}/in/part-{i}")
        stream = words.ingest_lines(words.distinct_lines(
            spark.readStream.schema(LINE_SCHEMA).parquet(f"{scratch}/in/*")))
        runner.append_files(stream, f"{scratch}/out", f"{scratch}/ck")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == out.select("line_id").distinct().count()
    assert out.count() == lines.select("line_id").distinct().count()


def stamped(spark, folder, batches):
    for i, batch in enumerate(batches):
        rows = [(100 * i + j, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), w)
                for j, (w, s) in enumerate(batch)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")


def test_watermark_emits_final_pairs_and_drops_late_rows(spark, scratch):
    stamped(spark, f"{scratch}/in", [[("aaaa", 10), ("bbbb", 20)],
                                     [("late1", 5), ("cccc", 30)],
                                     [("late2", 6), ("dddd", 40)]])
    stream = words.watermarked_long_words(
        spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1")
        .parquet(f"{scratch}/in/*"))
    runner.append_files(stream, f"{scratch}/out", f"{scratch}/ck")
    got = {r.word for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert "late2" not in got and "dddd" not in got
    assert {"aaaa", "late1", "bbbb"} <= got


def test_update_mode_emits_only_changed_words(spark, scratch):
    stamped(spark, f"{scratch}/in", [[("x y", 1)], [("x", 2)], [("z", 3)]])
    stream = words.running_word_counts(
        spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1")
        .parquet(f"{scratch}/in/*"))
    out = BatchOutputs(spark, f"{scratch}/out", "word string, count bigint")
    runner.per_batch(stream, f"{scratch}/ck", out.write, mode="update")
    got = sorted((r.batch_id, r.word, r["count"]) for r in out.read(with_batch_id=True).collect())
    assert got == [(0, "x", 1), (0, "y", 1), (1, "x", 2), (2, "z", 1)]


def test_versioned_table_replay_overwrites(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", "k string, n bigint")
    table.write(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    table.write(spark.createDataFrame([("a", 3)], "k string, n bigint"), 1)
    assert table.committed_versions() == [0, 1]
    assert [tuple(r) for r in table.read().collect()] == [("a", 3)]
    assert [tuple(r) for r in table.latest_before(1).collect()] == [("a", 1)]


def test_ground_transitions_stream_over_batches(spark, scratch):
    feed = read_table(spark, data_dir("odd"), "flight_feed")
    expected = rows_of(feed_ops.ground_transitions(feed_ops.messages(feed)).collect())
    # Three time-ordered deliveries, one micro-batch each: the per-batch job
    # carries the last flag per callsign across batches.
    secs = F.unix_seconds("sent_at")
    lo, hi = feed.agg(F.min(secs), F.max(secs)).first()
    width = (hi - lo) // 3 + 1
    target = f"{scratch}/tables/flight_feed.parquet"
    for i in range(3):
        (feed.where(F.floor((secs - lo) / width) == i).coalesce(1)
         .write.mode("append").parquet(target))
    got = feed_jobs.ground_transitions(spark, f"{scratch}/tables", max_files=1)
    assert rows_of(got.collect()) == expected
    assert got.sparkSession.read.parquet(target).inputFiles()


def test_stream_table_reads_folder_or_single_file(spark):
    s = stream_table(spark, data_dir("sf0.001"), "ticks")
    assert s.isStreaming and s.columns == ["timestamp", "value"]


def test_processing_time_trigger_keeps_running_until_stopped(spark, scratch):
    from streamlens.streaming.progress import attach

    log = attach(spark, f"{scratch}/log")
    stream = words.word_counts(stream_table(spark, data_dir("sf0.001"), "text_lines"))
    query = runner.complete_result_table(stream, "live_counts", f"{scratch}/t", f"{scratch}/c",
                                         trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    log.follow(query)
    log.finish()
    table = VersionedTable(spark, f"{scratch}/t").read()
    expected = words.word_counts(read_table(spark, data_dir("sf0.001"), "text_lines"))
    assert rows_of(table.collect()) == rows_of(expected.collect())
    logged = spark.read.parquet(f"{scratch}/log")
    assert logged.where(F.get_json_object("value", "$.numInputRows") > 0).count() >= 1


def test_progress_log_reports_a_run_that_does_not_end(spark, scratch):
    from streamlens.streaming.progress import attach

    with pytest.raises(TimeoutError):
        attach(spark, f"{scratch}/log").finish(timeout=0.1)


def test_versioned_table_ignores_unfinished_snapshots(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", "k string, n bigint")
    table.write(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    # A snapshot folder whose write never finished (no commit marker).
    spark.createDataFrame([("a", 9)], "k string, n bigint").write.parquet(table.snapshot_path(1))
    assert table.committed_versions() == [0]
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_bounded_first_sightings_forget_after_silence(spark, scratch):
    import json

    def line(callsign, sec):
        return json.dumps({"callsign": callsign, "country": "Spain", "longitude": 1.0,
                           "latitude": 40.0, "on_ground": False})

    # The batch with AB4 lets the watermark's eviction of AB1 take effect.
    batches = [[("AB1     ", 0), ("AB2     ", 5)], [("AB1     ", 60)],
               [("AB3     ", 4000)], [("AB4     ", 4050)], [("AB1     ", 4100)]]
    for i, batch in enumerate(batches):
        rows = [(10 * i + j, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s), line(c, s))
                for j, (c, s) in enumerate(batch)]
        (spark.createDataFrame(rows, "line_id bigint, sent_at timestamp, value string")
         .coalesce(1).write.parquet(f"{scratch}/in/b{i}"))
    stream = feed_ops.parse_feed(
        spark.readStream.schema("line_id bigint, sent_at timestamp, value string")
        .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in/*"))
    runner.append_files(feed_ops.first_sightings_bounded(stream, "10 minutes"),
                        f"{scratch}/out", f"{scratch}/ck")
    got = sorted((r.callsign.strip(), r.line_id) for r in spark.read.parquet(f"{scratch}/out").collect())
    # AB1 is reported again after more than ten minutes of silence.
    assert got == [("AB1", 0), ("AB1", 40), ("AB2", 1), ("AB3", 20), ("AB4", 30)]


def test_versioned_table_keeps_only_recent_snapshots_of_its_run(spark, scratch):
    older = VersionedTable(spark, f"{scratch}/t", "k string, n bigint")
    older.write(spark.createDataFrame([("a", 0)], "k string, n bigint"), 0)
    table = VersionedTable(spark, f"{scratch}/t", "k string, n bigint", retain_seconds=0)
    for b in range(1, 5):
        table.write(spark.createDataFrame([("a", b)], "k string, n bigint"), b)
    # Snapshot 0 came from another run and stays; this run keeps its newest two.
    assert table.committed_versions() == [0, 3, 4]
    assert [tuple(r) for r in table.read().collect()] == [("a", 4)]


def test_read_lines_from_text_files(spark, scratch):
    from streamlens.sources.streams import read_lines

    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/a.txt", "w", encoding="utf-8") as fh:
        fh.write("Apple a\nApple  b\n")
    lines = read_lines(spark, "text", path=f"{scratch}/lines")
    got = runner.memory_result_table(words.word_counts(lines), "text_file_counts")
    assert sorted((r.word, r["count"]) for r in got.collect()) == [
        ("", 1), ("Apple", 2), ("a", 1), ("b", 1)]


def test_bounded_state_dedupe_drops_close_copies(spark, scratch):
    from streamlens.operators.states import dedupe_states
    from streamlens.sources.tables import TABLE_SCHEMAS

    states = read_table(spark, data_dir("odd"), "state_vectors")
    secs = F.unix_seconds("snapshot_time")
    lo, hi = states.agg(F.min(secs), F.max(secs)).first()
    width = (hi - lo) // 3 + 1
    for i in range(3):
        (states.where(F.floor((secs - lo) / width) == i).coalesce(1)
         .write.parquet(f"{scratch}/in/part-{i}"))
    stream = (spark.readStream.schema(TABLE_SCHEMAS["state_vectors"])
              .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in/*"))
    runner.append_files(dedupe_states(stream, forget_after="1 hour"), f"{scratch}/out",
                        f"{scratch}/ck")
    out = spark.read.parquet(f"{scratch}/out")
    # The stored copies of a poll are close together, so the bounded form is exact here.
    assert out.count() == out.select("snapshot_time", "icao24").distinct().count()
    assert out.count() == states.select("snapshot_time", "icao24").distinct().count()


def test_job_with_a_lasting_trigger_serves_its_table(spark):
    from streamlens.plans import ticks

    query = ticks.tick_window_counts(spark, data_dir("sf0.001"), trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
        # Every tick lies in two sliding windows.
        counted = spark.table("tick_window_counts").agg(F.sum("count")).first()[0]
        assert counted == 2 * read_table(spark, data_dir("sf0.001"), "ticks").count()
    finally:
        query.stop()
