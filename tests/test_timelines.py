"""Take-offs and visits are reported as they happen and survive restarts."""

import json

from pyspark.sql import functions as F

from streamlens.plans import feed
from streamlens.streaming.timelines import REPORT_SCHEMA, _transitions, standing_reports


def deliver(spark, folder, flags):
    """One part file of made-up feed lines: (line id, minute of the day, on the ground)."""
    rows = [(i, minute, json.dumps({"callsign": "IB1", "country": "Spain", "on_ground": ground})) for i, minute, ground in flags]
    frame = spark.createDataFrame(rows, "line_id bigint, minute int, value string")
    at = F.timestamp_seconds(F.unix_timestamp(F.lit("2026-03-02"), "yyyy-MM-dd") + F.col("minute") * 60)
    frame.select("line_id", at.alias("sent_at"), "value").coalesce(1).write.mode("append").parquet(f"{folder}/flight_feed.parquet")


def test_each_transition_comes_with_the_batch_that_shows_it(spark, scratch):
    deliveries = [
        ([(1, 0, True), (2, 10, True), (2, 10, True)], []),
        ([(3, 70, False), (4, 200, False)], [(3, "takeoff", False)]),
        ([(3, 70, False)], []),
        # A landing that comes late splits the flight, so the flight goes on with another take-off.
        ([(5, 150, True)], [(5, "landing", False), (4, "takeoff", False)]),
        # An earlier take-off takes the place of the one reported first.
        ([(6, 60, False)], [(6, "takeoff", False), (3, "takeoff", True)]),
        ([(7, 6000, True)], [(7, "landing", False)]),
        # Too far behind the newest hour.
        ([(8, 30, False)], []),
    ]
    reports = lambda: spark.read.schema(REPORT_SCHEMA).parquet(f"{scratch}/out")
    seen = set()
    for number, (flags, expected) in enumerate(deliveries):
        deliver(spark, scratch, flags)
        # Every call restarts the stream on its checkpoint.
        feed.follow_ground_transitions(spark, f"{scratch}", f"{scratch}/out", f"{scratch}/checkpoint")
        found = {(r["line_id"], r["transition"], r["withdrawn"]) for r in reports().collect()}
        assert found - seen == set(expected), number
        assert reports().count() == len(found)
        seen = found
    standing = standing_reports(reports()).collect()
    assert {r["line_id"] for r in standing} == {4, 5, 6, 7}


def test_hours_that_are_not_at_hand_show_no_transition():
    flags = {1: [(1, 1, True, None)], 5: [(5, 2, False, None)], 6: [(6, 3, True, None)]}
    assert _transitions(flags, [1, 3, 5, 6]) == {(6, 3, True, None)}
