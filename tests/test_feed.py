"""Feed parsing, validation, classification and flight operators."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from streamlens.functions.feed import IBERIA, encode_record, in_rectangle, vertical_state
from streamlens.operators import feed as ops
from streamlens.plans import feed as feed_plans
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def feed_df(spark, values, step_s=10):
    rows = [(i, T0 + dt.timedelta(seconds=step_s * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, sent_at timestamp, value string")


# Made-up feed lines for the test, covering each defect the feed can carry.
CASES = [
    ('{"callsign":"AB12    ","country":"Spain","longitude":-3,"latitude":40.5,'
     '"velocity":200.25,"vertical_rate":0,"on_ground":false}', False, None),
    ('{"callsign":"AB12    ","velocity":"225.55"}', True, "bad_field"),
    ('{"callsign":"AB12    ","velocity":"NaN"}', True, "bad_field"),
    ('{"callsign":7,"country":"Spain"}', True, "bad_field"),
    ('{"callsign":"X","on_ground":"true"}', True, "bad_field"),
    ('{"callsign":"X","vertical_rate":NaN,"extra":{"a":[1]}}', False, None),
    ('{"country":"S\\u00e3o Tom\\u00e9"}', False, None),
    ('[{"callsign":"X"}]', True, "not_object"),
    ('﻿{"callsign":"X"}', True, "not_object"),
    ("", True, "not_object"),
    ("   ", True, "not_object"),
    ("ping", True, "not_object"),
    ('{"callsign":"X","country":"Sp', True, "not_object"),
    ("{'callsign': 'X'}", True, "not_object"),
    ('  {"callsign": null, "country": null}  ', False, None),
]


def test_parse_flags_and_reasons(spark):
    df = feed_df(spark, [c[0] for c in CASES])
    parsed = ops.parse_feed(df, keep=("line_id", "value")).orderBy("line_id").collect()
    for row, (_, malformed, reason) in zip(parsed, CASES):
        assert row.malformed == malformed, row.value
    rej = {r.line_id: r.reason for r in ops.rejects(
        ops.parse_feed(df, keep=("line_id", "sent_at", "value"))).collect()}
    assert rej == {i: c[2] for i, c in enumerate(CASES) if c[1]}


def test_parse_values(spark):
    df = feed_df(spark, [c[0] for c in CASES])
    p = {r.line_id: r for r in ops.parse_feed(df).collect()}
    assert p[0].callsign == "AB12    " and p[0].longitude == -3.0 and p[0].vertical_rate == 0.0
    assert p[0].on_ground is False and p[0].velocity == 200.25
    assert p[1].callsign == "AB12    " and p[1].velocity is None
    assert p[2].velocity is None
    assert p[3].callsign is None and p[3].country == "Spain"
    assert p[4].on_ground is None and p[4].callsign == "X"
    assert math.isnan(p[5].vertical_rate)
    assert p[6].country == "São Tomé"
    assert all(getattr(p[7], f) is None for f in ops.FIELDS)
    assert p[14].callsign is None and not p[14].malformed


def test_vertical_state(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (-0.0,), (3.0,), (float("nan"),), (None,)], "r double")
    assert [r[0] for r in df.select(vertical_state("r")).collect()] == [-1, 0, 0, 1, 1, None]


def test_rectangle_edges_included_and_nulls_outside(spark):
    b = IBERIA
    pts = [(b["lat_min"], b["lon_min"]), (b["lat_max"], b["lon_max"]), (40.0, 0.0),
           (b["lat_min"] - 1e-9, 0.0), (40.0, b["lon_max"] + 1e-9), (None, 0.0),
           (float("nan"), 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(in_rectangle("lat", "lon")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_encode_then_parse_round_trip(spark):
    rows = [("AB12    ", "Spain", -3.5, 40.25, 200.0, None), (None, "Späin\"", None, None, 0.1, -2.0)]
    df = spark.createDataFrame(rows, "callsign string, country string, longitude double, "
                                     "latitude double, velocity double, vertical_rate double")
    enc = df.select(encode_record(**{c: F.col(c) for c in df.columns}).alias("value"))
    for line, src in zip([r.value for r in enc.collect()], rows):
        obj = json.loads(line)
        assert list(obj) == df.columns
        assert tuple(obj.values()) == src
    back = ops.parse_feed(enc.withColumn("line_id", F.lit(1)), keep=()).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def msg(callsign, sec, on_ground=False, country="Spain", **extra):
    obj = {"callsign": callsign, "country": country, "longitude": 1.0, "latitude": 40.0,
           "velocity": 100.0, "vertical_rate": 0, "on_ground": on_ground}
    obj.update(extra)
    return sec, json.dumps(obj)


def timed_feed(spark, items):
    rows = [(i, T0 + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(items)]
    return spark.createDataFrame(rows, "line_id bigint, sent_at timestamp, value string")


def test_flights_by_country_ignore_resends(spark):
    base = [msg("AB1     ", 0), msg("AB2     ", 0), msg("        ", 0), msg(None, 0),
            msg("AB1     ", 0, country=None), msg("AB1", 0)]
    once = {(r.country, r.flights) for r in ops.flights_by_country(
        ops.messages(timed_feed(spark, base))).collect()}
    thrice = {(r.country, r.flights) for r in ops.flights_by_country(
        ops.messages(timed_feed(spark, base * 3))).collect()}
    assert once == thrice == {("Spain", 3), (None, 1)}


def test_message_counts_triple_with_resends(spark):
    base = [msg("AB1     ", 0), msg("AB2     ", 0, vertical_rate=-1), "ping"]
    base = [b if isinstance(b, tuple) else (0, b) for b in base]
    one = {r.country: r["count"] for r in ops.messages_by_country(ops.messages(timed_feed(spark, base))).collect()}
    three = {r.country: r["count"] for r in ops.messages_by_country(ops.messages(timed_feed(spark, base * 3))).collect()}
    assert three == {k: 3 * v for k, v in one.items()}


def test_ground_transitions_sequence(spark):
    flags = [True, True, False, False, True]
    items = [msg("FL1     ", 10 * i, on_ground=g) for i, g in enumerate(flags)]
    items += [msg("FL1     ", 10, on_ground=True)]          # re-sent copy, new line id
    items += [msg("FL2     ", 5, on_ground=False)]
    got = [(r.sent_at, r.transition) for r in
           ops.ground_transitions(ops.messages(timed_feed(spark, items)), segment_seconds=15)
           .orderBy("sent_at").collect()]
    assert got == [(T0 + dt.timedelta(seconds=20), "takeoff"),
                   (T0 + dt.timedelta(seconds=40), "landing")]


def test_current_and_new_flights_ties_and_late_messages(spark):
    items = [msg("FL1     ", 100, country="A"), msg("FL1     ", 50, country="B"),
             msg("FL1     ", 100, country="C"), msg("FL1     ", 10, country="D")]
    msgs = ops.messages(timed_feed(spark, items))
    cur = ops.current_flights(msgs).collect()
    assert [(r.line_id, r.country) for r in cur] == [(2, "C")]
    first = ops.new_flights(msgs).collect()
    assert [(r.line_id, r.country) for r in first] == [(3, "D")]


def test_merge_current_never_takes_older(spark):
    items = [msg("FL1     ", 100, country="new")]
    current = ops.current_flights(ops.messages(timed_feed(spark, items)))
    late = ops.current_flights(ops.messages(timed_feed(spark, [msg("FL1     ", 5, country="old")])))
    merged = ops.merge_current(current, late).collect()
    assert [r.country for r in merged] == ["new"]


def test_reappearances_after_silence(spark):
    items = [msg("FL1     ", 0), msg("FL1     ", 60), msg("FL1     ", 60 + 1800),
             msg("FL1     ", 60 + 1801 + 1800)]
    got = [r.line_id for r in ops.flight_reappearances(
        ops.messages(timed_feed(spark, items)), segment_seconds=120).collect()]
    assert sorted(got) == [0, 3]


def test_sample_is_repeatable_and_whole_when_small(spark):
    df = timed_feed(spark, [msg("A", 0)] * 3)
    assert ops.sample_messages(df, n=5).count() == 3
    big = timed_feed(spark, [msg("A", i) for i in range(50)])
    a = [r.line_id for r in ops.sample_messages(big).collect()]
    b = [r.line_id for r in ops.sample_messages(big).collect()]
    assert a == b and len(set(a)) == 5


def test_late_lines(spark):
    secs = [0, 10, 20, 5, 19, 30, 28.5, 29.5]
    rows = [(i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "line_id bigint, sent_at timestamp")
    got = [(r.line_id, r.lag_ms) for r in ops.late_lines(df, "sent_at").orderBy("line_id").collect()]
    assert got == [(3, 15000), (6, 1500)]


def test_position_jumps_against_brute_force(spark):
    import numpy as np
    import pandas as pd

    folder = data_dir("odd")
    msgs = ops.messages(spark.read.parquet(f"{folder}/flight_feed.parquet"))
    got = ops.position_jumps(msgs, segment_seconds=120).toPandas()
    pdf = (msgs.where(~F.col("malformed") & ops.usable_callsign("callsign")
                      & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                      & ~F.isnan("latitude") & ~F.isnan("longitude"))
           .select("line_id", *ops.FIELDS, "sent_at").toPandas())
    # A record sent again within a minute is a copy.
    pdf["key"] = pdf[ops.FIELDS].astype(str).agg("|".join, axis=1)
    pdf = pdf.sort_values(["sent_at", "line_id"])
    since = pdf.sent_at - pdf.groupby("key").sent_at.shift(1)
    pdf = pdf[~(since <= pd.Timedelta(seconds=60))].drop(columns="key")
    pdf = pdf.sort_values(["callsign", "sent_at", "line_id"])
    prev = pdf.groupby("callsign").shift(1)
    lat1, lon1 = np.radians(prev.latitude), np.radians(prev.longitude)
    lat2, lon2 = np.radians(pdf.latitude), np.radians(pdf.longitude)
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    dist = 2 * 6_371_000.0 * np.arcsin(np.minimum(1.0, np.sqrt(a)))
    secs = (pdf.sent_at - prev.sent_at).dt.total_seconds()
    jump = np.where(secs > 0, dist / secs.where(secs > 0) > 340.0, dist > 0)
    expected = pdf[prev.line_id.notna() & pd.Series(jump, index=pdf.index).astype(bool)]
    assert sorted(got.line_id) == sorted(expected.line_id)


def test_position_jumps_resent_copy_is_not_a_jump(spark):
    items = [msg("FL1     ", 0), msg("FL1     ", 0), msg("FL1     ", 10, longitude=1.01),
             msg("FL1     ", 15),                    # re-sent older snapshot
             msg("FL1     ", 20, longitude=9.0)]
    got = ops.position_jumps(ops.messages(timed_feed(spark, items))).collect()
    assert [r.line_id for r in got] == [4]
    assert got[0].implied_speed_ms > 340


def test_position_jumps_compare_an_aircraft_back_at_its_gate(spark):
    items = [msg("FL1     ", 0), msg("FL1     ", 4000, longitude=3.0), msg("FL1     ", 86400),
             msg("FL1     ", 86410, longitude=3.0)]
    got = ops.position_jumps(ops.messages(timed_feed(spark, items))).collect()
    assert [(r.line_id, r.previous_line_id) for r in got] == [(3, 2)]


def test_position_jumps_parse_each_line_once(spark, capsys):
    feed_plans.feed_position_jumps(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "from_json" not in plan and "Join" not in plan
