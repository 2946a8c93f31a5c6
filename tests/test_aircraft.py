"""Encounters and flights of aircraft against SQL and plain loops."""

import datetime as dt
import math
import random

import pytest

from streamlens.operators.encounters import close_encounters
from streamlens.operators.runs import tracked_flights
from streamlens.plans import states
from tests.conftest import assert_same, data_dir, duck

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("snapshot_time timestamp, icao24 string, latitude double, longitude double, baro_altitude double, "
          "on_ground boolean, callsign string")


def km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["close_encounters", "tracked_flights"])
def test_equals_sql(spark, name, data):
    found = getattr(states, name)(spark, data_dir(data))
    assert_same(found, duck(data_dir(data), getattr(states, f"{name.upper()}_SQL")), approx_floats=True)


@pytest.mark.parametrize("centre", [(0, 0), (10, 180), (-45.3, -180), (90.0, 0), (-89.95, 77), (40.4, -3.7)])
def test_encounters_anywhere(spark, centre):
    rnd = random.Random(str(centre))
    rows = []
    for poll in range(4):
        for i in range(60):
            lat = max(-90.0, min(90.0, centre[0] + rnd.uniform(-0.3, 0.3)))
            lon = (centre[1] + rnd.uniform(-0.3, 0.3) / max(math.cos(math.radians(lat)), 0.002) + 180) % 360 - 180
            rows.append((START + dt.timedelta(seconds=10 * poll), f"{i:06x}", lat, lon, rnd.choice([None, 0.0, 304.8, 5000.0]), False, None))
    expected = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[0] == b[0] and km(a[2:4], b[2:4]) < 9.26:
                polls = expected.setdefault((a[1], b[1]), [0, 0])
                polls[0] += 1
                polls[1] += None not in (a[4], b[4]) and abs(a[4] - b[4]) < 304.8
    found = close_encounters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["icao24_a"], r["icao24_b"]): [r["polls"], r["conflicts"]] for r in found} == expected and expected


def test_flights_equal_a_loop_over_each_aircraft(spark):
    rnd = random.Random(3)
    rows = []
    for aircraft in ("aaa", "bbb", "ccc"):
        at, ground = START, True
        for _ in range(400):
            at += dt.timedelta(seconds=rnd.choice([10, 60, 600, 1800, 1801, 4000]))
            ground = ground if rnd.random() < 0.9 else not ground
            position = (rnd.uniform(40, 41), rnd.uniform(179, 180)) if rnd.random() < 0.7 else (None, None)
            rows.append((at, aircraft, *position, rnd.choice([None, rnd.uniform(0, 9000)]), ground, rnd.choice([None, "   ", "IB1 ", "IB2 "])))
    expected, previous, flight = [], None, None
    for row in rows:
        near = previous and previous[1] == row[1] and row[0] - previous[0] <= dt.timedelta(minutes=30)
        if row[5]:
            if flight and near and not previous[5]:
                flight["landed"] = True
            flight = None
        else:
            if not (flight and near):
                flight = {"took_off": bool(near and previous[5]), "landed": False, "rows": []}
                expected.append(flight)
            flight["rows"].append(row)
        previous = row
    plain = set()
    for f in expected:
        spots = [r[2:4] for r in f["rows"] if r[2] is not None]
        names = [r[6] for r in f["rows"] if r[6] and r[6].strip()]
        heights = [r[4] for r in f["rows"] if r[4] is not None]
        plain.add((f["rows"][0][1], f["rows"][0][0], f["rows"][-1][0], len(f["rows"]), f["took_off"], f["landed"],
                   names[-1] if names else None, round(sum(map(km, spots, spots[1:])), 5), max(heights, default=None)))
    found = {(r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), *r[3:7], round(r[7], 5), r[8])
             for r in map(tuple, tracked_flights(spark.createDataFrame(rows, SCHEMA), segment_seconds=3600).collect())}
    assert found == plain
