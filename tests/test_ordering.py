"""Skew-safe order operators against plain window functions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.operators.ordering import first_by, last_by, previous_in_key, running_max_before
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 2)


def test_running_max_before_matches_window_across_blocks(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(0, 5000), 1200)
    rows = [(i, T0 + dt.timedelta(seconds=rnd.randint(0, 3600))) for i in ids]
    df = spark.createDataFrame(rows, "id bigint, t timestamp")
    # Blocks of 16 ids, so there are many blocks and several blocks of blocks.
    got = running_max_before(df, "id", "t", block=16)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("high", F.max("t").over(w))
    assert rows_of(got.select("id", "t", "high").collect()) == \
        rows_of(expected.select("id", "t", "high").collect())


def test_previous_in_key_matches_lag_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 else f"K{rnd.randint(0, 40)}"   # a third of rows on other keys
        rows.append((i, key, T0 + dt.timedelta(seconds=rnd.randint(0, 7200)), rnd.random() < 0.5))
    rows.append((5000, None, T0, True))                         # a null key is a key too
    df = spark.createDataFrame(rows, "id bigint, k string, t timestamp, flag boolean")
    got = previous_in_key(df, "k", "t", ["id"], ["flag", "t"], segment_seconds=60)
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = df.select("*", F.lag("flag").over(w).alias("prev_flag"),
                         F.lag("t").over(w).alias("prev_t"))
    cols = ["id", "k", "t", "flag", "prev_flag", "prev_t"]
    assert rows_of(got.select(*cols).collect()) == rows_of(expected.select(*cols).collect())


def test_first_and_last_by(spark):
    rows = [("a", 2, 1, "x"), ("a", 1, 5, "y"), ("a", 1, 7, None), ("b", 3, 0, "z")]
    df = spark.createDataFrame(rows, "k string, t int, tie int, v string")
    first = {r.k: (r.t, r.tie, r.v) for r in first_by(df, "k", ["t", "tie"], ["t", "tie", "v"]).collect()}
    last = {r.k: (r.t, r.tie, r.v) for r in last_by(df, "k", ["t", "tie"], ["t", "tie", "v"]).collect()}
    assert first == {"a": (1, 5, "y"), "b": (3, 0, "z")}
    assert last == {"a": (2, 1, "x"), "b": (3, 0, "z")}
