"""Bounded-memory estimates against exact answers on built data."""

import math
import random


from streamlens.operators import sketches


def skewed_words(spark, n=60000, seed=11):
    rnd = random.Random(seed)
    # Zipf-like vocabulary: a few heavy words and a long tail.
    vocab = [f"w{i}" for i in range(5000)] + ["", "Año", "año"]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    words = rnd.choices(vocab, weights=weights, k=n)
    return spark.createDataFrame([(w,) for w in words], "word string").repartition(7)


def test_heavy_hitters_bounds(spark):
    df = skewed_words(spark)
    n = df.count()
    exact = {r.word: r["count"] for r in df.groupBy("word").count().collect()}
    got = {r.word: r.estimated_count for r in
           sketches.frequent_items(df, "word", support=0.001, error=0.0001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * n


def test_heavy_hitters_small_counter_budget_still_bounded(spark):
    df = skewed_words(spark, n=20000, seed=5)
    n = df.count()
    exact = {r.word: r["count"] for r in df.groupBy("word").count().collect()}
    got = {r.word: r.estimated_count for r in
           sketches.frequent_items(df, "word", support=0.02, error=0.005).collect()}
    assert all(exact[w] >= 0.015 * n for w in got)
    assert all(w in got for w, c in exact.items() if c >= 0.02 * n)
    assert all(abs(got[w] - exact[w]) <= 0.005 * n for w in got)


def test_approx_distinct_small_sets_exact_and_large_within_bound(spark):
    rows = [("small", f"s{i % 7}") for i in range(100)]
    rows += [("big", f"b{i}") for i in range(20000)] + [("big", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(sketches.approx_distinct("v").alias("n")).collect()}
    assert got["small"] == 7
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(1)
    values = [rnd.gauss(200, 40) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    p50, p95 = df.select(sketches.approx_quantiles("v", [0.5, 0.95]).alias("q")).first().q
    ordered = sorted(values)
    n = len(values)
    for p, got in ((0.5, p50), (0.95, p95)):
        rank = ordered.index(got) + 1
        assert abs(rank - math.ceil(p * n)) <= 0.01 * n
