"""Tokenising and word operators on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from streamlens.functions.text import is_blank, split_words, token_count
from streamlens.operators import words

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def lines_df(spark, values):
    rows = [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(" x  y ",), ("",), (None,), ("a\tb\r",)], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["", "x", "", "y", ""], [""], None, ["a\tb\r"]]
    counts = [r[0] for r in df.select(token_count("value")).collect()]
    assert counts[:2] == [5, 1]


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), ("  \t\r",), (" a ",), (" ",)], "value string")
    assert [r[0] for r in df.select(is_blank("value")).collect()] == [True, True, False, False]


def test_word_counts_keep_case_and_punctuation(spark):
    df = lines_df(spark, ["red Red red,", "red", "a  b"])
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"red": 2, "Red": 1, "red,": 1, "a": 1, "": 1, "b": 1}
    assert sum(got.values()) == 7


def test_frequent_prefixed_words_threshold_is_strict(spark):
    values = (["Apple"] * 6 + ["Acorn"] * 5 + ["apple"] * 7 + ["Árbol"] * 6
              + ["A%b"] * 6 + ["Ax_"] * 5)
    got = {r.word: r["count"] for r in
           words.frequent_prefixed_words(lines_df(spark, [" ".join(values)])).collect()}
    assert got == {"Apple": 6, "A%b": 6}


def test_long_words_count_code_points(spark):
    composed = "año"          # three code points
    decomposed = "año"       # four code points
    df = lines_df(spark, [f"{composed} {composed}s {decomposed} casa Casa"])
    got = {r.word for r in words.stamped_long_words(df).collect()}
    assert got == {composed + "s", decomposed, "casa", "Casa"}


def test_stamped_long_words_collapse_within_a_stamp(spark):
    rows = [(1, T0, "word word"), (2, T0, "word"), (3, T0 + dt.timedelta(seconds=1), "word")]
    df = spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")
    assert words.stamped_long_words(df).count() == 2


def test_line_tokens_round_trip(spark):
    values = [" x  y ", "", "one", "tab\there  end "]
    toks = words.line_tokens(lines_df(spark, values))
    back = (toks.groupBy("line_id")
            .agg(F.array_join(F.sort_array(F.collect_list(F.struct("position", "word")))
                              .getField("word"), " ").alias("v"))
            .orderBy("line_id").collect())
    assert [r.v for r in back] == values


def test_first_seen_words_use_smallest_line_id(spark):
    rows = [(5, T0, "b a"), (2, T0 + dt.timedelta(hours=1), "a"), (9, T0 - dt.timedelta(hours=1), "b")]
    df = spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")
    got = {r.word: (r.first_line_id, r.first_stamped_at) for r in words.first_seen_words(df).collect()}
    assert got == {"a": (2, T0 + dt.timedelta(hours=1)), "b": (5, T0)}


def test_distinct_lines_drop_redeliveries(spark):
    rows = [(1, T0, "a b"), (1, T0, "a b"), (2, T0, "a")]
    df = spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")
    got = {r.word: r["count"] for r in words.word_counts(words.distinct_lines(df)).collect()}
    assert got == {"a": 2, "b": 1}


def test_top_words_ties_by_word(spark):
    df = lines_df(spark, ["b a c b a c d"])
    got = [(r["rank"], r.word, r["count"]) for r in
           words.top_words(words.word_counts(df), n=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_word_window_counts_each_line_in_two_windows(spark):
    rows = [(1, dt.datetime(1970, 1, 1, 0, 0, 7), "x x")]
    df = spark.createDataFrame(rows, "line_id bigint, stamped_at timestamp, value string")
    got = sorted((r.window_start, r["count"]) for r in words.word_window_counts(df).collect())
    assert got == [(dt.datetime(1970, 1, 1, 0, 0, 0), 2), (dt.datetime(1970, 1, 1, 0, 0, 5), 2)]
