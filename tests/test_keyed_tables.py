"""Tables that take changes only, against a plain dictionary."""

import random

from pyspark.sql import functions as F

from streamlens.streaming.versioned import KeyedTable

SCHEMA = "word string, count bigint"


def add_up(current, rows):
    if current is not None:
        rows = current.unionByName(rows)
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def contents(frame):
    return {r["word"]: r["count"] for r in frame.collect()}


def test_batches_rewrite_only_the_parts_they_touch(spark, scratch):
    rng = random.Random(5)
    # Made-up words: one large batch, then small ones with repeats, a null key and no rows at all.
    batches = [[f"w{i}" for i in range(500)], ["w1", "w1", None], [], [f"w{rng.randrange(900)}" for _ in range(4)], [None]]
    table, expected, before = KeyedTable(spark, f"{scratch}/t", SCHEMA), {}, {}
    for i, batch in enumerate(batches):
        before[i] = dict(expected)
        table.merge(spark.createDataFrame([(w, 1) for w in batch], SCHEMA), i, add_up)
        for word in batch:
            expected[word] = expected.get(word, 0) + 1
        assert contents(table.read()) == expected
        rewritten = [v for v in table.part_versions().values() if v == i]
        assert len(rewritten) <= min(len(set(batch)), table.parts)
    assert len(table.part_versions()) == table.parts
    # A batch that runs again after a failure counts once.
    table.merge(spark.createDataFrame([(None, 1)], SCHEMA), 4, add_up)
    assert contents(table.read()) == expected
    assert contents(KeyedTable(spark, f"{scratch}/t", SCHEMA).latest_before(4)) == before[4]


def test_replaced_parts_of_the_same_run_are_removed(spark, scratch):
    row = spark.createDataFrame([("a", 1)], SCHEMA)
    KeyedTable(spark, f"{scratch}/t", SCHEMA).merge(row, 0, add_up)
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, retain_seconds=0)
    for i in range(1, 5):
        table.merge(row, i, add_up)
    # Part 0 came from another run and stays; of this run's, a replay of the last batch needs the one before.
    assert [v for v in range(5) if table._parts_in(f"{table.snapshot_path(v)}/table")] == [0, 3, 4]
    assert contents(table.read()) == {"a": 5}


def test_empty_table(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([], SCHEMA), 0, add_up)
    assert table.read().collect() == []
