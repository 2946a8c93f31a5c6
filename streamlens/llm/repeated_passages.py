"""Exact repeated passages: word windows found through difference-cover anchors.

Two equal windows of W words start at arbitrary positions i and j.  For a
difference cover D modulo p there is a shift below p that brings both
positions into D, so it is enough to fingerprint short anchors (W - p + 1
words) at positions in D: equal windows always share an aligned anchor.  Only
windows around anchors that several documents share are then compared in
full.  Exact copies of a document need no comparison at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

# A perfect difference cover: every remainder modulo 31 is a difference of two of these.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_COVERED = np.isin(np.arange(PERIOD), COVER)


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the anchors of every document with their first word."""
    width = window - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            found = w.words(part.column("text"))
            counts = np.diff(found.splits)
            starts, rows = w.window_starts(found.splits, width)
            at = starts - found.splits[rows]
            chosen = _COVERED[at % PERIOD] & (counts[rows] >= window)
            starts, rows, at = starts[chosen], rows[chosen], at[chosen]
            yield pa.record_batch(
                [pa.array(w.windows(found.values, starts, width).view(np.int64)),
                 part.column("doc_id").take(pa.array(rows)), pa.array(at.astype(np.int32))],
                ["anchor", "doc_id", "at"])

    return docs.mapInArrow(find, "anchor bigint, doc_id bigint, at int")


def _near(counts: np.ndarray, spots: pa.ListArray, before: int, after: int) -> np.ndarray:
    """Mark positions from ``before`` ahead of a spot up to ``after`` past it.

    Positions of all rows lie behind one another; ``counts`` has their number per row.
    """
    first = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(spots)), spots.value_lengths().fill_null(0).to_numpy(False))
    at = spots.flatten().to_numpy(False).astype(np.int64)
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, first[rows] + np.maximum(at - before, 0), 1)
    np.add.at(change, first[rows] + np.minimum(at + after, counts[rows]), -1)
    return np.cumsum(change)[:-1] > 0


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the full windows that contain a shared anchor (``spots``)."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            found = w.words(part.column("text"))
            starts, rows = w.window_starts(found.splits, window)
            counts = np.maximum(np.diff(found.splits) - window + 1, 0)
            chosen = _near(counts, part.column("spots"), PERIOD - 1, 1)
            starts, rows = starts[chosen], rows[chosen]
            at = (starts - found.splits[rows]).astype(np.int32)
            yield pa.record_batch(
                [pa.array(w.windows(found.values, starts, window).view(np.int64)),
                 part.column("doc_id").take(pa.array(rows)), pa.array(at)],
                ["passage", "doc_id", "at"])

    return docs.mapInArrow(extend, "passage bigint, doc_id bigint, at int")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Remove the words of the windows that start at ``repeats`` from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            texts = part.column("text").to_pylist()
            lists = [(text or "").encode().split() for text in texts]
            counts = np.array([len(x) for x in lists])
            whole = part.column("is_copy").to_numpy(False) & (counts >= window)
            gone = _near(counts, part.column("repeats"), 0, window)
            ends = np.cumsum(counts)
            kept, removed = [], []
            for found, copy, end in zip(lists, whole, ends):
                mask = gone[end - len(found):end]
                if copy:
                    found, n = [], len(found)
                else:
                    n = int(mask.sum())
                    if n:
                        found = [word for word, drop in zip(found, mask.tolist()) if not drop]
                kept.append(b" ".join(found).decode())
                removed.append(n)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(counts), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of ``window`` words or more that an earlier document has.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A word goes when
    some window of ``window`` words (at least 40) covers it whose word sequence
    also occurs in a document with a smaller id.  Returns each row's ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the kept words, one space between
    them).  A null text has no words.  Rows with a null id are left out; rows
    that repeat an id are taken as the same document and each returned.
    """
    if window < 40:
        raise ValueError("window must have 40 words or more")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    digest = F.unhex(F.md5("text")).alias("digest")
    ids = docs.select("doc_id", digest)
    first = ids.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = staged(ids.join(first, "digest").where("doc_id > first_id").select("doc_id").distinct(), "exact-copies")

    found = anchors(docs, window)
    shared = (found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    spots = (found.join(shared, "anchor").join(copies, "doc_id", "left_anti")
             .groupBy("doc_id").agg(F.collect_set("at").alias("spots")))
    texts = docs.repartition("doc_id")
    passages = staged(_windows(texts.join(spots, "doc_id"), window), "shared-windows")
    earliest = (passages.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("passage", "low"))
    repeats = (passages.join(earliest, "passage").where("doc_id > low")
               .groupBy("doc_id").agg(F.collect_set("at").alias("repeats")))
    marked = (texts.join(repeats, "doc_id", "left")
              .join(copies.withColumn("is_copy", F.lit(True)), "doc_id", "left"))
    return _cut(marked.withColumn("is_copy", F.coalesce("is_copy", F.lit(False))), window)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every stored document after removing repeated 50-word passages."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
