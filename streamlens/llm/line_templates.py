"""Boilerplate lines, found as recurring templates in a fixed-depth tree.

A line descends the tree by its number of words and its leading words, where
words with digits count as variable fields.  At the leaf it belongs to its own
template and to those in which one of the remaining sections is a variable
field, so lines that differ in a name or a title still meet.  What is left of
a template must say something: rows of numbers and numbered headings are
content.  A template recurs when it stands in many different documents.
Copies of a document repeat its lines too, so each group of near-duplicates
counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.near_duplicates import near_duplicates
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

LEADING_WORDS = 2
SECTIONS = 4
# Constant words that a template has at least beside numbers, and beside a variable section.
LEAST_BY_NUMBERS = 2
LEAST_BY_SECTION = 3
# Different documents in which a template recurs, however many documents there are.
LEAST_DOCUMENTS = 10
# Bands of the sketches that find near-duplicates: enough to hold groups of copies together.
COPY_BANDS = 8

_FIELD = np.uint64(0x1D8E4E27C47D124F)
_DIGIT = np.zeros(256, np.int64)
_DIGIT[ord("0"):ord("9") + 1] = 1


def _lines(column: pa.Array) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """Words of every line (numbers as fields), each line's row, and its number in the row."""
    data, offsets = w.text_bytes(column)
    breaks = np.flatnonzero(data == 0x0A) + 1
    rows = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks - 1, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    found = w.words_in(data, np.append(starts, len(data)))
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    values = np.where(digits[found.ends] > digits[found.starts], _FIELD, found.values)
    number = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return w.Words(values, found.splits), rows, number


def templates(lines: w.Words) -> list[np.ndarray]:
    """Fingerprints of each line's templates: its own, then one per variable section (0: none)."""
    first, last = lines.splits[:-1], lines.splits[1:]
    size = last - first
    constants = np.append(0, np.cumsum(lines.values != _FIELD))
    within = lambda a, b: constants[b] - constants[a]
    span = w.Spans(lines.values)
    count = size.astype(np.uint64)
    numbers = size - within(first, last)
    telling = (numbers == 0) | (within(first, last) >= np.maximum(numbers, LEAST_BY_NUMBERS))
    out = [np.where((size > 0) & telling, w.mixed(span(first, last) + count), 0).astype(np.uint64)]
    body = np.minimum(first + LEADING_WORDS, last)
    for section in range(SECTIONS):
        a = body + (last - body) * section // SECTIONS
        b = body + (last - body) * (section + 1) // SECTIONS
        key = w.mixed(w.mixed(span(first, a) + count) + span(b, last) * np.uint64(2 * section + 3))
        telling = within(first, a) + within(b, last) >= LEAST_BY_SECTION
        out.append(np.where((b > a) & telling, key, 0).astype(np.uint64))
    return out


def _places(docs: DataFrame) -> DataFrame:
    """One row per document line that has words, with its templates."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            lines, rows, number = _lines(part.column("text"))
            filled = np.flatnonzero(np.diff(lines.splits))
            keys = np.stack([key[filled] for key in templates(lines)], 1)
            flat = pa.array(keys.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), flat)
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(rows[filled])), pa.array(number[filled].astype(np.int32)), lists],
                ["doc_id", "line", "templates"])

    return docs.mapInArrow(parse, "doc_id bigint, line int, templates array<bigint>")


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Numbers of the lines of each document that follow a recurring template.

    A template recurs when it stands in ``least_documents`` or more documents,
    where near-duplicates of each other count once.  Returns ``doc_id, lines``; documents without such lines do not
    appear.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    lines = staged(_places(texts), "line-templates")
    places = lines.select("doc_id", "line", F.explode("templates").alias("template")).where("template != 0")
    # Most templates stand in too few lines to recur, whatever their documents are.
    frequent = places.groupBy("template").count().where(F.col("count") >= least_documents).select("template")
    places = staged(places.join(frequent.hint("merge"), "template"), "frequent-templates")
    groups = near_duplicates(texts, shingle_words=2, bands=COPY_BANDS).select("doc_id", "component_id")
    recurring = (places.select("doc_id", "template").join(groups, "doc_id").select("template", "component_id").distinct()
                 .groupBy("template").count().where(F.col("count") >= least_documents).select("template"))
    return places.join(recurring, "template").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Remove lines of recurring templates from ``text``; all other columns and rows stay.

    A text whose lines all recur becomes empty; null texts, and rows with a
    null id, stay as they are.  Rows that repeat an id are taken as the same
    document.
    """
    found = recurring_lines(docs, least_documents).toDF("key", "lines")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("key"), F.struct("*").alias("row")).join(found, "key", "left")
    numbered = F.transform(F.split("row.text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    kept = F.filter(numbered, lambda x: ~F.array_contains("lines", x["i"]))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    return rows.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))
