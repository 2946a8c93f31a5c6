"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts up to three bytes long with the
bytes that followed them.  A byte's probability comes from the longest known
context; when the byte was never seen there, an escape probability (bytes
seen / times seen) is paid and the next shorter context is asked, down to a
uniform byte.  With frozen counts the sum of code lengths of a whole text is
exact, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.splits import in_fold
from streamlens.sources.tables import read_table

UNDETERMINED = "und"
# Text bytes scored at once: every byte takes about 60 bytes of memory.
SLICE_BYTES = 1 << 20
ORDER = 3


class Level(NamedTuple):
    """Counts of one context length: contexts with their totals, and context plus byte."""

    contexts: np.ndarray
    seen: np.ndarray
    distinct: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number (blanks before a row), and row offsets."""
    data, offsets = w.text_bytes(column)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    place = np.arange(len(data)) - offsets[rows]
    grams = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 0x20, np.uint32)
        before[back:] = data[:-back] if len(data) > back else before[back:]
        before[place < back] = 0x20
        grams |= before << np.uint32(8 * back)
    return grams, offsets


def train(docs: DataFrame, documents_per_language: int = 4000) -> dict[str, list[Level]]:
    """Context trees from ``text`` and ``lang`` (nulls are skipped).

    About ``documents_per_language`` whole documents of each language, drawn by
    a hash of their text, are counted in the cluster.  Each language keeps all
    four-byte sequences of its documents, however few it has.
    """
    labelled = docs.select(F.lower("text").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count()
    share = F.lit(float(documents_per_language)) / F.col("count")
    drawn = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            langs = part.column("lang").dictionary_encode()
            grams, offsets = _grams(part.column("text"))
            which = np.repeat(langs.indices.to_numpy(False), np.diff(offsets)).astype(np.uint64)
            keys, counts = np.unique(which << np.uint64(32) | grams, return_counts=True)
            yield pa.record_batch(
                [langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])

    counted = (drawn.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    return {lang: _levels(rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
            for lang, rows in sorted(counted.groupby("lang"), key=lambda x: x[0])}


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    levels = []
    for order in range(ORDER + 1):
        keys, where = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        times = np.bincount(where, counts, len(keys))
        contexts, where = np.unique(keys >> 8, return_inverse=True)
        levels.append(Level(contexts, np.bincount(where, times), np.bincount(where).astype(float), keys, times))
    return levels


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def code_lengths(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Bits that the trees need for the last byte of each four-byte sequence."""
    grams = grams.astype(np.int64)
    chance = np.full(len(grams), 1 / 256)
    for order, level in enumerate(levels):
        gram = grams & ((1 << 8 * (order + 1)) - 1)
        seen, distinct = (_found(level.contexts, x, gram >> 8) for x in (level.seen, level.distinct))
        count = _found(level.grams, level.counts, gram)
        total = np.maximum(seen + distinct, 1)
        chance = np.where(count > 0, count / total, np.where(seen > 0, distinct / total, 1) * chance)
    return -np.log2(chance)


def language_of(model: dict[str, list[Level]], text: str = "text") -> Column:
    """Column ``struct<lang_pred, score, bits>`` with the language of a text column.

    ``score`` is the probability of the predicted language, all being equally
    likely beforehand; ties go to the first name.  ``bits`` is the length of
    its code per byte of text.  A text that is null or has no letter, or a
    model without languages, gives ``und`` with score 0 and null bits.
    """
    names = sorted(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, bits: double>")
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        labels, scores, lengths = [pa.array([], pa.string())], [np.zeros(0)], [np.zeros(0)]
        for part in w.slices([pa.record_batch([texts, lettered], ["text", "lettered"])], limit=SLICE_BYTES):
            known = part.column("lettered").to_numpy(False) & bool(names)
            best, score, length = np.zeros(part.num_rows, int), np.zeros(part.num_rows), np.zeros(part.num_rows)
            if names:
                grams, offsets = _grams(part.column("text"))
                distinct, where = np.unique(grams, return_inverse=True)
                bits = np.zeros((len(names), part.num_rows))
                for i, name in enumerate(names):
                    sums = np.concatenate([[0], np.cumsum(code_lengths(model[name], distinct)[where])])
                    bits[i] = sums[offsets[1:]] - sums[offsets[:-1]]
                best = bits.argmin(0)
                length = bits.min(0) / np.maximum(np.diff(offsets), 1)
                score = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
            choice = np.where(known, best, len(names))
            labels.append(pa.array([*names, UNDETERMINED], pa.string()).take(pa.array(choice)))
            scores.append(np.where(known, score, 0.0))
            lengths.append(np.where(known, length, np.nan))
        columns = [pa.concat_arrays(labels), pa.array(np.concatenate(scores)), pa.array(np.concatenate(lengths), from_pandas=True)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])

    return predict(F.lower(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def identify_language(docs: DataFrame, model: dict[str, list[Level]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; see :func:`language_of`."""
    found = docs.select(F.col("doc_id").cast("bigint"), language_of(model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document; a quarter is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = identify_language(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
