"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; all other web text is unlabelled, a
mixture of good and bad.  With the share of good text known, the risk of a
classifier can be estimated without any bad example.  That estimate may fall
below zero when the model overfits, so its negative part is held at zero or
above (the non-negative unbiased risk).  The share itself is estimated from
the same two samples.

The model is logistic over the shapes of words (letters, capitals, digits and
signs, runs collapsed), how often words repeat, and the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.splits import in_fold
from streamlens.sources.tables import read_table

SHAPES = 256
FEATURES = SHAPES + 5

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = ord("a")
_CLASS[0x80:] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")
_CLASS[[9, 10, 11, 12, 13]] = ord(" ")


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text, all between 0 and 1; null counts as empty."""
    rows = len(column)
    data, offsets = w.text_bytes(column)
    shape = _CLASS[data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[offsets[1:-1][offsets[1:-1] < len(shape)]] = True
    shapes = w.words_in(shape[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])
    found = w.words(column, lower=True)
    counts = np.maximum(np.diff(found.splits), 1)
    where = w.rows_of(shapes.splits) * SHAPES + (shapes.values % np.uint64(SHAPES)).astype(np.int64)
    out = np.zeros((rows, FEATURES), np.float32)
    out[:, :SHAPES] = np.sqrt(np.bincount(where, minlength=rows * SHAPES).reshape(rows, SHAPES) / counts[:, None])
    of = w.rows_of(found.splits)
    again = (found.values[1:] == found.values[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((found.values, of))
    values = found.values[order]
    repeat = (values[1:] == values[:-1]) & (of[1:] == of[:-1])
    out[:, SHAPES] = np.bincount(of[1:], again, rows) / counts
    out[:, SHAPES + 1] = np.bincount(of[1:], repeat, rows) / counts
    out[:, SHAPES + 2] = np.minimum(np.log1p(np.diff(found.splits)) / 16, 1)
    out[:, SHAPES + 3] = np.minimum(np.diff(offsets) / counts / 32, 1)
    out[:, SHAPES + 4] = np.diff(found.splits) == 0
    return out


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative risk with logistic loss; the last weight is the bias."""
    weights = np.zeros(positive.shape[1] + 1, np.float64)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        p, u = _chance(positive, weights), _chance(unlabelled, weights)
        negative_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        negative = gradient(unlabelled, u) - prior * gradient(positive, p)
        # Below zero the negative part is stepped back instead of followed.
        slope = prior * gradient(positive, p - 1) + negative if negative_risk >= 0 else -negative
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled rows.

    A model that tells the two samples apart ranks both; the share of
    unlabelled rows above a score, over the share of positives above it, is
    never below the wanted share and comes closest where only positives are
    left.  Half of the rows train that model, the other half are ranked.
    """
    halves = [(x[::2], x[1::2]) for x in (positive, unlabelled)]
    weights = fit(halves[0][0], halves[1][0], 0.5, steps=200)
    p, u = (np.sort(_chance(half[1], weights)) for half in halves)
    levels = np.quantile(p, np.linspace(0, 0.9, 91)) if len(p) else np.zeros(1)
    above_p = np.maximum(1 - np.searchsorted(p, levels) / max(len(p), 1), 1e-9)
    above_u = 1 - np.searchsorted(u, levels) / max(len(u), 1)
    slack = 1 / np.sqrt(max(len(p), 1)) + 1 / np.sqrt(max(len(u), 1))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.99))


def _feature_rows(docs: DataFrame) -> np.ndarray:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            yield pa.record_batch([pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())], ["x"])

    rows = docs.select("text").mapInArrow(extract, "x binary").toArrow().column("x").to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), FEATURES)


def train(docs: DataFrame, positives: DataFrame, sample: int = 8000) -> np.ndarray | None:
    """Fit on at most ``sample`` trusted documents and as many unlabelled ones.

    ``positives`` has the ``doc_id`` of trusted documents; both samples are
    drawn by a hash of the id.  Returns None when either is empty.
    """
    drawn = F.xxhash64("doc_id")
    texts = docs.select("doc_id", "text")
    trusted = positives.select("doc_id").where("doc_id is not null").distinct().orderBy(drawn, "doc_id").limit(sample)
    others = texts.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    positive, unlabelled = (_feature_rows(texts.join(F.broadcast(ids.distinct()), "doc_id")) for ids in (trusted, others))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Chance that each document is good: ``doc_id, score``, one row per input row.

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            found = (np.full(part.num_rows, 0.5) if weights is None
                     else _chance(features(part.column("text")), weights))
            yield pa.record_batch([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    weights = train(docs.where(~held_out), trusted.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
