"""Language-model scores from a log-frequency Bloom filter.

Word and word-pair counts of the learning texts are rounded down to powers of
two.  For a count of 2**q the filter holds the n-gram together with each level
0 to q, so probing level after level until one is missing gives the rounded
count back.  The filter grows with the n-grams and is cut into parts of bounded
size.  Workers hold one part at a time while they score whole texts, without
another shuffle.

Word probabilities use absolute discounting: every known word gives up a part
of a count, and what is given up is the probability of meeting a word outside
the vocabulary.  Word pairs are mixed in.  A filter also answers yes for some
pairs that never occurred, and over a whole vocabulary those add up.  So a pair
counts by how likely it is to be real, given how frequent its words are, and
room for the false answers is part of the sum that counts are divided by: the
chances of all next words add up to one at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.splits import in_fold
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

END = np.uint64(0x2545F4914F6CDD1D)
REGION_BITS = 1 << 16
BITS_PER_ITEM = 10
# Words whose exact counts every worker holds for the baseline; all others are joined.
COMMON_WORDS = 1 << 18
LEVELS = 64
DISCOUNT = 0.75
PAIR_WEIGHT = 0.5


class Counts(NamedTuple):
    """What learning gathers: counts of words and of word pairs, and the totals."""

    words: DataFrame
    pairs: DataFrame
    tokens: int
    vocabulary: int


class Model(NamedTuple):
    """What the workers score with; ``parts`` are the bits of the filter.

    ``common`` and ``counts`` serve the exact baseline alone.  ``pairs`` holds,
    by the levels of a pair's first and second word, what one occurrence of the
    pair adds to the chance of the second; ``rest`` is the weight that the first
    word leaves to the chance of the second word alone.
    """

    common: np.ndarray
    counts: np.ndarray
    parts: list[Broadcast[np.ndarray]]
    tokens: float
    unknown: float
    pairs: np.ndarray
    rest: np.ndarray


def _tokens(column: pa.Array) -> w.Words:
    """Lower-cased words of each text, then one end token."""
    found = w.words(column, lower=True)
    ends = found.splits[1:]
    return w.Words(np.insert(found.values, ends, END), found.splits + np.arange(len(found.splits)))


def _pairs(tokens: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of neighbouring tokens and the place of each pair's second token."""
    second = np.ones(len(tokens.values), bool)
    second[tokens.splits[:-1]] = False
    at = np.flatnonzero(second)
    return w.windows(tokens.values, at - 1, 2), at


def count(docs: DataFrame) -> Counts:
    """Count all words and word pairs of ``text``."""

    def counter(pairs: bool):
        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in w.slices(batches, limit=4 * w.SLICE_BYTES):
                tokens = _tokens(part.column("text"))
                values, n = np.unique(_pairs(tokens)[0] if pairs else tokens.values, return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(n)], ["gram", "n"])

        return docs.select("text").mapInArrow(tally, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))

    words = staged(counter(False), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = staged(counter(True), "pair-counts")
    return Counts(words, pairs, *total)


def _probes(grams: np.ndarray, level: int | np.ndarray, regions: int) -> tuple[np.ndarray, np.ndarray]:
    """Region of the filter and a hash whose four 16-bit parts are bits of it."""
    item = w.mixed(grams + w.mixed(np.atleast_1d(level).astype(np.uint64) + np.uint64(1)))
    return ((item >> np.uint64(32)) * np.uint64(regions)) >> np.uint64(32), w.mixed(item + np.uint64(1))


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """Part of the filter that holds all levels of an n-gram."""
    return ((w.mixed(grams) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _second_name(words: np.ndarray) -> np.ndarray:
    """Words are in the filter under two names, as one wrong count of a frequent word weighs much."""
    return w.mixed(words ^ END)


def pair_weights(words: np.ndarray, false_hits: float) -> tuple[np.ndarray, np.ndarray]:
    """``pairs`` and ``rest`` of a model, from the number of words on each level.

    Were words drawn independently, a pair would occur with the chance ``real``;
    against the rate of false hits, that tells how far a hit can be trusted.
    """
    size = 2.0 ** np.arange(LEVELS)
    chance = size / max((words * size).sum(), 1)
    # A history on level q has fewer than twice as many occurrences.
    history = 2 * size - 1
    real = -np.expm1(-history[:, None] * chance)
    trust = real / (real + false_hits)
    # False hits vary by chance; few histories have more than this when their mean is ``wrong``.
    wrong = false_hits * (trust @ words + 2 * history)
    total = history + (1 + np.sqrt(wrong)) ** 2
    weight = PAIR_WEIGHT * history * (trust @ (words * chance)) / total
    return weight[:, None] * trust / total[:, None], 1 - weight


def build(counts: Counts, part_bytes: int = 1 << 26) -> Model:
    """Fill the filter in the cluster and send it out in parts of about ``part_bytes``."""
    spark = counts.words.sparkSession
    level = F.floor(F.log2("n")).cast("int")
    sizes = np.zeros(LEVELS)
    for q, n in counts.words.groupBy(level).count().collect():
        sizes[q] = n
    grams = counts.words.select("gram", level.alias("q"), F.lit(2).alias("names")).union(
        counts.pairs.select("gram", level, F.lit(1)))
    items = grams.agg(F.coalesce(F.sum(F.col("names") * (F.col("q") + 1)), F.lit(0))).first()[0]
    parts = items * BITS_PER_ITEM // (part_bytes * 8) + 1
    regions = items * BITS_PER_ITEM // (parts * REGION_BITS) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            own, n = part.column("gram").to_numpy().view(np.uint64), part.column("q").to_numpy() + 1
            twice = part.column("names").to_numpy() == 2
            n = np.concatenate([n, n[twice]])
            grams = np.repeat(np.concatenate([own, _second_name(own[twice])]), n)
            levels = np.arange(len(grams)) - np.repeat(np.cumsum(n) - n, n)
            region, probes = _probes(grams, levels, regions)
            region += _part_of(grams, parts) * np.uint64(regions)
            yield pa.record_batch([pa.array(region.astype(np.int32)), pa.array(probes.view(np.int64))], ["region", "probes"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.int64)
        slots = np.full(parts * regions, -1, np.int32)
        bits = np.zeros(0, np.uint8)
        for part in batches:
            region = part.column("region").to_numpy()
            probes = part.column("probes").to_numpy().view(np.uint64)
            new = np.unique(region[slots[region] < 0])
            if len(new):
                slots[new] = len(own) + np.arange(len(new))
                own = np.concatenate([own, new])
                bits = np.concatenate([bits, np.zeros(len(new) * REGION_BITS // 8, np.uint8)])
            for i in range(4):
                at = slots[region].astype(np.int64) * REGION_BITS + ((probes >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64)
                np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        yield pa.record_batch([pa.array(own.astype(np.int32)),
                               pa.array([x.tobytes() for x in bits.reshape(len(own), REGION_BITS // 8)], pa.binary())],
                              ["region", "bits"])

    placed = grams.mapInArrow(place, "region int, probes bigint")
    filled = staged(placed.repartition("region").mapInArrow(fill, "region int, bits binary"), "filter-regions")
    sent, full = [], []
    for first in range(0, parts * regions, regions):
        found = filled.where(F.col("region").between(first, first + regions - 1)).toArrow()
        bits = np.zeros((regions, REGION_BITS // 8), np.uint8)
        for region, body in zip(found.column("region").to_pylist(), found.column("bits")):
            bits[region - first] = np.frombuffer(body.as_buffer(), np.uint8)
        full.append(np.bitwise_count(bits).sum(axis=1, dtype=np.int64) / REGION_BITS)
        sent.append(spark.sparkContext.broadcast(bits.ravel()))

    top = counts.words.orderBy(F.desc("n"), "gram").limit(COMMON_WORDS).toArrow()
    common, n = top.column("gram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(common)
    tokens = (sizes * 2.0 ** np.arange(LEVELS)).sum()
    unknown = DISCOUNT * counts.vocabulary / tokens if tokens else 1.0
    return Model(common[order], n[order], sent, tokens, unknown, *pair_weights(sizes, (np.concatenate(full) ** 4).mean()))


def _levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Counts of n-grams as one part of the filter has them: a power of two, or 0."""
    regions = len(bits) * 8 // REGION_BITS
    out = np.zeros(len(grams))
    alive = np.arange(len(grams))
    for level in range(64):
        region, probes = _probes(grams[alive], level, regions)
        hit = np.ones(len(alive), bool)
        for i in range(4):
            at = region * np.uint64(REGION_BITS) + ((probes >> np.uint64(16 * i)) & np.uint64(0xFFFF))
            hit &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        alive = alive[hit]
        if not len(alive):
            break
        out[alive] = 2.0 ** level
    return out


def _rounded(parts: list[Broadcast[np.ndarray]], grams: np.ndarray) -> np.ndarray:
    """Rounded counts of n-grams, looked up in one part of the filter after the other."""
    if len(parts) == 1:
        return _levels(parts[0].value, grams)
    out = np.zeros(len(grams))
    of = _part_of(grams, len(parts))
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(len(parts) + 1, dtype=np.uint64))
    for part, first, last in zip(parts, cuts, cuts[1:]):
        own = order[first:last]
        if len(own):
            out[own] = _levels(part.value, grams[own])
            # A broadcast keeps its value once read; all parts together may not fit.
            vars(part).pop("_value", None)
    return out


def chances(model: Model, parts: list[Broadcast[np.ndarray]], words: np.ndarray, where: np.ndarray,
            pairs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of each token ``words[where]``; ``pairs`` end at the tokens ``at``."""
    counts = _rounded(parts, np.concatenate([words, _second_name(words), pairs]))
    seen = np.minimum(counts[:len(words)], counts[len(words):2 * len(words)])
    alone = np.where(seen > 0, (seen - DISCOUNT) / max(model.tokens, 1), model.unknown)
    chance, level = alone[where], np.log2(np.maximum(seen, 1)).astype(np.int64)[where]
    known = (seen > 0)[where]
    # Nothing follows a word outside the vocabulary more often than elsewhere.
    at, follows = at[known[at - 1]], counts[2 * len(words):][known[at - 1]]
    before = level[at - 1]
    chance[at] = model.rest[before] * chance[at] + np.where(known[at], follows * model.pairs[before, level[at]], 0)
    return chance


def _score(model: Model, parts: list[Broadcast[np.ndarray]], tokens: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log10 probability and exact count of each token (0 where not common), and which are common."""
    distinct, where = np.unique(tokens.values, return_inverse=True)
    exact = np.zeros(len(distinct), np.int64)
    if len(model.common):
        at = np.minimum(np.searchsorted(model.common, distinct), len(model.common) - 1)
        exact = np.where(model.common[at] == distinct, model.counts[at], 0)
    return np.log10(chances(model, parts, distinct, where, *_pairs(tokens))), exact[where], (exact > 0)[where]


def score_texts(docs: DataFrame, counts: Counts, model: Model) -> DataFrame:
    """Log10 probability of every whole text, beside an exact add-one baseline.

    Reads ``doc_id`` and ``text`` (null: empty) and returns one row per input
    row: ``doc_id, n_tokens, n_known, base_score, score``.  The end of a text
    counts as a token.  Words outside the learning texts are one outcome in
    both scores.  Exact counts of rare words come from a join with all counts.
    """
    spark = docs.sparkSession
    parts = model.parts
    shared: Broadcast[Model] = spark.sparkContext.broadcast(model._replace(parts=[]))
    # Every slice reads all parts, so more parts call for longer slices.
    limit = w.SLICE_BYTES * min(len(parts), 8)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, limit=limit):
            tokens = _tokens(part.column("text"))
            logs, exact, common = _score(shared.value, parts, tokens)
            sums = lambda x: np.add.reduceat(x, tokens.splits[:-1])
            rare = np.concatenate([[0], np.cumsum(~common)])[tokens.splits]
            yield pa.record_batch(
                [part.column("row"), part.column("doc_id"), pa.array(np.diff(tokens.splits)),
                 pa.array(sums(common.astype(np.int64))), pa.array(sums(np.log10(exact + 1.0))), pa.array(sums(logs)),
                 pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(tokens.values[~common].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "known", "logs", "score", "rare"])

    scored = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                                F.col("text").cast("string")).mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>"),
        "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(counts.words, "gram")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    outcomes = F.lit(float(np.log10(counts.tokens + counts.vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * outcomes).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of all stored documents; a seventh is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 7, 2)
    counts = count(docs.where(~held_out))
    return score_texts(docs, counts, build(counts)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
