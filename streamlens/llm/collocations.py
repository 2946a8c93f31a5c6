"""Collocations: phrases whose words occur together far more often than apart.

At every word starts one window: that word and the words that lead on from it,
padded where a piece of text ends.  Only these longest windows are counted.
``ROLLUP`` over their columns then adds up every shorter phrase, because each
occurrence of a phrase is the beginning of exactly one window.

Most windows of a large corpus are unique, yet only frequent phrases matter.
A first pass therefore counts hashed phrases and marks the frequent ones in a
bitmap of bounded size.  Windows are padded from the first word at which their
phrase is surely too rare.  A phrase that the bitmap takes for frequent by
mistake costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

SLICE_BYTES = 1 << 22
# Text whose hashed phrases one task counts at once.
BUCKET_BYTES = 1 << 24
# Bits per frequent phrase, and the most bits that are sent to workers (64 MB).
BITS_PER_PHRASE = 16
MOST_BITS = 1 << 29

# Shares in which a language's phrases are ranked before they meet.
RANKED_SHARES = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Lower case; signs that end a piece become line breaks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


class Windows(NamedTuple):
    """Words of a slice and, for each phrase length, the phrase that starts at each word.

    ``keys[k]`` names the first ``k`` words together with the language
    (``keys[0]``: the language alone); ``fits[k]`` says whether the piece is
    that long.
    """

    data: np.ndarray
    words: w.Words
    rows: np.ndarray
    keys: list[np.ndarray]
    fits: list[np.ndarray]


def windows(texts: pa.Array, langs: pa.Array, longest: int) -> Windows:
    """Name all phrases of up to ``longest`` words in a slice."""
    data, offsets = w.text_bytes(texts)
    data = _PLAIN[data]
    found = w.words_in(data, offsets)
    rows = w.rows_of(found.splits)
    # Words share a piece when neither a row nor a sign ends between them.
    piece = np.cumsum(data == 0x0A)[found.starts] + rows
    langs = langs.dictionary_encode()
    names = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    keys, fits = [np.array(names, np.uint64)[langs.indices.to_numpy()][rows]], [np.ones(len(rows), bool)]
    for k in range(longest):
        following = np.zeros(len(rows), np.uint64)
        fit = np.zeros(len(rows), bool)
        following[:len(rows) - k] = found.values[k:]
        fit[:len(rows) - k] = piece[k:] == piece[:len(rows) - k]
        keys.append(w.mixed(keys[-1] * _ODD + following))
        fits.append(fit)
    return Windows(data, found, rows, keys, fits)


def _probes(bucket: np.ndarray, low: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two places in the bitmap for each hashed phrase."""
    mixed = w.mixed((bucket.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)) + _ODD)
    return [(x & np.uint64(bits - 1)).astype(np.int64) for x in (mixed, mixed >> np.uint64(32))]


def _frequent(docs: DataFrame, least: int, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """Bitmap of all phrases that occur ``least`` times or more."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, limit=SLICE_BYTES):
            found = windows(part.column("text"), part.column("lang"), longest)
            keys = np.concatenate([key[fit] for key, fit in zip(found.keys[1:], found.fits[1:])])
            keys, counts = np.unique(keys, return_counts=True)
            own = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            low, counts = keys.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
            first = np.flatnonzero(np.diff(own, prepend=np.uint64(buckets)))
            cuts = [*first.tolist(), len(own)]
            yield pa.record_batch(
                [pa.array(own[first].astype(np.int32)),
                 pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["bucket", "phrases", "counts"])

    def add(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        low, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
                       for c, kind in (("phrases", np.uint32), ("counts", np.uint8)))
        order = np.argsort(low)
        low = low[order]
        first = np.flatnonzero(np.diff(low, prepend=~low[:1]))
        often = first[np.add.reduceat(counts[order].astype(np.int64), first) >= least]
        return pa.table([pa.array(np.full(len(often), key[0].as_py(), np.int32)), pa.array(low[often].astype(np.int64))],
                        ["bucket", "phrase"])

    dealt = docs.mapInArrow(deal, "bucket int, phrases binary, counts binary")
    found = staged(dealt.groupBy("bucket").applyInArrow(add, "bucket int, phrase bigint"), "frequent-phrases")
    bits = 1 << 16
    while bits < min(found.count() * BITS_PER_PHRASE, MOST_BITS):
        bits *= 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            places = np.concatenate(_probes(part.column("bucket").to_numpy(), part.column("phrase").to_numpy(), bits))
            yield pa.record_batch([pa.array(places + 1)], ["place"])

    regions = (found.mapInArrow(place, "place bigint").groupBy(F.expr("bitmap_bucket_number(place)").alias("region"))
               .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).toArrow())
    bitmap = np.zeros((-(-bits // 32768), 4096), np.uint8)
    for region, body in zip(regions.column("region").to_pylist(), regions.column("bits")):
        bitmap[region - 1] = np.frombuffer(body.as_buffer(), np.uint8)
    return bitmap.ravel(), bits


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """Occurrences of every phrase of ``lang`` and ``text`` with ``least`` or more of them.

    Returns ``lang, words`` (an array; empty for all words of the language)
    and ``n``.  Overlapping occurrences all count.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1
    bitmap, bits = _frequent(docs, least, longest, buckets)
    shared: Broadcast[np.ndarray] = docs.sparkSession.sparkContext.broadcast(bitmap)
    columns = [f"word_{k}" for k in range(1, longest + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for part in w.slices(batches, limit=SLICE_BYTES):
            found = windows(part.column("text"), part.column("lang"), longest)
            key, size = found.keys[0].copy(), np.zeros(len(found.rows), np.int64)
            open_ = np.arange(len(found.rows))
            for k in range(1, longest + 1):
                open_ = open_[found.fits[k][open_]]
                own = found.keys[k][open_]
                bucket = ((own >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                often = np.ones(len(own), bool)
                for at in _probes(bucket, own & np.uint64(0xFFFFFFFF), bits):
                    often &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
                open_ = open_[often]
                key[open_], size[open_] = own[often], k
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            out = [part.column("lang").take(pa.array(found.rows[first]))]
            for k in range(longest):
                filled = size[first] > k
                _, example, which = np.unique(found.words.values[first[filled] + k], return_index=True, return_inverse=True)
                spans = (x[(first[filled] + k)[example]].tolist() for x in (found.words.starts, found.words.ends))
                names = pa.array(["", *(found.data[a:b].tobytes().decode() for a, b in zip(*spans))], pa.string())
                code = np.zeros(len(first), np.int64)
                code[filled] = which + 1
                out.append(names.take(pa.array(code)))
            yield pa.record_batch([*out, pa.array(counts)], ["lang", *columns, "n"])

    schema = "lang string, " + "".join(f"{c} string, " for c in columns) + "n bigint"
    longest_windows = docs.mapInArrow(cut, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = longest_windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # The lowest bits of left_out stand for the words that the sum runs over.
    length = longest - F.bit_count("left_out")
    phrase = F.slice(F.array(*columns), 1, F.greatest(length, F.lit(0)))
    return (summed.where(length >= 0).select("lang", phrase.alias("words"), "n")
            .where("size(words) = 0 or n >= " + str(int(least))).where("not array_contains(words, '')"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50,
                 first: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``longest`` words of each language.

    Reads ``text`` and ``lang`` (null: ``und``); other columns are ignored.
    Words are compared without ASCII case, and phrases do not cross ``.,;:!?``
    or line breaks.  A phrase with ``a`` occurrences is cut into a first part
    with ``l`` and a rest with ``r`` occurrences where ``score``, that is
    1,000,000 a a / (l r) rounded down, is lowest.  Phrases within a longer one
    that has ``covered_percent`` of their occurrences or more are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score`` for the ``first`` phrases
    of each language, where ``n`` counts its words; ties go to the more
    frequent phrase, then by phrase.  Null and empty texts have no words, and
    repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = staged(phrase_counts(texts, least, longest), "phrase-counts")
    joined = lambda words: F.array_join(words, " ")
    phrases = counts.where("size(words) > 0").select("lang", joined("words").alias("phrase"), "n")
    candidates = counts.where("size(words) > 1").withColumnRenamed("n", "a")

    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", joined("words").alias("phrase"), "a", "k",
        joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        joined(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))).alias("right"))
    exact = lambda c: f"cast({c} as decimal(14, 0))"
    scored = (cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"]).join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda at: joined(F.slice("words", at, k)))))
    longer = (candidates.where("size(words) > 2").select("lang", F.explode(parts).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)))
    # The best of each share of a language's phrases come first, so no task ranks all of them.
    place = "row_number() over (partition by lang{} order by cut.score desc, a desc, phrase)"
    leading = kept.withColumn("rank", F.expr(place.format(f", pmod(hash(phrase), {RANKED_SHARES})"))).where(F.col("rank") <= first)
    ranked = leading.withColumn("rank", F.expr(place.format(""))).where(F.col("rank") <= first)
    totals = counts.where("size(words) = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the stored documents."""
    return collocations(read_table(spark, folder, "documents"))
