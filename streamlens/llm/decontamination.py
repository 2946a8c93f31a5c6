"""Benchmark passages in documents, found by spaced-seed hashing.

A fixed mask over a window of words says which positions are fingerprinted;
words at the other positions may differ.  Windows of benchmark items and of
documents that agree under a mask are hits.  Around a hit, item and document
are laid side by side and the best stretch with few substitutions is verified.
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
from streamlens.sources.tables import read_table

# 1: the word counts, 0: it may differ.
MASKS = ("110110111", "101111011", "111011101")
SPAN = 9
# Benchmark text that is held by every worker at once; more takes further passes.
BLOCK_BYTES = 1 << 24
# Hits that are laid out at once.
HITS = 1 << 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


class Windows(NamedTuple):
    """Masked windows, sorted by fingerprint, and their first words."""

    seeds: np.ndarray
    at: np.ndarray


class Items(NamedTuple):
    """Words of benchmark texts and their windows under each mask.

    ``fresh`` are the windows that differ from the one before them.
    """

    keys: np.ndarray
    tokens: w.Words
    windows: list[Windows]
    fresh: list[Windows]
    known: np.ndarray


def plain_words(column: pa.Array) -> w.Words:
    """Words in lower case; ASCII signs separate words."""
    data, offsets = w.text_bytes(column)
    return w.words_in(_PLAIN[data], offsets)


def _seeds(tokens: w.Words, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every window under one mask, and the windows' first words."""
    starts, _ = w.window_starts(tokens.splits, SPAN)
    out = np.full(len(starts), mask + 1, np.uint64)
    for place, counts in enumerate(MASKS[mask]):
        if counts == "1":
            out = (out ^ tokens.values[starts + place]) * np.uint64(0x9E3779B97F4A7C15 + 2 * place)
    return w.mixed(out), starts


def _fresh(seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows differ from the window one word before them in the same text."""
    out = np.ones(len(seeds), bool)
    out[1:] = (seeds[1:] != seeds[:-1]) | (starts[1:] != starts[:-1] + 1)
    return out


def _sorted(seeds: np.ndarray, at: np.ndarray) -> Windows:
    order = np.argsort(seeds, kind="stable")
    return Windows(seeds[order], at[order])


def _index(texts: pa.Table) -> Items:
    tokens = plain_words(texts.column("text").combine_chunks())
    known = np.zeros(1 << 24, bool)
    every, fresh = [], []
    for mask in range(len(MASKS)):
        seeds, at = _seeds(tokens, mask)
        known[seeds >> np.uint64(40)] = True
        own = _fresh(seeds, at)
        every.append(_sorted(seeds, at))
        fresh.append(_sorted(seeds[own], at[own]))
    return Items(texts.column("text_key").to_numpy(), tokens, every, fresh, known)


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch that scores best: +1 for an equal word, -3 for another."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    start = int(np.flatnonzero(sums[:end + 1] == lowest[end])[-1])
    return start, end


def _hits(windows: Windows, seeds: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words of equal windows in documents and items, about ``HITS`` pairs at a time."""
    low = np.searchsorted(windows.seeds, seeds)
    counts = np.searchsorted(windows.seeds, seeds, "right") - low
    found = np.flatnonzero(counts)
    low, counts, starts = low[found], counts[found], starts[found]
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // HITS)) + 1
    for own_low, own, at in zip(*(np.split(x, cuts) for x in (low, counts, starts))):
        yield np.repeat(at, own), windows.at[np.repeat(own_low - np.cumsum(own) + own, own) + np.arange(own.sum())]


def _alignments(items: Items, tokens: w.Words) -> Iterator[tuple[int, int, int]]:
    """Every row, item and shift at which some masked window agrees, once and in order.

    Where both windows of a hit equal the windows before them, those are a hit at
    the same shift.  Such hits are left out, so runs of one word don't multiply.
    """
    n, width = len(items.keys), len(tokens.values) + len(items.tokens.values)
    found = [np.zeros(0, np.int64)]
    for mask in range(len(MASKS)):
        seeds, starts = _seeds(tokens, mask)
        fresh = _fresh(seeds, starts)
        likely = items.known[seeds >> np.uint64(40)]
        for windows, own in ((items.windows[mask], likely & fresh), (items.fresh[mask], likely & ~fresh)):
            for ours, theirs in _hits(windows, seeds[own], starts[own]):
                row = np.searchsorted(tokens.splits, ours, "right") - 1
                item = np.searchsorted(items.tokens.splits, theirs, "right") - 1
                found.append(np.unique((row * n + item) * width + ours - theirs + len(items.tokens.values)))
    pair, shift = np.divmod(np.unique(np.concatenate(found)), width)
    return zip((pair // n).tolist(), (pair % n).tolist(), (shift - len(items.tokens.values)).tolist())


def _overlaps(items: Items, tokens: w.Words, least_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, first word, length and equal words of the best overlap of each row and item."""
    if not len(items.keys):
        return
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, which, shift in _alignments(items, tokens):
        first, last = items.tokens.splits[which], items.tokens.splits[which + 1]
        start = max(first + shift, tokens.splits[row])
        end = min(last + shift, tokens.splits[row + 1])
        most = best.get((row, which), (0,))[0]
        if end - start <= most:
            continue
        same = tokens.values[start:end] == items.tokens.values[start - shift:end - shift]
        a, b = best_stretch(same)
        equal = int(same[a:b].sum())
        if b - a >= min(least_words, last - first) and equal > most:
            best[row, which] = equal, int(start - tokens.splits[row]) + a, b - a
    for (row, which), (equal, start, length) in best.items():
        yield row, which, start, length, equal


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13) -> DataFrame:
    """Every pair of a document and a benchmark item that share a passage.

    Reads ``doc_id, text`` and ``item_id, text``.  A passage has ``least_words``
    words or more (or a whole shorter item), compared without case and ASCII
    signs; up to one word in four may be substituted within it.  Returns ``doc_id,
    item_id, start, length, equal_words`` (positions in words) for the best
    passage of each pair.  Null texts and items below nine words match nothing;
    repeated rows are reported each.
    """
    items = (benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
             .withColumn("text_key", F.xxhash64("text")))
    # A text that many items repeat is searched once.
    searched = items.select("text_key", "text").dropDuplicates(["text_key"])
    size = searched.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def search(shared: Broadcast[Items]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in w.slices(batches):
                found = list(_overlaps(shared.value, plain_words(part.column("text")), least_words))
                rows, which, *rest = zip(*found) if found else ((),) * 5
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(shared.value.keys[list(which)], pa.int64()),
                     *(pa.array(x, pa.int64()) for x in rest)],
                    ["doc_id", "text_key", "start", "length", "equal_words"])
        return find

    result = None
    for block in range(blocks):
        own = searched.where(F.pmod("text_key", F.lit(blocks)) == block).toArrow()
        found = texts.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(_index(own))),
                                 "doc_id bigint, text_key bigint, start bigint, length bigint, equal_words bigint")
        result = found if result is None else result.union(found)
    return result.join(items.select("text_key", "item_id"), "text_key").select(
        "doc_id", "item_id", "start", "length", "equal_words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that hold passages of stored benchmark items."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
