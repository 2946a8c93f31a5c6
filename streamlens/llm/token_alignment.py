"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut one text, so their tokens end at byte positions of the same
line.  Where they agree, tokens pair up one to one along a diagonal: the index
shift between both lists stays the same.  The aligner compares stretches of
both end lists at the current shift, doubling their length while they agree
and halving it at the first difference, and so jumps over the whole diagonal.
An irregular group is then walked token by token to the next common end, which
gives the new shift.

Neither tokenizer joins anything across a blank between two visible signs.  A
text is therefore cut there, and each different cut of a slice is tokenised and
aligned once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamlens.llm import words as w
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

SLICE_BYTES = 1 << 22
# Cuts that are tokenised together at most.
JOINED_CUTS = 1000
# Id pairs whose counts are sent to workers at once (32 MB).
SENT_PAIRS = 1 << 21

_BLANK = 0x20
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
# First of the two bytes of letters such as e with an accent.
_LATIN_1 = 0xC3


class Alignment(NamedTuple):
    """Groups and links of two token lists.

    ``groups_a`` and ``groups_b`` hold the index after each group's last token;
    ``links_a`` and ``links_b`` the indexes of tokens that share bytes.
    """

    groups_a: np.ndarray
    groups_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def align(ends_a: list[int], ends_b: list[int]) -> Alignment:
    """Align tokens by their ascending end positions; both lists end at the same one."""
    i = j = 0
    runs: list[tuple[int, int, int]] = []
    walked_a: list[int] = []
    walked_b: list[int] = []
    while i < len(ends_a):
        # Along the diagonal: probe twice as far while the ends agree, then half as far.
        run, step, growing = 0, 1, True
        while step:
            at, over = i + run, j + run
            # A stretch can only agree if its last ends do.
            agree = (at + step <= len(ends_a) and over + step <= len(ends_b) and ends_a[at + step - 1] == ends_b[over + step - 1]
                     and (step == 1 or ends_a[at:at + step] == ends_b[over:over + step]))
            if agree:
                run += step
            else:
                growing = False
            step = step * 2 if growing else step // 2
        if run:
            runs.append((i, j, run))
            i, j = i + run, j + run
        if i < len(ends_a):
            a, b = ends_a[i], ends_b[j]
            while a != b:
                walked_a.append(i)
                walked_b.append(j)
                if a < b:
                    i += 1
                    a = ends_a[i]
                else:
                    j += 1
                    b = ends_b[j]
            walked_a.append(i)
            walked_b.append(j)
            i, j = i + 1, j + 1
    first_a, first_b, length = np.array(runs, np.int64).reshape(-1, 3).T
    along = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    links_a = np.concatenate([np.repeat(first_a, length) + along, np.array(walked_a, np.int64)])
    links_b = np.concatenate([np.repeat(first_b, length) + along, np.array(walked_b, np.int64)])
    order = np.argsort(links_a + links_b)
    links_a, links_b = links_a[order], links_b[order]
    ends = np.array(ends_a, np.int64)[links_a] == np.array(ends_b, np.int64)[links_b]
    return Alignment(links_a[ends] + 1, links_b[ends] + 1, links_a, links_b)


class Tokenizers:
    """Two tokenizers with the bytes of each of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        # The byte-level alphabet: printable Latin-1 stays, other bytes follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token) if set(token) <= set(byte_of) else token.encode()
        self.bytes_b = [self._piece(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.tables = [pa.array(x, pa.large_binary()) for x in (self.bytes_a, self.bytes_b)]
        # Every id as text with what may follow it in a written group.
        ids = [(len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")]
        self.written = pa.array([f"{i}{sign}" for size, signs in ids for sign in signs for i in range(size)], pa.large_string())

    @staticmethod
    def _piece(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("\u2581", " ").encode()


class Cuts(NamedTuple):
    """Cuts of a slice's texts: row i owns ``codes[splits[i]:splits[i + 1]]``, places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    splits: np.ndarray


def cut_texts(column: pa.Array) -> Cuts:
    """Cut a blank and each text before every blank that stands between two visible signs."""
    spaced = pa.compute.if_else(pa.compute.equal(pa.compute.fill_null(column, ""), ""), "",
                                pa.compute.binary_join_element_wise(" ", pa.compute.fill_null(column, ""), ""))
    data, offsets = w.text_bytes(spaced)
    after = np.zeros(len(data), bool)
    after[1:] = _VISIBLE[data[:-1]]
    after[2:] |= data[:-2] == _LATIN_1
    before = np.zeros(len(data), bool)
    before[:-1] = _VISIBLE[data[1:]] | (data[1:] == _LATIN_1)
    starts = np.union1d(np.flatnonzero((data == _BLANK) & after & before), offsets[:-1][np.diff(offsets) > 0])
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return Cuts(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets))


@functools.lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> Tokenizers:
    """The tokenizers of a worker process, loaded once."""
    return Tokenizers(path_a, path_b)


class Aligned(NamedTuple):
    """Alignment of each distinct cut: sizes, id pairs of its links, its groups as text.

    ``readable`` says whether the tokens of both sides give the cut's bytes back.
    """

    sizes: np.ndarray
    pairs: np.ndarray
    groups: list[bytes]
    readable: np.ndarray


def _body(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Offsets and bytes of an array of large strings that starts at its buffers' start."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[:len(strings) + 1]
    body = strings.buffers()[2]
    return offsets, body.to_pybytes()[:offsets[-1]] if body else b""


def _tokens(distinct: pa.Array, starts: np.ndarray, both: Tokenizers) -> list[list[list[int]]]:
    """Ids on both sides for stretches of cuts, each from one start to the next."""
    offsets = np.frombuffer(distinct.buffers()[1], np.int64)[np.append(starts, len(distinct))]
    texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), distinct.buffers()[2]).to_pylist()
    return [[x.ids for x in both.a.encode_batch_fast(texts, add_special_tokens=False)],
            both.b.encode([x[1:] for x in texts], num_threads=1)]


def align_cuts(distinct: pa.Array, both: Tokenizers) -> Aligned:
    """Tokenise and align each cut.

    Cuts that end in a visible sign go to the tokenizers together with the next
    ones, as they would stand in a text.  If the tokens do not give all bytes
    back, every cut is tokenised by itself to find those that are altered.
    """
    readable = np.ones(len(distinct), bool)
    offsets, body = _body(distinct)
    visible = pa.compute.match_substring_regex(distinct, "[!-~\u00c0-\u00ff]$").to_numpy(False)
    alone = np.append(True, ~visible)[:len(distinct)] | (np.arange(len(distinct)) % JOINED_CUTS == 0)

    def flat(sides: list[list[list[int]]]) -> list[np.ndarray]:
        return [np.fromiter(itertools.chain.from_iterable(ids), np.int64) for ids in sides]

    def places(flats: list[np.ndarray]) -> list[np.ndarray] | None:
        """Ends of all tokens on both sides, or None if they alter the texts."""
        found = [_body(table.take(pa.array(ids))) for table, ids in zip(both.tables, flats)]
        fits = all(own == body and np.isin(offsets, positions).all() for positions, own in found)
        return [positions[1:] for positions, _ in found] if fits else None

    flats = flat(_tokens(distinct, np.flatnonzero(alone), both))
    ends = places(flats)
    if ends is None:
        sides = _tokens(distinct, np.arange(len(distinct)), both)
        texts = distinct.to_pylist()
        for i, text in enumerate(texts):
            readable[i] = all(b"".join([known[x] for x in ids[i]]) == text.encode()
                              for ids, known in zip(sides, (both.bytes_a, both.bytes_b)))
        offsets, body = _body(pa.array([x if ok else "" for x, ok in zip(texts, readable)], pa.large_string()))
        flats = flat([[x for x, ok in zip(ids, readable) if ok] for ids in sides])
        ends = places(flats)
    cuts = [np.searchsorted(x, offsets, "right") for x in ends]
    found = align(*(x.tolist() for x in ends))

    group_a, group_b = (np.searchsorted(x, np.arange(len(flat)), "right") for x, flat in zip((found.groups_a, found.groups_b), flats))
    last_a, last_b = (np.isin(np.arange(1, len(flat) + 1), x) for x, flat in zip((found.groups_a, found.groups_b), flats))
    size_a, size_b = len(both.bytes_a), len(both.bytes_b)
    order = np.empty(len(flats[0]) + len(flats[1]), np.int64)
    # In writing, a group's first side stands before its second one.
    order[np.arange(len(flats[0])) + np.append(0, found.groups_b)[group_a]] = flats[0] + last_a * size_a
    order[np.arange(len(flats[1])) + found.groups_a[group_b]] = flats[1] + last_b * size_b + 2 * size_a
    places, written = _body(both.written.take(pa.array(order)))
    bounds = places[cuts[0] + cuts[1]].tolist()

    links = np.searchsorted(found.links_a, cuts[0])
    pairs = flats[0][found.links_a] * size_b + flats[1][found.links_b]
    sizes = np.stack([np.diff(x) for x in (*cuts, np.searchsorted(found.groups_a, cuts[0], "right"), links)])
    return Aligned(sizes, pairs, [written[a:b] for a, b in zip(bounds, bounds[1:])], readable)


def _aligned_texts(docs: DataFrame, path_a: str, path_b: str, with_groups: bool) -> DataFrame:
    """One row per text with its sizes and distinct id pairs, and one per slice with its texts per pair."""
    schema = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "groups string, pairs array<bigint>, times array<int>, slice_pairs array<bigint>, slice_texts array<bigint>")
    names = [c.split()[0] for c in schema.split(", ")]
    numbers = pa.list_(pa.int64())
    kinds = pa.schema(list(zip(names, [pa.int64()] * 6 + [pa.string()] * 2 + [numbers, pa.list_(pa.int32()), numbers, numbers])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(path_a, path_b)
        for part in w.slices(batches, limit=SLICE_BYTES):
            n = part.num_rows
            cuts = cut_texts(part.column("text"))
            found = align_cuts(cuts.distinct, both)
            rows = w.rows_of(cuts.splits)
            readable = np.bincount(rows, ~found.readable[cuts.codes], n) == 0
            codes = cuts.codes[readable[rows]]
            rows = rows[readable[rows]]
            splits = np.searchsorted(rows, np.arange(n + 1)).tolist()
            sizes = [np.bincount(rows, x[codes], n).astype(np.int64) for x in found.sizes]
            own = codes.tolist()
            groups = [b"".join([found.groups[c] for c in own[a:b]])[:-1] for a, b in zip(splits, splits[1:])]

            # All links of all texts, as places in the list of the slice's distinct pairs.
            distinct, pair = np.unique(found.pairs, return_inverse=True)
            links = found.sizes[3]
            first = (np.cumsum(links) - links)[codes]
            counts = links[codes]
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            linked, times = np.unique(np.repeat(rows, counts) * max(len(distinct), 1) + pair[at], return_counts=True)
            of, which = np.divmod(linked, max(len(distinct), 1))
            lists = pa.array(np.searchsorted(of, np.arange(n + 1)).astype(np.int32))
            texts = np.bincount(which, minlength=len(distinct))
            yield pa.record_batch(
                [part.column("row"), part.column("doc_id"), *(pa.array(x) for x in sizes),
                 pa.array([sha256(x).hexdigest() if x else "" for x in groups]),
                 pa.array(groups, pa.string()) if with_groups else pa.nulls(n, pa.string()),
                 pa.ListArray.from_arrays(lists, pa.array(distinct[which])),
                 pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))),
                 pa.nulls(n, numbers), pa.nulls(n, numbers)], names)
            yield pa.RecordBatch.from_pylist([{"slice_pairs": distinct.tolist(), "slice_texts": texts.tolist()}], kinds)

    return docs.mapInArrow(read, schema)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over every whole text.

    Reads ``doc_id`` and ``text``; a blank is put before each text.  Returns
    one row per input row: ``n_a`` and ``n_b`` tokens, ``n_groups`` between
    common ends, ``n_links`` between tokens that share bytes, and
    ``groups_sha256`` of the groups, written as ``a1,a2|b1;a3|b2,b3`` (and the
    ``groups`` themselves, if asked for).  The count of an id pair says how
    many texts of the corpus link it: ``n_best`` links have the highest count
    of their first id, and ``count_sum`` adds up the counts of all links.
    Null and empty texts, and texts that a tokenizer alters, have no tokens.
    The paths name files that every worker can read.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    aligned = staged(_aligned_texts(docs, path_a, path_b, with_groups), "aligned-tokens")
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    counts = (aligned.where("slice_pairs is not null").select(F.explode(F.arrays_zip("slice_pairs", "slice_texts")).alias("x"))
              .groupBy(F.col("x.slice_pairs").alias("pair")).agg(F.sum("x.slice_texts").alias("n")))
    counts = staged(counts.withColumn("a", F.expr(f"pair div {size_b}")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    texts = aligned.where("row is not null")

    def add_up(shared: Broadcast[tuple[np.ndarray, ...]]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n, best = shared.value
            for part in batches:
                lists = part.column("pairs")
                wanted, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy()
                at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                times = np.where(pairs[at] == wanted, times, 0)
                ends = np.cumsum(lists.value_lengths().to_numpy())
                sums = [np.diff(np.append(0, np.cumsum(times * x[at]))[ends], prepend=0) for x in (best, n)]
                yield pa.record_batch([part.column("row"), *(pa.array(x) for x in sums)], ["row", "n_best", "count_sum"])
        return add

    blocks = counts.count() // SENT_PAIRS + 1
    sums = None
    for block in range(blocks):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        # No pair is -1; it keeps the lists from being empty.
        shared = docs.sparkSession.sparkContext.broadcast(tuple(
            np.append(first, own.column(c).to_numpy()).astype(np.int64) for c, first in (("pair", -1), ("n", 0), ("best", 0))))
        found = staged(texts.select("row", "pairs", "times").mapInArrow(add_up(shared), "row bigint, n_best bigint, count_sum bigint"),
                       "alignment-counts")
        shared.unpersist()
        sums = found if sums is None else sums.union(found)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                                          *(["groups"] if with_groups else []))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all stored documents."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, folder, "documents"), *paths)
