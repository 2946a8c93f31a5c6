"""Pack documents into training windows by multiway differencing.

Texts become token ids, each document ends with an end id, and documents
longer than a window are cut.  Pieces are dealt into groups of bounded size.
In a group, the Karmarkar-Karp method starts with one partition per piece and
keeps merging the two most uneven ones, largest sum onto smallest, until one
partition into near-equal windows is left.  If a window exceeds the capacity,
the group is packed again into more windows.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import words as w
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

GROUP_PIECES = 2000
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Pieces that a worker process keeps between tasks at most.
KEPT_PIECES = 200_000
# White space to Python, but signs of their own to tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer(dict):
    """Token ids of texts, remembered word by word.

    For byte-level tokenizers that lower-case and drop white space: a word's
    ids do not depend on its neighbours, so a frequent word is tokenised once.
    Words of Latin letters are split with the tokenizer's own pattern and go
    straight to its model; all others take the whole tokenizer.  The mapping
    itself holds the words met of late, as little-endian 32-bit ids.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        steps = json.loads(self.whole.to_str())["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        special = {t.content[0] for t in self.whole.get_added_tokens_decoder().values()}
        # Signs that send a word through the whole tokenizer.
        self.unusual = re.compile("[^!-~\xa1-\u024f]" + "".join("|" + re.escape(x) for x in sorted(special)))
        # The byte-level alphabet: printable Latin-1 stays, other bytes follow from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.alphabet = {b: 256 + i for i, b in enumerate(others)}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.older.get(word) or self._word(word)
        return found

    def _word(self, word: str) -> bytes:
        if self.unusual.search(word):
            return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        word = word.lower()
        return b"".join([self.pieces.get(piece) or self._piece(piece)
                         for piece in ((word,) if word.isalpha() else self.pattern.findall(word))])

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.alphabet)
        found = self.pieces[piece] = array("I", [t.id for t in self.whole.model.tokenize(letters)]).tobytes()
        return found

    def release(self) -> None:
        """Forget all words, and their pieces if there are many."""
        self.older = {}
        self.clear()
        if len(self.pieces) > KEPT_PIECES:
            self.pieces = {}

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        if _SEPARATORS.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    return WordTokenizer(path)


def partition(sizes: np.ndarray, count: int) -> np.ndarray:
    """Deal ``sizes`` into ``count`` near-equal sums; returns the part of each."""
    n = len(sizes)
    sums = [np.zeros(count, np.int64) for _ in range(n)]
    for own, size in zip(sums, sizes):
        own[0] = size
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        # Both are sorted from large to small; the second is turned around.
        merged = sums[a] + sums[b][::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merged -= merged[-1]
        merges.append((a, b, order))
        sums[a], sums[b] = None, None
        sums.append(merged)
        heapq.heappush(heap, (-int(merged[0]), len(sums) - 1))
    labels: dict[int, np.ndarray] = {len(sums) - 1: np.arange(count)}
    for made, (a, b, order) in zip(range(len(sums) - 1, n - 1, -1), reversed(merges)):
        own = np.empty(count, np.int64)
        own[order] = labels.pop(made)
        labels[a], labels[b] = own, own[::-1]
    return np.array([labels[i][0] for i in range(n)], np.int64)


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece, no window above ``capacity``."""
    windows = np.empty(len(sizes), np.int64)
    full = sizes >= capacity
    windows[full] = np.arange(full.sum())
    rest = sizes[~full]
    count = max(-(-int(rest.sum()) // capacity), 1)
    while len(rest):
        parts = partition(rest, count)
        if np.bincount(parts, rest).max() <= capacity:
            windows[~full] = parts + full.sum()
            break
        count += max(count // 200, 1)
    return windows


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   longest_piece: int = 512, with_ids: bool = False) -> DataFrame:
    """Where each part of each document lies in the training windows.

    Documents are cut at full windows; what is left over is cut into parts of
    ``longest_piece`` tokens, which keeps padding well below one percent.

    Reads ``doc_id`` and ``text`` (null: empty, so only the end id).  Returns
    one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, if asked for, the token ``ids``.  Each row of
    the input is a document of its own, also with a null or repeated id.
    ``tokenizer_path`` names a file that every worker can read.
    """
    schema = "row bigint, doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    schema += ", ids array<int>" if with_ids else ""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for part in w.slices(batches):
            rows = []
            for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                ids = tokenizer.ids(text or "") + end
                total = len(ids) // 4
                cuts = [*range(0, total - total % capacity, capacity),
                        *range(total - total % capacity, total, longest_piece), total]
                for start, stop in zip(cuts, cuts[1:]):
                    own = ids[4 * start:4 * stop]
                    rows.append((row, doc_id, start, stop - start, zlib.crc32(own), total, own))
            *columns, ids = zip(*rows)
            arrays = [pa.array(x, pa.int64()) for x in columns]
            if with_ids:
                lengths = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            yield pa.record_batch(arrays, [c.split()[0] for c in schema.split(", ")])
        tokenizer.release()

    pieces = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                                F.col("text").cast("string")).mapInArrow(tokenise, schema), "token-pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")])
        sizes = table.column("length").to_numpy()
        windows = pack(sizes, capacity)
        order = np.argsort(windows, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(windows[order], windows[order])
        offsets = np.empty(len(sizes), np.int64)
        offsets[order] = before - before[first]
        # Windows are numbered within their group; a group never has 2 ** 24 pieces.
        numbers = table.column("part").to_numpy() * (1 << 24) + windows
        return (table.drop_columns(["row", "part"]).append_column("sequence_id", pa.array(numbers))
                .append_column("offset", pa.array(offsets)))

    kept = schema.removeprefix("row bigint, ") + ", sequence_id bigint, offset bigint"
    group = F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("part")
    packed = pieces.select("*", group).groupBy("part").applyInArrow(place, kept)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all stored documents in windows of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
