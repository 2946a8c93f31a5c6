"""Near-duplicate documents: SetSketch registers, bands, likelihood, full sets.

Every document becomes the set of its word shingles.  A SetSketch keeps, per
register, the minimum of one exponentially distributed hash over the set,
rounded down on an exponential scale.  Registers of similar sets agree, so
documents that share all registers of a band become candidates.  A joint
maximum-likelihood estimate from both sketches drops hopeless candidates; the
rest are confirmed on the full shingle sets.

Large groups of copies never become all their pairs.  Documents with equal
sets are one class.  In a bucket, every member is first compared with one
pivot, which connects most groups.  Only members that are still apart from
most of their bucket are then compared with all of it: small buckets by listing
those pairs, large ones inside tasks that hold blocks of bounded size and
return links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import words as w
from streamlens.llm.staging import staged
from streamlens.sources.tables import read_table

# Registers per band and bands: a pair at similarity 0.8 shares no band with
# probability (1 - 0.8 ** 5) ** 32, about 3 in a million.
BAND_REGISTERS = 5
BANDS = 32
REGISTERS = BAND_REGISTERS * BANDS
# Ratio between neighbouring register values, and the largest value.
STEP = 1.02
TOP = (1 << 16) - 2
# Candidates are dropped when the estimate lies this far below the threshold;
# that is five standard deviations of an estimate from 160 registers.
MARGIN = 0.16
# Open pairs of buckets up to this size are listed; larger buckets are compared in blocks.
LISTED_MEMBERS = 12
BLOCK_MEMBERS = 2000
# Bits that mark ids ahead of a join (4 MB); the more ids, the more other rows pass.
MARK_BITS = 1 << 25

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row and the row splits.

    A row with fewer words has its whole word sequence as its only shingle;
    a row without words has none.
    """
    found = w.words(column, lower=True)
    counts = np.diff(found.splits)
    starts, rows = w.window_starts(found.splits, size)
    values = w.windows(found.values, starts, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [w.windows(found.values, found.splits[r:r + 1], int(counts[r])) for r in short]
    values = np.concatenate([values, *whole])
    rows = np.concatenate([rows, short])
    if len(short):
        order = np.argsort(rows, kind="stable")
        values, rows = values[order], rows[order]
    bounds = np.searchsorted(rows, np.arange(len(column) + 1)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    return values, np.searchsorted(rows, np.arange(len(column) + 1))


def registers(values: np.ndarray, splits: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """SetSketch registers of each row (rows without shingles get zeros)."""
    out = np.zeros((len(splits) - 1, count), ">u2")
    full = np.flatnonzero(np.diff(splits))
    if not len(full):
        return out
    for i, seed in enumerate(_SEEDS[:count]):
        hashed = values * seed
        hashed ^= hashed >> np.uint64(32)
        hashed *= seed
        least = np.minimum.reduceat(hashed >> np.uint64(11), splits[full])
        # The least uniform hash gives the least exponential one.
        rate = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 53)
        out[full, i] = np.clip(np.floor(1 - np.log(rate) / np.log(STEP)), 0, TOP)
    return out


def similarity_estimate(left: np.ndarray, right: np.ndarray,
                        n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of set pairs from their registers.

    The likelihood of a register being larger, smaller or equal follows from
    the two set sizes and the similarity; the best of 200 similarities wins.
    """
    larger, smaller = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - larger - smaller
    share = n_left / (n_left + n_right)
    best, where = np.full(len(left), -np.inf), np.zeros(len(left))

    def order_chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)

    for similarity in np.linspace(0, 1, 201):
        up = np.clip(order_chance(share - (1 - share) * similarity), 1e-9, 1)
        down = np.clip(order_chance(1 - share - share * similarity), 1e-9, 1)
        same = np.clip(1 - up - down, 1e-9, 1)
        score = larger * np.log(up) + smaller * np.log(down) + equal * np.log(same)
        better = score > best
        best, where = np.where(better, score, best), np.where(better, similarity, where)
    return where


def sketches(docs: DataFrame, shingle_words: int, bands: int = BANDS) -> DataFrame:
    """One row per document: set size, set fingerprint and register bytes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            values, splits = shingle_sets(part.column("text"), shingle_words)
            size = np.diff(splits)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(v)]) for v in (values, w.mixed(values))]
            first, second = ((s[splits[1:]] - s[splits[:-1]]).view(np.int64) for s in sums)
            found = registers(values, splits, bands * BAND_REGISTERS)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(size), pa.array(first), pa.array(second),
                 pa.array([row.tobytes() for row in found], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary")


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            values, splits = shingle_sets(part.column("text"), shingle_words)
            lists = pa.LargeListArray.from_arrays(pa.array(splits), pa.array(values.view(np.int64)))
            yield pa.record_batch([part.column("doc_id"), lists.cast(pa.list_(pa.int64()))],
                                  ["doc_id", "shingles"])

    return docs.mapInArrow(shingle, "doc_id bigint, shingles array<bigint>")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others.

    Ids are looked up in a bitmap of fixed size, so this never shuffles
    ``docs``.  An exact join can follow without moving the other texts.
    """
    place = f"pmod(xxhash64(doc_id), {MARK_BITS}) + 1"
    marks = (ids.selectExpr(f"{place} as place").groupBy(F.expr("bitmap_bucket_number(place)").alias("region"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("marks")))
    bit = f"bitmap_bit_position({place})"
    byte = f"cast(conv(hex(substring(marks, cast({bit} div 8 as int) + 1, 1)), 16, 10) as int)"
    found = F.expr(f"bitmap_bucket_number({place}) = region and getbit({byte}, cast({bit} % 8 as int)) = 1")
    return docs.join(F.broadcast(marks), found, "left_semi")


def _links(pairs: DataFrame, unique: DataFrame, sets: DataFrame, threshold: float, bands: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    margin = MARGIN * (BANDS / bands) ** 0.5

    @F.pandas_udf("double")
    def estimate(left: pd.Series, right: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        grids = [np.frombuffer(b"".join(s), ">u2").reshape(len(s), bands * BAND_REGISTERS) for s in (left, right)]
        return pd.Series(similarity_estimate(*grids, n.to_numpy(float), m.to_numpy(float)))

    side = unique.select("doc_id", "registers", "n_shingles")
    a = side.toDF("a", "registers_a", "n_a")
    b = side.toDF("b", "registers_b", "n_b")
    likely = (pairs.join(a, "a").join(b, "b")
              .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1)
              .where(estimate("registers_a", "registers_b", "n_a", "n_b") >= threshold - margin)
              .select("a", "b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return (likely.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .where(shared * 100 >= union * round(threshold * 100)).select("a", "b"))


def _block_links(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the members of large buckets that are apart and all other members.

    ``placed`` has ``bucket, doc_id, component_id, major`` (the bucket's most
    frequent component), ``rows`` and ``apart`` (members outside of it).  Blocks
    of members meet blocks of apart members; each of the latter reports one
    link per component at most.
    """
    percent = round(threshold * 100)
    blocks, turns = (F.ceil(F.col(x) / BLOCK_MEMBERS).cast("int") for x in ("rows", "apart"))
    own = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    keys, columns = ["bucket", "block", "turn"], ["doc_id", "component_id", "shingles"]
    full = placed.join(sets, "doc_id")
    members = full.select("bucket", own(blocks).alias("block"), every(turns).alias("turn"), *columns)
    apart = full.where("component_id != major").select("bucket", own(turns).alias("turn"), every(blocks).alias("block"), *columns)
    apart = apart.toDF(*apart.columns)

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if block.num_rows and asked.num_rows:
            lists = block.column("shingles").combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            values = lists.flatten().to_numpy()
            order = np.argsort(values)
            values, of = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            ids, groups = (block.column(c).to_numpy() for c in ("doc_id", "component_id"))
            for doc_id, group, own in zip(*(asked.column(c) for c in columns)):
                own = own.values.to_numpy()
                low = np.searchsorted(values, own)
                counts = np.searchsorted(values, own, "right") - low
                places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(of[places], minlength=len(sizes))
                linked = shared * 100 >= percent * (sizes + len(own) - shared)
                linked &= groups != group.as_py()
                _, first = np.unique(groups[linked], return_index=True)
                found += [(doc_id.as_py(), int(other)) for other in ids[linked][first]]
        a, b = zip(*found) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return members.groupBy(*keys).cogroup(apart.groupBy(*keys)).applyInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: columns ``doc_id, component_id``.

    Alternates two star steps, which hang neighbours onto the smallest known
    id, until nothing changes.  Ids without a link do not appear.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "component-edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).where("u > v").distinct())
        edges = staged(small, "component-edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return edges.toDF("doc_id", "component_id")
        state = seen


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, bands: int = BANDS) -> DataFrame:
    """Component of every document under links of Jaccard similarity ``threshold``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document id: ``doc_id, n_shingles, component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (whether that is the
    document itself).  Null and empty texts have no shingles and are linked
    with nothing.  Rows that repeat an id count once (the one with the larger
    set); rows with a null id are left out.  ``threshold`` is a whole
    percentage.  With fewer ``bands`` than the default, sketches are cheaper,
    but single links just above the threshold can be missed.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    found = staged(sketches(docs, shingle_words, bands), "sketches")
    keys = ["set_a", "set_b", "n_shingles"]
    classes = found.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("class_id"))
    unique = found.join(classes.select(F.col("class_id").alias("doc_id"), *keys), ["doc_id", *keys], "left_semi")
    unique = staged(unique.dropDuplicates(["doc_id"]), "sketch-classes")

    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    width = 2 * BAND_REGISTERS
    buckets = unique.select("doc_id", "registers", band).select(
        F.expr(f"xxhash64(band, substring(registers, band * {width} + 1, {width}))").alias("bucket"), "doc_id")
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    members = staged(buckets.join(shared, "bucket"), "sketch-buckets")
    involved = members.select("doc_id").distinct()
    compared = _marked(docs, involved).join(involved, "doc_id", "left_semi")
    sets = staged(_sets(compared, shingle_words).dropDuplicates(["doc_id"]), "shingle-sets")

    pairs = members.select(F.col("doc_id").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    links = staged(_links(pairs, unique, sets, threshold, bands), "links")
    placed = (members.select("bucket", "doc_id").join(components(links), "doc_id", "left")
              .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    groups = placed.groupBy("bucket", "component_id").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component_id"))
    open_buckets = (groups.groupBy("bucket").agg(F.sum("n").alias("rows"), largest.alias("top"))
                    .where("rows > top.n")
                    .select("bucket", "rows", (F.col("rows") - F.col("top.n")).alias("apart"), F.col("top.component_id").alias("major")))
    placed = staged(placed.join(open_buckets, "bucket"), "open-buckets")
    small = placed.where(F.col("rows") <= LISTED_MEMBERS)
    other = small.select("bucket", F.col("doc_id").alias("b"), F.col("component_id").alias("component_b"))
    pairs = (small.join(other, "bucket").where("doc_id > b and component_id != component_b")
             .select(F.col("doc_id").alias("a"), "b").distinct())
    large = placed.where(F.col("rows") > LISTED_MEMBERS)
    more = _links(pairs, unique, sets, threshold, bands).union(_block_links(large, sets, threshold))
    labels = components(links.union(more))

    members_of = found.join(classes, keys, "left").groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("class_id", "doc_id")).alias("class_id"))
    result = members_of.join(labels.toDF("class_id", "linked_id"), "class_id", "left")
    component = F.coalesce("linked_id", "class_id").alias("component_id")
    return result.select("doc_id", "n_shingles", component).withColumn("kept", F.expr("doc_id = component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the stored documents over two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
