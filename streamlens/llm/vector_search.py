"""Exact nearest vectors by inner product, read through quantised cells.

A block of candidates keeps, beside its exact vectors, the grid cell of every
component (a vector-approximation file).  Cells give an upper bound of each
inner product; exact vectors are read in the order of that bound, until the
k-th best exact score is above every bound that is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.sources.tables import read_table

CELLS = 64
# Vectors and queries that meet in one task; larger inputs get more blocks.
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 11


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray,
                  centres: np.ndarray, reach: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (vec_id, score) of one block for one query, ties to the smaller id."""
    bound = centres @ query + np.abs(query) @ reach + 1
    bound[ids == query_id] = -np.inf
    read, size = 0, 16 * k
    found: list[tuple[int, int]] = []
    while True:
        if size >= len(ids):
            order = np.argsort(-bound, kind="stable")
        else:
            order = np.argpartition(-bound, size)[:size]
            order = order[np.argsort(-bound[order], kind="stable")]
        chosen = order[read:]
        chosen = chosen[ids[chosen] != query_id]
        scores = vectors[chosen] @ query
        found = sorted([*found, *zip((-scores).tolist(), ids[chosen].tolist())])[:k]
        if size >= len(ids) or len(found) == k and -found[-1][0] > bound[order[-1]]:
            return [(i, -score) for score, i in found]
        # The next, larger reading starts over: equal bounds may be ordered differently.
        read, size, found = 0, 4 * size, []


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``; a component x counts as
    floor(256 x).  Returns ``query_id, rank, vec_id, score``, ties to the
    smaller id; a query's own id is no candidate.  Rows with a null id, and
    vectors that are null or hold a null or non-finite component, take no
    part; vectors of different lengths are never compared; rows that repeat an
    id count once.  Every query meets every vector, in blocks of bounded size.
    """
    def whole(frame: DataFrame) -> DataFrame:
        number = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (frame.select(F.col("vec_id").cast("bigint"), "embedding").where("vec_id is not null")
                .where(F.coalesce(sound, F.lit(False)))
                .select("vec_id", number.alias("v"), F.size("embedding").alias("length")))

    vectors, queries = whole(vectors), whole(queries)
    parts = -(-vectors.count() // BLOCK_VECTORS) or 1
    rounds = -(-queries.count() // BLOCK_QUERIES) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "part", "turn"]
    left = vectors.withColumn("part", own).withColumn("turn", every(rounds)).groupBy(*keys)
    right = queries.withColumn("turn", turn).withColumn("part", every(parts)).groupBy(*keys)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        values = table.column("v").combine_chunks()
        values = values.flatten() if len(values) else pa.array([], pa.int64())
        return ids, values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)[first]

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if block.num_rows and asked.num_rows and len(block.column("v")[0]):
            ids, exact = matrix(block)
            low, high = exact.min(0), exact.max(0)
            width = np.maximum((high - low) / CELLS, 1e-9)
            cells = np.minimum((exact - low) // width, CELLS - 1).astype(np.uint8)
            centres = low + (cells + 0.5) * width
            for query_id, query in zip(*matrix(asked)):
                rows += [(int(query_id), i, score) for i, score in
                         best_in_block(ids, exact, query_id, query, centres, width / 2, k)]
        elif block.num_rows and asked.num_rows:
            ids = sorted(set(block.column("vec_id").to_pylist()))[:k + 1]
            rows = [(q, i, 0) for q in set(asked.column("vec_id").to_pylist()) for i in ids if i != q]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    found = left.cogroup(right).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest stored embeddings of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
