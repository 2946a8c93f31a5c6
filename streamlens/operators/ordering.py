"""Order-dependent operators that stay parallel on skewed or huge inputs.

Two patterns need "the rows before this one":

* :func:`running_max_before` - the largest value among all rows earlier in
  one global order (for example the highest send time delivered before a
  line).  A plain ``Window.orderBy`` would pull the whole table into one
  task; here the order is cut into fixed-width blocks of the order key, a
  per-block maximum is computed in parallel, the (small) per-block maxima
  are carried forward block by block, and each row combines its block's
  running maximum with the carry of the earlier blocks.

* :func:`previous_in_key` - the previous row of the same key in a time
  order (lag per key).  ``Window.partitionBy(key)`` would put a hot key in
  one task; here each key's rows are cut into time segments, lag is taken
  within ``(key, segment)``, and the first row of a segment takes the last
  row of the key's previous non-empty segment, found among the first and last
  rows of all segments.  Their number per key is bounded by the time span, not
  by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "high",
    block: int = 1 << 16,
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is an integer order key (for example a delivery sequence
    number); rows sharing a key may see each other as earlier.  The first
    row gets null.  ``block`` is the width of
    the order-key blocks processed per window partition.  Block maxima are
    carried forward in two levels (blocks of blocks), so the serial part
    stays small even for trillions of rows.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    rows = df.withColumn("_blk", blk)
    # Level 1: maximum per block, then carry per block from earlier blocks.
    block_max = rows.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    carry = _carry_forward(block_max, "_blk", "_bmax", "_carry", block)
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inblk", F.max(value_col).over(within))
    out = rows.join(carry, "_blk", "left")
    best = F.greatest(F.col("_inblk"), F.col("_carry"))
    return out.withColumn(out_col, best).drop("_blk", "_inblk", "_carry")


def _carry_forward(blocks: DataFrame, key: str, value: str, out: str,
                   fan: int) -> DataFrame:
    """For each block, the max of ``value`` over all earlier blocks."""
    sup = F.floor(F.col(key) / F.lit(fan)).cast("long")
    b = blocks.withColumn("_sup", sup)
    sup_max = b.groupBy("_sup").agg(F.max(value).alias("_smax"))
    w_sup = Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1)
    sup_carry = sup_max.select("_sup", F.max("_smax").over(w_sup).alias("_scarry"))
    w_in = Window.partitionBy("_sup").orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value).over(w_in))
    b = b.join(sup_carry, "_sup", "left")
    return b.select(key, F.greatest("_in", "_scarry").alias(out))


def previous_in_key(
    df: DataFrame,
    key: str | list[str],
    time_col: str,
    tiebreak: list[str],
    carry: list[str],
    segment_seconds: int = 60,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the
    previous row of the same key, in order of ``time_col`` then ``tiebreak``.

    Rows are assumed unique in ``key + [time_col] + tiebreak``.  The first
    row of a key gets nulls.  ``segment_seconds`` bounds the rows one window
    partition holds for a key to the rows of one time segment.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [time_col, *tiebreak]
    seg = F.floor(F.unix_micros(F.col(time_col)) / F.lit(segment_seconds * 1_000_000))
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    row = F.struct(*[F.col(c) for c in carry])
    rows = (df.withColumn("_seg", seg.cast("long")).withColumn("_prev", F.lag(row).over(w))
            .withColumn("_first", F.row_number().over(w) == 1)
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    # Between the first and last rows of a key's segments, the one before a
    # first row is the last row of the segment before.  Both parts of the union
    # use all columns, so they share one shuffle of the rows.
    edges = rows.where("_first or _last").withColumn("_prev", F.lag(row).over(Window.partitionBy(*keys).orderBy(*order)))
    out = rows.where("not _first").unionByName(edges.where("_first"))
    return out.select(*df.columns, *[F.col("_prev").getField(c).alias(f"{prefix}{c}") for c in carry])


def first_by(df: DataFrame, key: str | list[str], order: list[str],
             columns: list[str]) -> DataFrame:
    """One row per key holding ``columns`` of its first row in ``order``.

    Uses ``min_by`` on a struct, which aggregates partially before the
    shuffle, so a hot key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rec = F.min_by(F.struct(*[F.col(c) for c in columns]), _order(order))
    return df.groupBy(*keys).agg(rec.alias("_r")).select(*keys, "_r.*")


def last_by(df: DataFrame, key: str | list[str], order: list[str],
            columns: list[str]) -> DataFrame:
    """One row per key holding ``columns`` of its last row in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    rec = F.max_by(F.struct(*[F.col(c) for c in columns]), _order(order))
    return df.groupBy(*keys).agg(rec.alias("_r")).select(*keys, "_r.*")


def _order(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])
