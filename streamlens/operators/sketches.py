"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which keep
  exact lists for small sets and a fixed-size sketch beyond, and merge
  partially before the shuffle.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary with
  relative rank error ``1 / accuracy``).
* Heavy hitters use Misra-Gries summaries built per partition with pandas
  and summed per word; each summary holds at most ``k`` counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-null values (about 0.8% error at
    ``lg_config_k=14``, exact for small sets)."""
    c = F.col(col) if isinstance(col, str) else col
    # The sketch passes over empty strings, so every value gets a first letter.
    marked = F.when(c.isNotNull(), F.concat(F.lit("x"), c.cast("string")))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k))


def approx_quantiles(col: Column | str, probabilities: list[float],
                     accuracy: int = 10000) -> Column:
    """Array of values whose ranks are within ``n / accuracy`` of the
    requested ones."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, probabilities, accuracy)


def heavy_hitters(items: DataFrame, col: str, error: float = 0.0001
                  ) -> tuple[DataFrame, int]:
    """Merged Misra-Gries summaries of ``col``: rows ``is_total, <col>, n``
    (one total row holds the row count) and the counter budget ``k``.

    Each partition keeps a Misra-Gries summary of ``k = ceil(1/error)``
    counters (undercounting by at most its rows / (k + 1)); summing the
    summaries per value keeps the total undercount below ``error * N``.
    The total ``N`` is counted in the same pass.
    """
    k = int(-(-1 // error))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[col]
            total += len(values)
            counts = values.value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({col: counters.index.astype(object),
                            "n": counters.values.astype("int64"), "is_total": False})
        tot = pd.DataFrame({col: [None], "n": [total], "is_total": [True]})
        yield pd.concat([out, tot], ignore_index=True)

    schema = f"{col} string, n long, is_total boolean"
    summaries = items.select(col).mapInPandas(summarise, schema)
    merged = summaries.groupBy("is_total", col).agg(F.sum("n").alias("n"))
    return merged, k


def frequent_items(items: DataFrame, col: str, support: float = 0.001,
                   error: float = 0.0001) -> DataFrame:
    """``<col>, estimated_count`` for every value seen in at least
    ``support`` of all rows, and none seen in less than ``support - error``;
    estimates are within ``error`` times the row count.

    The threshold needs the total row count; it is read back as one number.
    """
    merged, _ = heavy_hitters(items, col, error)
    merged = merged.persist()
    total_row = merged.where("is_total").agg(F.sum("n")).first()
    total = int(total_row[0] or 0)
    cut = (support - error) * total
    return (merged.where(~F.col("is_total") & (F.col("n") >= F.lit(cut)))
            .select(col, F.col("n").alias("estimated_count")))
