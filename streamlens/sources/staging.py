"""Intermediate tables written to the cluster's shared checkpoint folder.

A written table cuts the lineage of iterative work: losing an executor
costs a re-read, not a recomputation of everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from streamlens.session import checkpoint_root


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/streamlens/{name}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
