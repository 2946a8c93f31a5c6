"""Durable tables written once per micro-batch.

Each micro-batch writes a complete new snapshot to ``<path>/v=<batch id>``.
A snapshot counts once its write has finished and a ``_COMMITTED`` marker
has been placed in it (Spark's own ``_SUCCESS`` file can be switched off).  If a
batch is run again after a failure it rewrites the same snapshot from the
same input, so the table never sees a batch twice; readers always take the
newest committed snapshot.  With ``retain_seconds``, a snapshot that this object
wrote itself is removed once a newer one has replaced it for that long, so
readers that opened it earlier can finish; the previous snapshot, which a
replayed batch reads, is always kept, and other runs' snapshots are never
touched.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class VersionedTable:
    """A table kept as one committed Parquet snapshot per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None,
                 retain_seconds: float | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.retain_seconds = retain_seconds
        self._written: dict[int, float] = {}

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id:012d}"

    def committed_versions(self) -> list[int]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest_before(self, batch_id: int | None = None) -> DataFrame | None:
        """Newest committed snapshot older than ``batch_id`` (all when None)."""
        versions = [v for v in self.committed_versions()
                    if batch_id is None or v < batch_id]
        if not versions:
            return None
        return self._read(self.snapshot_path(versions[-1]))

    def read(self) -> DataFrame:
        """The newest committed snapshot (an empty table if none yet)."""
        df = self.latest_before(None)
        if df is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed snapshot under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        return df

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = self.snapshot_path(batch_id)
        df.write.mode("overwrite").parquet(target)
        fs, marker = _fs(self.spark, f"{target}/{_MARKER}")
        fs.create(marker, True).close()
        self._written[batch_id] = time.monotonic()
        self._expire()

    def _expire(self) -> None:
        if self.retain_seconds is None:
            return
        own = sorted(self._written)
        for batch_id, newer in zip(own[:-2], own[1:]):
            if time.monotonic() - self._written[newer] >= self.retain_seconds:
                fs, old = _fs(self.spark, self.snapshot_path(batch_id))
                fs.delete(old, True)
                del self._written[batch_id]

    def _read(self, path: str) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)


class KeyedTable(VersionedTable):
    """A table with one row per key, of which a batch rewrites only what it touches.

    Rows are split into ``parts`` by a hash of the first column, the key.  A
    batch's snapshot holds the parts in which it has keys; the table is the
    newest committed copy of every part.  More parts make small batches cheaper
    and large ones write more files; a table keeps the number it began with.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 retain_seconds: float | None = None, parts: int = 32):
        super().__init__(spark, path, schema, retain_seconds)
        self.key = schema.split()[0]
        self.parts = parts
        self._copies: dict[str, list[tuple[int, float]]] = {}

    def _parts_in(self, folder: str) -> list[str]:
        fs, root = _fs(self.spark, folder)
        if not fs.exists(root):
            return []
        return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]

    def part_versions(self, batch_id: int | None = None) -> dict[str, int]:
        """Newest committed version of each part, of those before ``batch_id``."""
        return {part: version for version in self.committed_versions() if batch_id is None or version < batch_id
                for part in self._parts_in(f"{self.snapshot_path(version)}/table")}

    def _read_parts(self, versions: dict[str, int]) -> DataFrame | None:
        if not versions:
            return None
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.snapshot_path(version)}/table/{part}" for part, version in versions.items()))

    def latest_before(self, batch_id: int | None = None) -> DataFrame | None:
        """The table as it was before ``batch_id`` (now when None)."""
        return self._read_parts(self.part_versions(batch_id))

    def _write_parts(self, rows: DataFrame, folder: str) -> None:
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts))
        (rows.withColumn("_part", part).repartition("_part")
         .write.mode("overwrite").partitionBy("_part").parquet(folder))

    def merge(self, rows: DataFrame, batch_id: int,
              merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Merge a batch's rows into the parts that hold their keys."""
        target = self.snapshot_path(batch_id)
        # Written first, as the folders then tell which parts are touched.
        changes = f"{target}/changes"
        self._write_parts(merge(None, rows), changes)
        touched = self._parts_in(changes)
        held = self.part_versions(batch_id)
        current = self._read_parts({part: held[part] for part in touched if part in held})
        new = self.spark.read.schema(self.schema).parquet(changes).drop("_part")
        self._write_parts(merge(current, new), f"{target}/table")
        fs, marker = _fs(self.spark, f"{target}/{_MARKER}")
        fs.create(marker, True).close()
        fs.delete(_fs(self.spark, changes)[1], True)
        for part in touched:
            self._copies.setdefault(part, []).append((batch_id, time.monotonic()))
        self._expire_parts(batch_id)

    def _expire_parts(self, newest: int) -> None:
        """Remove own copies that were replaced long ago, and not by the batch that may be replayed."""
        if self.retain_seconds is None:
            return
        for part, copies in self._copies.items():
            while len(copies) > 1 and copies[1][0] < newest and time.monotonic() - copies[1][1] >= self.retain_seconds:
                fs, old = _fs(self.spark, f"{self.snapshot_path(copies.pop(0)[0])}/table/{part}")
                fs.delete(old, True)


class BatchOutputs:
    """Append-only output kept as one folder per micro-batch.

    A replayed batch overwrites its own folder, so every batch's rows appear
    exactly once.  Reading returns the union of all committed batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, with_batch_id: bool = False) -> DataFrame:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return self.spark.createDataFrame(
                [], self.schema + (", batch_id bigint" if with_batch_id else ""))
        df = (self.spark.read.schema(self.schema + ", batch_id bigint")
              .option("basePath", self.path).parquet(self.path))
        return df if with_batch_id else df.drop("batch_id")
