"""Stored tables, read as batch DataFrames or as file streams.

A table ``name`` under a folder is either one Parquet file ``name.parquet``
or a folder of that name holding part files.  Streams always use the
declared schema below; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the stored tables of the flight and text domain.
TABLE_SCHEMAS: dict[str, str] = {
    "flight_feed": "line_id bigint, sent_at timestamp, value string",
    "relay_feed": "line_id bigint, sent_at timestamp, value string",
    "state_vectors": (
        "snapshot_time timestamp, icao24 string, callsign string, origin_country string, "
        "time_position timestamp, last_contact timestamp, longitude double, latitude double, "
        "baro_altitude double, on_ground boolean, velocity double, true_track double, "
        "vertical_rate double, sensors array<int>, geo_altitude double, squawk string, "
        "spi boolean, position_source int"
    ),
    "text_lines": "line_id bigint, stamped_at timestamp, value string",
    "ticks": "timestamp timestamp, value bigint",
    "topic_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
    "progress_log": "logged_at timestamp, value string",
}

# Micro-batches in which a bounded run deals out the files that wait for it.
MOST_BATCHES = 4


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema when known."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a file stream with its declared schema.

    When ``name.parquet`` is a folder of part files it is watched as is
    (new part files become new micro-batches).  When it is a single file,
    the enclosing folder is watched with a file-name filter, because a file
    stream needs a folder to list.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def files_per_batch(spark: SparkSession, path: str, least: int | None, most_batches: int = MOST_BATCHES) -> int | None:
    """Files that each micro-batch takes of those lying under ``path``.

    ``least`` files, or as many more as it takes to be through in
    ``most_batches``: every micro-batch costs time and messages of its own,
    however little it reads.  None stands for all files at once.
    """
    if least is None:
        return None
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*.parquet")
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return max(least, -(-len(found or []) // most_batches))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
