import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from streamlens.session import use_checkpoint_dir

TABLES = ["flight_feed", "relay_feed", "state_vectors", "text_lines", "ticks", "topic_records", "progress_log"]


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, expected: list[tuple], approx_floats: bool = False):
    got = rows_of(df.collect())
    if approx_floats:
        got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in got]
        expected = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in expected]
    assert len(got) == len(expected)
    missing = set(expected) - set(got)
    extra = set(got) - set(expected)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
    assert got == expected
