"""Streaming progress records, as logged one JSON object per line.

``durationMs`` is read as a map because its phase names differ between
engine versions (``getEndOffset``/``setOffsetRange`` in older ones,
``latestOffset``/``commitOffsets`` in newer ones).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.feed import JSON_SPACE

_CORRUPT = "_corrupt_record"

PROGRESS_SCHEMA = (
    "id string, runId string, name string, timestamp string, batchId bigint, "
    "numInputRows bigint, inputRowsPerSecond double, processedRowsPerSecond double, "
    "durationMs map<string, bigint>, "
    "eventTime struct<min: string, max: string, avg: string, watermark: string>, "
    "stateOperators array<struct<operatorName: string, numRowsTotal: bigint, "
    "numRowsUpdated: bigint, memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint, "
    "customMetrics: map<string, double>>>, "
    "sources array<struct<description: string, startOffset: string, endOffset: string, "
    "numInputRows: bigint>>, "
    "sink struct<description: string, numOutputRows: bigint>, "
    f"{_CORRUPT} string"
)


def parse_progress(value: Column | str) -> Column:
    """Parse a progress line; adds ``complete``: the line is one whole object."""
    v = F.col(value) if isinstance(value, str) else value
    rec = F.from_json(v, PROGRESS_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    # Whether the line is one whole object does not depend on the fields' types.
    wrapped = F.concat(F.lit('{"line":'), v, F.lit(',"~end":1}'))
    whole = F.from_json(wrapped, "line variant, `~end` int")
    stripped = F.btrim(v, F.lit(JSON_SPACE))
    complete = F.coalesce(
        rec.isNotNull()
        & (whole.getField("~end") == 1)
        & F.schema_of_variant(whole.getField("line")).startswith("OBJECT")
        & stripped.startswith("{")
        & stripped.endswith("}"),
        F.lit(False),
    )
    return F.struct(rec.alias("record"), complete.alias("complete"))


def iso_utc(text: Column) -> Column:
    """ISO-8601 text such as ``2026-03-02T10:42:13.024Z`` as a timestamp."""
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")
