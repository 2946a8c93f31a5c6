"""Jobs over the raw flight feed (``flight_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import feed as ops
from streamlens.operators import sketches
from streamlens.session import run_folder
from streamlens.sources.staging import staged
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import runner, timelines
from streamlens.streaming.versioned import BatchOutputs

TABLE = "flight_feed"

MESSAGE_SCHEMA = (
    "line_id bigint, sent_at timestamp, callsign string, country string, longitude double, "
    "latitude double, velocity double, vertical_rate double, on_ground boolean"
)
CURRENT_SCHEMA = (
    "callsign string, line_id bigint, sent_at timestamp, country string, longitude double, "
    "latitude double, velocity double, vertical_rate double, on_ground boolean"
)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct feed lines as typed messages (batch), with ``columns`` only if given."""
    return ops.messages(feed(spark, folder), *columns)


def feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, folder, TABLE, max_files)


def _result_table(stream: DataFrame, name: str, spark: SparkSession,
                  trigger: dict = runner.BOUNDED) -> DataFrame | StreamingQuery:
    run = run_folder(spark, name)
    return runner.complete_result_table(stream, name, f"{run}/table", f"{run}/checkpoint", trigger)


def parse_cte(source: str) -> str:
    """SQL CTEs ``d`` (the lines, column ``value``) to ``p`` (parsed)."""
    return f"""
d AS ({source}),
o AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
               AS is_object FROM d),
t AS (SELECT *,
        CASE WHEN is_object THEN json_type(value, '$.callsign') END AS t_callsign,
        CASE WHEN is_object THEN json_type(value, '$.country') END AS t_country,
        CASE WHEN is_object THEN json_type(value, '$.longitude') END AS t_longitude,
        CASE WHEN is_object THEN json_type(value, '$.latitude') END AS t_latitude,
        CASE WHEN is_object THEN json_type(value, '$.velocity') END AS t_velocity,
        CASE WHEN is_object THEN json_type(value, '$.vertical_rate') END AS t_vertical_rate,
        CASE WHEN is_object THEN json_type(value, '$.on_ground') END AS t_on_ground
      FROM o),
m AS (SELECT * EXCLUDE (is_object, t_callsign, t_country, t_longitude, t_latitude, t_velocity,
                        t_vertical_rate, t_on_ground),
        CASE WHEN t_callsign = 'VARCHAR' THEN json_extract_string(value, '$.callsign') END AS callsign,
        CASE WHEN t_country = 'VARCHAR' THEN json_extract_string(value, '$.country') END AS country,
        CASE WHEN t_longitude IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(value, '$.longitude') AS DOUBLE) END AS longitude,
        CASE WHEN t_latitude IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(value, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN t_velocity IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(value, '$.velocity') AS DOUBLE) END AS velocity,
        CASE WHEN t_vertical_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(value, '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
        CASE WHEN t_on_ground = 'BOOLEAN'
             THEN CAST(json_extract_string(value, '$.on_ground') AS BOOLEAN) END AS on_ground,
        is_object,
        is_object AND NOT (coalesce(t_callsign IN ('VARCHAR', 'NULL'), true)
          AND coalesce(t_country IN ('VARCHAR', 'NULL'), true)
          AND coalesce(t_longitude IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
          AND coalesce(t_latitude IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
          AND coalesce(t_velocity IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
          AND coalesce(t_vertical_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
          AND coalesce(t_on_ground IN ('BOOLEAN', 'NULL'), true)) AS bad_field
      FROM t),
p AS (SELECT *, NOT is_object OR bad_field AS malformed,
             callsign IS NOT NULL AND trim(callsign) <> '' AS usable FROM m)
"""


# Oracle building block: the feed's distinct lines parsed per the record rules
# (exactly one JSON object; each of the seven keys of the right JSON type).
PARSED_FEED_CTE = parse_cte("SELECT DISTINCT line_id, sent_at, value FROM flight_feed")


# --- streaming jobs ---------------------------------------------------------

def country_report(spark: SparkSession, folder: str, trigger: dict = runner.BOUNDED,
                   max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Messages per origin country, kept as the stream's complete result in
    the named table ``country_report`` and served sorted by country.  With a
    lasting ``trigger`` the running query is returned instead."""
    stream = ops.messages_by_country(ops.parse_feed(ops.distinct_messages(feed_stream(spark, folder, max_files))))
    result = _result_table(stream, "country_report", spark, trigger)
    return result if isinstance(result, StreamingQuery) else ops.sort_by_country(result)


COUNTRY_REPORT_SQL = f"WITH {PARSED_FEED_CTE} SELECT country, count(*) AS count FROM p GROUP BY country"


def flights_by_country(spark: SparkSession, folder: str, trigger: dict = runner.BOUNDED,
                       max_files: int | None = None) -> DataFrame | StreamingQuery:
    """Distinct flights (usable callsigns) per origin country, kept as the
    stream's complete result in the named table ``flights_by_country``.

    Redelivered copies cannot change a distinct count, so the stream keeps
    state only for (country, callsign) pairs, not for every line id."""
    stream = ops.flights_by_country(ops.parse_feed(feed_stream(spark, folder, max_files)))
    return _result_table(stream, "flights_by_country", spark, trigger)


FLIGHTS_BY_COUNTRY_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT country, count(DISTINCT callsign) AS flights FROM p WHERE is_object AND usable GROUP BY country
"""


def raw_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw line once, kept as the stream's complete result."""
    stream = ops.distinct_values(feed_stream(spark, folder))
    return _result_table(stream, "raw_flight_messages", spark)


RAW_FLIGHT_MESSAGES_SQL = "SELECT DISTINCT value FROM flight_feed"


def vertical_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per climb state, kept as the stream's complete result."""
    stream = ops.vertical_state_report(ops.parse_feed(ops.distinct_messages(feed_stream(spark, folder))))
    return _result_table(stream, "vertical_state_report", spark)


def _state_sql(col: str) -> str:
    return (f"CAST(CASE WHEN isnan({col}) OR {col} > 0 THEN 1 WHEN {col} < 0 THEN -1 "
            f"ELSE 0 END AS INTEGER)")


VERTICAL_STATE_REPORT_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT {_state_sql('vertical_rate')} AS vertical_state, count(*) AS count
FROM p WHERE vertical_rate IS NOT NULL GROUP BY 1
"""


def ingest_feed(spark: SparkSession, folder: str, max_files: int | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Land the feed: typed messages with a validity flag in one durable
    table and malformed lines with their raw text in a quarantine table
    beside it.  Redelivered lines are dropped by line id; each micro-batch
    is written once, also when replayed after a restart."""
    run = run_folder(spark, "ingest_flight_feed")
    typed = BatchOutputs(spark, f"{run}/messages", MESSAGE_SCHEMA + ", malformed boolean")
    quarantine = BatchOutputs(spark, f"{run}/rejects",
                              "line_id bigint, sent_at timestamp, value string, reason string")
    stream = ops.parse_feed(ops.distinct_messages(feed_stream(spark, folder, max_files)),
                            keep=("line_id", "sent_at", "value"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed.write(ops.ingest_view(batch), batch_id)
        quarantine.write(ops.rejects(batch), batch_id)
        batch.unpersist()

    runner.per_batch(stream, f"{run}/checkpoint", land)
    return typed.read(), quarantine.read()


def ingest_flight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated message table with the ``malformed`` flag."""
    return ingest_feed(spark, folder)[0]


INGEST_FLIGHT_FEED_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT line_id, sent_at, callsign, country, longitude, latitude, velocity, vertical_rate,
       on_ground, malformed FROM p
"""


def flight_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined feed lines with the reason ('not_object' or 'bad_field')."""
    return ingest_feed(spark, folder)[1]


FLIGHT_FEED_REJECTS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT line_id, sent_at, value, CASE WHEN NOT is_object THEN 'not_object' ELSE 'bad_field' END AS reason
FROM p WHERE malformed
"""


def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per flight, merged batch by batch into a durable
    table keyed by callsign; a late message never replaces a newer one."""
    run = run_folder(spark, "current_flights")

    def rows(batch: DataFrame) -> DataFrame:
        return ops.flight_messages(ops.messages(batch)).select(*ops.CURRENT_COLUMNS)

    table = runner.upsert_table(feed_stream(spark, folder), f"{run}/table", f"{run}/checkpoint",
                                ops.merge_current, CURRENT_SCHEMA, prepare=rows)
    return table.read()


CURRENT_FLIGHTS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT callsign, arg_max_null(line_id, (sent_at, line_id)) AS line_id, max(sent_at) AS sent_at,
       arg_max_null(country, (sent_at, line_id)) AS country,
       arg_max_null(longitude, (sent_at, line_id)) AS longitude,
       arg_max_null(latitude, (sent_at, line_id)) AS latitude,
       arg_max_null(velocity, (sent_at, line_id)) AS velocity,
       arg_max_null(vertical_rate, (sent_at, line_id)) AS vertical_rate,
       arg_max_null(on_ground, (sent_at, line_id)) AS on_ground
FROM p WHERE is_object AND usable GROUP BY callsign
"""


def _merge_first_report(current: DataFrame | None, first: DataFrame) -> DataFrame:
    """First sightings: of all messages so far, also those that arrive late."""
    if current is None:
        return first
    columns = ["first_seen", "line_id", "country"]
    return ops.first_by(current.unionByName(first), "callsign", ["first_seen", "line_id"], columns)


def new_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Report each flight once, the first time it appears in the feed; the
    reported set is a durable table, so a restart reports no callsign twice."""
    run = run_folder(spark, "new_flights")
    table = runner.upsert_table(feed_stream(spark, folder), f"{run}/table", f"{run}/checkpoint",
                                _merge_first_report,
                                "callsign string, first_seen timestamp, line_id bigint, country string",
                                prepare=lambda batch: ops.new_flights(ops.messages(batch)))
    return table.read()


NEW_FLIGHTS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT callsign, min(sent_at) AS first_seen, arg_min_null(line_id, (sent_at, line_id)) AS line_id,
       arg_min_null(country, (sent_at, line_id)) AS country
FROM p WHERE is_object AND usable GROUP BY callsign
"""


def follow_ground_transitions(spark: SparkSession, folder: str, location: str, checkpoint: str,
                              max_files: int | None = None, trigger: dict = runner.BOUNDED) -> StreamingQuery:
    """Append take-offs and landings to ``location`` as the feed brings them."""
    flags = (ops.parse_feed(feed_stream(spark, folder, max_files))
             .where(~F.col("malformed") & F.col("on_ground").isNotNull() & ops.usable_callsign("callsign")))
    return runner.append_files(timelines.live_ground_transitions(flags), location, checkpoint, trigger=trigger)


def ground_transitions(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Take-offs and landings per flight, each reported once, also across
    restarts.  The stream itself keeps the flags it has seen; reports that
    later arrivals have withdrawn are left out."""
    run = run_folder(spark, "ground_transitions")
    follow_ground_transitions(spark, folder, f"{run}/reports", f"{run}/checkpoint", max_files)
    return timelines.standing_reports(spark.read.schema(timelines.REPORT_SCHEMA).parquet(f"{run}/reports"))


GROUND_TRANSITIONS_SQL = f"""WITH {PARSED_FEED_CTE},
g AS (SELECT line_id, callsign, sent_at, on_ground, country,
             lag(on_ground) OVER (PARTITION BY callsign ORDER BY sent_at, line_id) AS prev
      FROM p WHERE NOT malformed AND usable AND on_ground IS NOT NULL)
SELECT line_id, callsign, sent_at,
       CASE WHEN prev AND NOT on_ground THEN 'takeoff' ELSE 'landing' END AS transition, country
FROM g WHERE prev <> on_ground
"""


# --- batch jobs -------------------------------------------------------------

def busiest_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 origin countries by messages, ranked."""
    return ops.busiest_countries(ops.messages_by_country(messages(spark, folder, "country")))


BUSIEST_COUNTRIES_SQL = f"""WITH {PARSED_FEED_CTE},
c AS (SELECT country, count(*) AS count FROM p WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY count DESC, country) AS INTEGER) AS rank, country, count
FROM c ORDER BY count DESC, country LIMIT 20
"""


def distinct_messages_with_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw line with the number of distinct line ids carrying it."""
    return ops.distinct_values_with_count(feed(spark, folder))


DISTINCT_MESSAGES_WITH_COUNT_SQL = """
SELECT value, count(DISTINCT line_id) AS copies FROM flight_feed GROUP BY value
"""


def flights_by_country_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per country in 10-second windows sliding by 5 seconds."""
    return ops.flights_by_country_window(
        messages(spark, folder, "is_object", "callsign", "country", "sent_at"))


_WINDOWS = "(epoch_us(sent_at) // 5000000 - r.k) * 5000000"

FLIGHTS_BY_COUNTRY_WINDOW_SQL = f"""WITH {PARSED_FEED_CTE},
k AS (SELECT {_WINDOWS} AS s, country, callsign FROM p, range(2) r(k) WHERE is_object AND usable)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       country, count(DISTINCT callsign) AS flights FROM k GROUP BY s, country
"""


def country_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per country in 10-second windows sliding by 5 seconds."""
    return ops.country_window_counts(messages(spark, folder, "sent_at", "country"))


COUNTRY_WINDOW_COUNTS_SQL = f"""WITH {PARSED_FEED_CTE},
k AS (SELECT {_WINDOWS} AS s, country FROM p, range(2) r(k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       country, count(*) AS messages FROM k GROUP BY s, country
"""


def vertical_state_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per country and climb state."""
    return ops.vertical_state_by_country(messages(spark, folder, "country", "vertical_rate"))


VERTICAL_STATE_BY_COUNTRY_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT country, {_state_sql('vertical_rate')} AS vertical_state, count(*) AS messages
FROM p WHERE vertical_rate IS NOT NULL GROUP BY 1, 2
"""


def vertical_state_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per climb state from each flight's latest message."""
    return ops.vertical_state_per_flight(ops.current_flights(messages(spark, folder)))


VERTICAL_STATE_PER_FLIGHT_SQL = f"""WITH {PARSED_FEED_CTE},
c AS (SELECT callsign, arg_max_null(vertical_rate, (sent_at, line_id)) AS rate
      FROM p WHERE is_object AND usable GROUP BY callsign)
SELECT {_state_sql('rate')} AS vertical_state, count(*) AS flights
FROM c WHERE rate IS NOT NULL GROUP BY 1
"""


def regional_flights_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per country among messages inside the reference rectangle."""
    return ops.regional_flights_by_country(messages(spark, folder))


_IN_RECT = ("latitude BETWEEN 36.173357 AND 44.024422 AND longitude BETWEEN -10.137019 AND 1.736138"
            " AND NOT isnan(latitude) AND NOT isnan(longitude)")

REGIONAL_FLIGHTS_BY_COUNTRY_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT country, count(DISTINCT callsign) AS flights FROM p
WHERE is_object AND usable AND {_IN_RECT} GROUP BY country
"""


def flight_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct flights per one-degree grid cell."""
    return ops.grid_density(messages(spark, folder, "is_object", "callsign", "latitude", "longitude"))


FLIGHT_GRID_DENSITY_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS messages, count(DISTINCT CASE WHEN usable THEN callsign END) AS flights
FROM p WHERE is_object AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2
"""


def flight_reappearances(spark: SparkSession, folder: str) -> DataFrame:
    """A callsign's first message and every message after 30 minutes of silence."""
    return ops.flight_reappearances(
        messages(spark, folder, "is_object", "callsign", "sent_at", "country"))


FLIGHT_REAPPEARANCES_SQL = f"""WITH {PARSED_FEED_CTE},
g AS (SELECT line_id, callsign, sent_at, country,
             lag(sent_at) OVER (PARTITION BY callsign ORDER BY sent_at, line_id) AS prev
      FROM p WHERE is_object AND usable)
SELECT line_id, callsign, sent_at, prev AS previous_seen, country FROM g
WHERE prev IS NULL OR sent_at > prev + INTERVAL 30 MINUTE
"""


def transitions_by_country_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Take-offs and landings per origin country and UTC hour."""
    msgs = messages(spark, folder, "malformed", "callsign", "sent_at", "on_ground", "country")
    return ops.transitions_by_country_hour(ops.ground_transitions(msgs))


TRANSITIONS_BY_COUNTRY_HOUR_SQL = f"""WITH {PARSED_FEED_CTE},
g AS (SELECT callsign, sent_at, on_ground, country,
             lag(on_ground) OVER (PARTITION BY callsign ORDER BY sent_at, line_id) AS prev
      FROM p WHERE NOT malformed AND usable AND on_ground IS NOT NULL)
SELECT country, make_timestamptz(epoch_us(sent_at) // 3600000000 * 3600000000) AS hour,
       CASE WHEN prev AND NOT on_ground THEN 'takeoff' ELSE 'landing' END AS transition,
       count(*) AS transitions
FROM g WHERE prev <> on_ground GROUP BY 1, 2, 3
"""


def flight_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight: messages, first/last sighting, distinct positions, top
    speed and distinct countries."""
    return ops.flight_summaries(messages(
        spark, folder, "is_object", "callsign", "sent_at", "country", "longitude", "latitude", "velocity"))


FLIGHT_SUMMARIES_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT callsign, count(*) AS messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       count(DISTINCT CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                           THEN (longitude, latitude) END) AS positions,
       max(CASE WHEN NOT isnan(velocity) THEN velocity END) AS max_velocity,
       count(DISTINCT country) AS countries
FROM p WHERE is_object AND usable GROUP BY callsign
"""


def flight_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines, each parsed into the six wire columns."""
    return ops.flight_table(feed(spark, folder))


FLIGHT_TABLE_SQL = f"""WITH {parse_cte("SELECT DISTINCT value FROM flight_feed")}
SELECT country, callsign, longitude, latitude, velocity, vertical_rate FROM p
"""


def clean_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed messages with a real callsign and a position."""
    return ops.clean_messages(messages(spark, folder))


CLEAN_FLIGHT_MESSAGES_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT line_id, sent_at, callsign, country, longitude, latitude, velocity, vertical_rate, on_ground
FROM p WHERE NOT malformed AND usable AND longitude IS NOT NULL AND latitude IS NOT NULL
"""


def flights_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Messages positioned inside the reference rectangle."""
    return ops.in_region(messages(
        spark, folder, "sent_at", "callsign", "country", "longitude", "latitude"))


FLIGHTS_IN_REGION_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT line_id, sent_at, callsign, country, longitude, latitude FROM p WHERE {_IN_RECT}
"""


def sample_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of five distinct messages (MD5 order, seed 0)."""
    return ops.sample_messages(feed(spark, folder), n=5, seed=0)


SAMPLE_FLIGHT_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT line_id, value FROM flight_feed)
SELECT line_id, value FROM d ORDER BY md5('0:' || CAST(line_id AS VARCHAR)) LIMIT 5
"""


def canonical_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages deduplicated by content, with copies and first/last send time."""
    return ops.canonical_records(messages(spark, folder, "malformed", "sent_at", *ops.FIELDS))


CANONICAL_FLIGHT_RECORDS_SQL = f"""WITH {PARSED_FEED_CTE}
SELECT callsign, country, longitude, latitude, velocity, vertical_rate, on_ground,
       count(*) AS copies, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM p WHERE NOT malformed GROUP BY ALL
"""


def late_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sent more than one second before the highest send time of the
    lines delivered before them."""
    return ops.late_lines(feed(spark, folder).select("line_id", "sent_at"), "sent_at")


LATE_FEED_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_id, sent_at FROM flight_feed),
h AS (SELECT line_id, sent_at,
             max(sent_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING) AS high FROM l)
SELECT line_id, sent_at, high,
       CAST(floor((epoch_us(high) - epoch_us(sent_at)) / 1000) AS BIGINT) AS lag_ms
FROM h WHERE epoch_us(high) - epoch_us(sent_at) > 1000000
"""


def finalised_flights_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per country and sliding window, emitted once in
    append mode after a one-second watermark passes; late messages dropped."""
    run = run_folder(spark, "finalised_flights_by_window")
    stream = ops.finalised_flights_by_window(ops.parse_feed(feed_stream(spark, folder)))
    runner.append_files(stream, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def feed_position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose position implies a ground speed above 340 m/s since
    the flight's previous positioned message: feed glitches and callsign
    collisions between different aircraft.

    The messages are stored first: filters on parsed fields would otherwise
    parse every line again, once for each field that they test."""
    return ops.position_jumps(staged(messages(spark, folder), "feed-messages"))


def country_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights, messages and the share of re-sent ones per origin country and hour."""
    return ops.hourly_traffic(
        ops.parse_feed(ops.distinct_messages(feed(spark, folder)), keep=("line_id", "sent_at", "value")))


COUNTRY_HOURLY_TRAFFIC_SQL = f"""WITH {PARSED_FEED_CTE},
r AS (SELECT *, coalesce(sent_at - lag(sent_at) OVER (PARTITION BY value ORDER BY sent_at, line_id)
                         <= INTERVAL 20 SECOND, false) AS resent
      FROM p WHERE is_object)
SELECT country, date_trunc('hour', sent_at) AS hour,
       count(DISTINCT CASE WHEN usable THEN callsign END) AS flights, count(*) AS messages,
       sum(resent::INT) / count(*) AS resent_share
FROM r GROUP BY 1, 2
"""


def approx_flights_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct flights per country (HLL sketch per country)."""
    f = ops.flight_messages(messages(spark, folder))
    return f.groupBy("country").agg(
        sketches.approx_distinct("callsign").cast("long").alias("flights"))


def approx_flights_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct flights overall per 10-second window sliding by 5 s."""
    f = ops.flight_messages(messages(spark, folder))
    return (f.groupBy(F.window("sent_at", "10 seconds", "5 seconds").alias("w"))
            .agg(sketches.approx_distinct("callsign").cast("long").alias("flights"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "flights"))


def approx_velocity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and approximate median and 95th percentile of velocity per country."""
    m = messages(spark, folder, "country", "velocity").where(F.col("velocity").isNotNull() & ~F.isnan("velocity"))
    q = sketches.approx_quantiles("velocity", [0.5, 0.95])
    return (m.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("country", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
