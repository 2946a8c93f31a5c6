"""Jobs over typed aircraft states from the tracking service (``state_vectors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import encounters, runs
from streamlens.operators import states as ops
from streamlens.operators.feed import messages
from streamlens.plans.feed import parse_cte
from streamlens.session import run_folder
from streamlens.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from streamlens.streaming import runner

TABLE = "state_vectors"

CURRENT_STATE_SCHEMA = (
    "icao24 string, snapshot_time timestamp, callsign string, origin_country string, "
    "longitude double, latitude double, on_ground boolean, velocity double, vertical_rate double"
)


def states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def state_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, folder, TABLE, max_files)


# --- streaming jobs ---------------------------------------------------------

def dedupe_state_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Land the states as a durable table with one row per aircraft and poll;
    the stream's deduplication state and the file sink's commit log keep a
    restart from writing any pair twice."""
    run = run_folder(spark, "dedupe_state_vectors")
    runner.append_files(ops.dedupe_states(state_stream(spark, folder)),
                        f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(TABLE_SCHEMAS[TABLE]).parquet(f"{run}/out")


DEDUPE_STATE_VECTORS_SQL = "SELECT DISTINCT * FROM state_vectors"


def current_aircraft_states(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per aircraft, merged batch by batch into a durable table
    keyed by icao24; a late poll never replaces a newer one."""
    run = run_folder(spark, "current_aircraft_states")
    rows = state_stream(spark, folder).select(*ops.CURRENT_STATE_COLUMNS)
    table = runner.upsert_table(rows, f"{run}/table", f"{run}/checkpoint",
                                ops.merge_current_states, CURRENT_STATE_SCHEMA)
    return table.read()


CURRENT_AIRCRAFT_STATES_SQL = """
SELECT icao24, max(snapshot_time) AS snapshot_time,
       arg_max_null(callsign, snapshot_time) AS callsign,
       arg_max_null(origin_country, snapshot_time) AS origin_country,
       arg_max_null(longitude, snapshot_time) AS longitude,
       arg_max_null(latitude, snapshot_time) AS latitude,
       arg_max_null(on_ground, snapshot_time) AS on_ground,
       arg_max_null(velocity, snapshot_time) AS velocity,
       arg_max_null(vertical_rate, snapshot_time) AS vertical_rate
FROM state_vectors GROUP BY icao24
"""


def regional_flight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """States inside the reference rectangle turned into the feed's six-key
    JSON lines and appended to text files with a checkpoint."""
    run = run_folder(spark, "regional_flight_feed")
    lines = ops.encode_feed_lines(ops.regional_states(state_stream(spark, folder)))
    runner.append_files(lines, f"{run}/out", f"{run}/checkpoint", fmt="text")
    return spark.read.text(f"{run}/out", lineSep="\n")


# --- batch jobs -------------------------------------------------------------

def aircraft_ground_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Take-offs and landings per aircraft from the on-ground flag."""
    return ops.aircraft_ground_transitions(states(spark, folder))


AIRCRAFT_GROUND_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_time, icao24, on_ground, callsign, origin_country
           FROM state_vectors),
g AS (SELECT *, lag(on_ground) OVER (PARTITION BY icao24 ORDER BY snapshot_time) AS prev FROM s)
SELECT icao24, snapshot_time,
       CASE WHEN prev AND NOT on_ground THEN 'takeoff' ELSE 'landing' END AS transition,
       callsign, origin_country
FROM g WHERE prev <> on_ground
"""


def aircraft_by_country_window(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft in the air and on the ground per country and sliding window."""
    return ops.aircraft_by_country_window(states(spark, folder))


AIRCRAFT_BY_COUNTRY_WINDOW_SQL = """
WITH k AS (SELECT (epoch_us(snapshot_time) // 5000000 - r.k) * 5000000 AS s, origin_country,
                  icao24, on_ground FROM state_vectors, range(2) r(k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       origin_country, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT CASE WHEN NOT on_ground THEN icao24 END) AS airborne,
       count(DISTINCT CASE WHEN on_ground THEN icao24 END) AS grounded
FROM k GROUP BY s, origin_country
"""


def regional_vertical_states(spark: SparkSession, folder: str) -> DataFrame:
    """Climb states of the aircraft inside the reference rectangle, per poll."""
    return ops.regional_vertical_states(states(spark, folder))


REGIONAL_VERTICAL_STATES_SQL = """
WITH s AS (SELECT DISTINCT snapshot_time, icao24, latitude, longitude, vertical_rate
           FROM state_vectors)
SELECT snapshot_time,
       CAST(CASE WHEN isnan(vertical_rate) OR vertical_rate > 0 THEN 1
                 WHEN vertical_rate < 0 THEN -1 ELSE 0 END AS INTEGER) AS vertical_state,
       count(*) AS aircraft
FROM s WHERE latitude BETWEEN 36.173357 AND 44.024422 AND longitude BETWEEN -10.137019 AND 1.736138
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND vertical_rate IS NOT NULL
GROUP BY 1, 2
"""


def state_feed_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the relaying feed agrees with the tracking service, is stale or differs, per hour."""
    return ops.feed_agreement(messages(read_table(spark, folder, "relay_feed")), states(spark, folder))


STATE_FEED_AGREEMENT_SQL = f"""WITH {parse_cte("SELECT DISTINCT line_id, sent_at, value FROM relay_feed")},
g AS (SELECT *, to_timestamp(floor(epoch(sent_at) / 10) * 10)::TIMESTAMP AS poll FROM p WHERE NOT malformed AND usable),
s AS (SELECT DISTINCT callsign, snapshot_time::TIMESTAMP AS polled, {{'a': origin_country, 'b': longitude, 'c': latitude,
             'd': velocity, 'e': vertical_rate}} AS content FROM state_vectors WHERE callsign IS NOT NULL),
c AS (SELECT line_id, any_value(poll) AS poll,
             CASE WHEN NOT coalesce(bool_or(polled = poll), false) THEN 'unmatched'
                  WHEN bool_or(polled = poll AND same) THEN 'agreeing'
                  WHEN bool_or(polled < poll AND same) THEN 'stale' ELSE 'disagreeing' END AS kind
      FROM (SELECT line_id, poll, polled, content IS NOT DISTINCT FROM {{'a': country, 'b': longitude, 'c': latitude,
                   'd': velocity, 'e': vertical_rate}} AS same FROM g LEFT JOIN s USING (callsign)) GROUP BY line_id)
SELECT date_trunc('hour', poll) AS hour, count(*) AS messages, count(*) FILTER (kind = 'agreeing') AS agreeing,
       count(*) FILTER (kind = 'stale') AS stale, count(*) FILTER (kind = 'disagreeing') AS disagreeing,
       count(*) FILTER (kind = 'unmatched') AS unmatched
FROM c GROUP BY 1
"""


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of airborne aircraft closer than 5 nautical miles, and how often
    they also lacked 1,000 feet of vertical separation."""
    return encounters.close_encounters(ops.dedupe_states(states(spark, folder)))


_KM_SQL = """2 * 6371.0 * asin(sqrt(power(sin(radians({b}latitude - {a}latitude) / 2), 2)
  + cos(radians({a}latitude)) * cos(radians({b}latitude)) * power(sin(radians({b}longitude - {a}longitude) / 2), 2)))"""

CLOSE_ENCOUNTERS_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_time, icao24, latitude, longitude, baro_altitude FROM state_vectors
           WHERE NOT on_ground AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT a.icao24 AS a, b.icao24 AS b, a.snapshot_time AS t, {_KM_SQL.format(a="a.", b="b.")} AS km,
             abs(a.baro_altitude - b.baro_altitude) < 304.8 AS conflict
      FROM s a JOIN s b ON a.snapshot_time = b.snapshot_time AND a.icao24 < b.icao24)
SELECT a AS icao24_a, b AS icao24_b, min(t) AS first_close, max(t) AS last_close, count(*) AS polls,
       min(km) AS min_distance_km, count(*) FILTER (WHERE conflict) AS conflicts
FROM p WHERE km < 9.26 GROUP BY a, b
"""


def tracked_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's flights with take-off, landing, distance and top altitude."""
    return runs.tracked_flights(ops.dedupe_states(states(spark, folder)))


TRACKED_FLIGHTS_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_time AS t, icao24, on_ground, callsign, latitude, longitude, baro_altitude FROM state_vectors),
n AS (SELECT *, lag(on_ground) OVER w AS before, lag(t) OVER w AS t0, lead(on_ground) OVER w AS after, lead(t) OVER w AS t1
      FROM s WINDOW w AS (PARTITION BY icao24 ORDER BY t)),
f AS (SELECT *, sum(CASE WHEN NOT before AND t - t0 <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY icao24 ORDER BY t) AS flight FROM n WHERE NOT on_ground),
d AS (SELECT icao24, flight, sum({_KM_SQL.format(a="p.", b="")}) AS km
      FROM (SELECT *, lag(struct_pack(latitude, longitude)) OVER (PARTITION BY icao24, flight ORDER BY t) AS p
            FROM f WHERE latitude IS NOT NULL AND longitude IS NOT NULL) GROUP BY ALL)
SELECT icao24, min(t) AS started, max(t) AS ended, count(*) AS states,
       coalesce(bool_or(before AND t - t0 <= INTERVAL 30 MINUTE), false) AS took_off,
       coalesce(bool_or(after AND t1 - t <= INTERVAL 30 MINUTE), false) AS landed,
       arg_max(callsign, t) FILTER (WHERE trim(callsign) <> '') AS callsign,
       coalesce(any_value(km), 0) AS distance_km, max(baro_altitude) AS max_altitude
FROM f LEFT JOIN d USING (icao24, flight) GROUP BY icao24, flight
"""
