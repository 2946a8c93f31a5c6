"""Operators over the flight feed (one JSON object per line).

:func:`parse_feed` turns raw lines into typed messages; the rest take its
output.  "Usable" callsigns are non-null and not all spaces, compared with
their padding.  Counting operators use partial (map-side) aggregation or
distinct counts planned in two phases, so the hot country never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.feed import (
    FEED_FIELDS,
    feed_fields,
    feed_json,
    feed_reject_reason,
    in_rectangle,
    usable_callsign,
    vertical_state,
)
from streamlens.operators.ordering import first_by, last_by, previous_in_key, running_max_before
from streamlens.operators.ranking import top_n
from streamlens.operators.windows import hour_of, window_counts

FIELDS = [name for name, _ in FEED_FIELDS]
MESSAGE_COLUMNS = ["line_id", "sent_at", *FIELDS]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``line_id`` (redelivered rows are identical copies).

    Grouping by the id alone also keeps filters on parsed fields behind this
    step; ahead of it they would parse every line a second time.
    """
    return feed.dropDuplicates(["line_id"])


def parse_feed(feed: DataFrame, keep: tuple[str, ...] = ("line_id", "sent_at"),
               value_col: str = "value", fields: tuple[str, ...] = tuple(FIELDS)) -> DataFrame:
    """``keep`` columns plus the seven typed fields and the flags
    ``is_object``, ``bad_field`` and ``malformed`` (see
    :func:`streamlens.functions.feed.parse_feed_line`)."""
    raw = feed.select(*keep, F.col(value_col).alias("_line"), feed_json(value_col, fields).alias("_raw"))
    parsed = raw.select(*keep, feed_fields(F.col("_raw"), "_line", fields).alias("_m"))
    return parsed.select(*keep, "_m.*")


def messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Distinct feed lines as typed messages, with ``columns`` only if given.

    Copies are dropped before parsing, so that each line is parsed once and
    by as many tasks as the shuffle has partitions.
    """
    lines = distinct_messages(feed)
    if not columns:
        return parse_feed(lines)
    # Whether a line is malformed depends on all of its fields.
    fields = FIELDS if {"malformed", "bad_field"} & set(columns) else [c for c in columns if c in FIELDS]
    return parse_feed(lines, fields=tuple(fields)).select("line_id", *columns)


def ingest_view(msgs: DataFrame) -> DataFrame:
    """Typed message table with its validity flag."""
    return msgs.select(*MESSAGE_COLUMNS, "malformed")


def rejects(msgs_with_value: DataFrame) -> DataFrame:
    """Malformed lines with their raw text and why they were rejected."""
    return (msgs_with_value.where("malformed")
            .select("line_id", "sent_at", "value",
                    feed_reject_reason(F.struct("is_object", "bad_field")).alias("reason")))


def clean_messages(msgs: DataFrame) -> DataFrame:
    """Well-formed messages with a usable callsign and both coordinates."""
    keep = (~F.col("malformed") & usable_callsign("callsign")
            & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return msgs.where(keep).select(*MESSAGE_COLUMNS)


def in_region(msgs: DataFrame, **bounds: float) -> DataFrame:
    """Messages (malformed or not) positioned inside the rectangle."""
    return (msgs.where(in_rectangle("latitude", "longitude", **bounds))
            .select("line_id", "sent_at", "callsign", "country", "longitude", "latitude"))


def messages_by_country(msgs: DataFrame) -> DataFrame:
    """``country, count``: messages per origin country (null is a group)."""
    return msgs.groupBy("country").count()


def sort_by_country(counts: DataFrame) -> DataFrame:
    """Ascending binary order of country, null first."""
    return counts.orderBy(F.col("country").asc_nulls_first())


def busiest_countries(counts: DataFrame, n: int = 20) -> DataFrame:
    """``rank, country, count``: the ``n`` countries with most messages."""
    return top_n(counts.where(F.col("country").isNotNull()), "country", n)


def flight_messages(msgs: DataFrame) -> DataFrame:
    """Messages that are one JSON object and carry a usable callsign."""
    return msgs.where(F.col("is_object") & usable_callsign("callsign"))


def flights_by_country(msgs: DataFrame) -> DataFrame:
    """``country, flights``: distinct usable callsigns per origin country.

    Written as deduplication then count, which a stream can run in complete
    mode and a batch plan aggregates partially on (country, callsign).
    """
    pairs = flight_messages(msgs).select("country", "callsign").dropDuplicates()
    return pairs.groupBy("country").agg(F.count(F.lit(1)).alias("flights"))


def flights_by_country_window(msgs: DataFrame, size: str = "10 seconds",
                              slide: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, country, flights`` per sliding window."""
    f = flight_messages(msgs)
    return (f.groupBy(F.window("sent_at", size, slide).alias("w"), "country")
            .agg(F.count_distinct("callsign").alias("flights"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "country", "flights"))


def finalised_flights_by_window(msgs: DataFrame, size: str = "10 seconds",
                                slide: str = "5 seconds",
                                delay: str = "1 second") -> DataFrame:
    """Distinct flights per country and window for append mode: each window
    is emitted once the watermark passes its end and late messages are
    dropped.  Deduplication feeds a count, the streaming form of a distinct
    count; a window's flights are forgotten when the watermark passes it."""
    f = (flight_messages(msgs).withWatermark("sent_at", delay)
         .select(F.window("sent_at", size, slide).alias("w"), "country", "callsign"))
    pairs = f.dropDuplicates(["w", "country", "callsign"])
    return (pairs.groupBy("w", "country").agg(F.count(F.lit(1)).alias("flights"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "country", "flights"))


def country_window_counts(msgs: DataFrame, size: str = "10 seconds",
                          slide: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, country, messages`` per sliding window."""
    return window_counts(msgs, "sent_at", ["country"], size, slide, count_name="messages")


def with_vertical_state(msgs: DataFrame, rate_col: str = "vertical_rate") -> DataFrame:
    """Messages with a non-null rate and their climb state (-1, 0, 1)."""
    return (msgs.where(F.col(rate_col).isNotNull())
            .withColumn("vertical_state", vertical_state(rate_col)))


def vertical_state_report(msgs: DataFrame) -> DataFrame:
    """``vertical_state, count``: messages per climb state."""
    return with_vertical_state(msgs).groupBy("vertical_state").count()


def vertical_state_by_country(msgs: DataFrame) -> DataFrame:
    """``country, vertical_state, messages``."""
    return (with_vertical_state(msgs).groupBy("country", "vertical_state")
            .agg(F.count(F.lit(1)).alias("messages")))


CURRENT_COLUMNS = ["callsign", "line_id", "sent_at", "country", "longitude", "latitude",
                   "velocity", "vertical_rate", "on_ground"]


def current_flights(msgs: DataFrame) -> DataFrame:
    """One row per usable callsign: its message with the latest ``sent_at``,
    ties to the larger ``line_id``."""
    cols = [c for c in CURRENT_COLUMNS if c != "callsign"]
    return last_by(flight_messages(msgs), "callsign", ["sent_at", "line_id"], cols)


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert rule for the current-flight table: keep, per callsign, the row
    with the latest (sent_at, line_id), so late messages never win."""
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in CURRENT_COLUMNS if c != "callsign"]
    return last_by(rows, "callsign", ["sent_at", "line_id"], cols).select(*CURRENT_COLUMNS)


def vertical_state_per_flight(current: DataFrame) -> DataFrame:
    """``vertical_state, flights`` from each flight's latest message."""
    return (with_vertical_state(current).groupBy("vertical_state")
            .agg(F.count(F.lit(1)).alias("flights")))


def new_flights(msgs: DataFrame) -> DataFrame:
    """``callsign, first_seen, line_id, country``: each flight's first
    message (earliest ``sent_at``, smaller ``line_id`` on ties)."""
    first = first_by(flight_messages(msgs), "callsign", ["sent_at", "line_id"],
                     ["sent_at", "line_id", "country"])
    return first.select("callsign", F.col("sent_at").alias("first_seen"), "line_id", "country")


def first_sightings_bounded(msgs: DataFrame, forget_after: str = "30 minutes") -> DataFrame:
    """Streaming first sightings with bounded state: a callsign is reported
    when first seen and its key is kept only until the watermark (latest
    send time minus ``forget_after``) passes it, after which a returning
    callsign is reported again.  Expired keys are evicted at the end of the
    micro-batch in which the watermark passes them, so a return is
    recognised from the following batch on.  Use :func:`new_flights` with a
    durable table when every callsign must be reported exactly once forever."""
    f = flight_messages(msgs).select("callsign", "sent_at", "line_id", "country")
    return (f.withWatermark("sent_at", forget_after)
            .dropDuplicatesWithinWatermark(["callsign"])
            .select("callsign", F.col("sent_at").alias("first_seen"), "line_id", "country"))


def flight_reappearances(msgs: DataFrame, forget_after_minutes: int = 30,
                         segment_seconds: int = 600) -> DataFrame:
    """Each flight's first message and every message sent more than
    ``forget_after_minutes`` after the flight's previous one."""
    f = flight_messages(msgs).select("line_id", "callsign", "sent_at", "country")
    with_prev = previous_in_key(f, "callsign", "sent_at", ["line_id"], ["sent_at"],
                                segment_seconds=segment_seconds)
    gap = F.col("sent_at") > F.col("prev_sent_at") + F.expr(
        f"INTERVAL {forget_after_minutes} MINUTES")
    return (with_prev.where(F.col("prev_sent_at").isNull() | gap)
            .select("line_id", "callsign", "sent_at",
                    F.col("prev_sent_at").alias("previous_seen"), "country"))


EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Haversine distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def position_jumps(msgs: DataFrame, max_speed_ms: float = 340.0, resent_within: int = 60,
                   segment_seconds: int = 600) -> DataFrame:
    """Consecutive positioned records of one flight whose implied ground
    speed exceeds ``max_speed_ms`` (a position that teleports).

    Uses well-formed messages with a usable callsign and finite coordinates.
    The feed re-sends its snapshots, so an older position can arrive again a
    little later; a record whose content was sent at most ``resent_within``
    seconds before is such a copy and left out.  Records are ordered by
    ``sent_at``, then ``line_id``; a move within the same instant counts as
    infinitely fast (``implied_speed_ms`` null).
    """
    ok = (~F.col("malformed") & usable_callsign("callsign")
          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude"))
    f = msgs.where(ok).select("line_id", "callsign", "sent_at", "latitude", "longitude",
                              F.xxhash64(*FIELDS).alias("content"))
    f = previous_in_key(f, ["callsign", "content"], "sent_at", ["line_id"], ["sent_at"],
                        segment_seconds=segment_seconds)
    gap = F.unix_micros("sent_at") - F.unix_micros("prev_sent_at")
    f = f.where(gap.isNull() | (gap > resent_within * 1_000_000)).drop("content", "prev_sent_at")
    p = previous_in_key(f, "callsign", "sent_at", ["line_id"],
                        ["line_id", "sent_at", "latitude", "longitude"],
                        segment_seconds=segment_seconds)
    dist = great_circle_m(F.col("prev_latitude"), F.col("prev_longitude"),
                          F.col("latitude"), F.col("longitude"))
    secs = (F.unix_micros("sent_at") - F.unix_micros("prev_sent_at")) / F.lit(1e6)
    speed = F.when(secs > 0, dist / secs)
    jump = F.when(secs > 0, speed > max_speed_ms).otherwise(dist > 0)
    return (p.where(F.col("prev_line_id").isNotNull())
            .select("line_id", "callsign", "sent_at", F.col("prev_line_id").alias("previous_line_id"),
                    F.col("prev_sent_at").alias("previous_sent_at"),
                    dist.alias("distance_m"), speed.alias("implied_speed_ms"), jump.alias("_jump"))
            .where("_jump").drop("_jump"))


def hourly_traffic(msgs: DataFrame, resent_within: int = 20, segment_seconds: int = 600) -> DataFrame:
    """``country, hour, flights, messages, resent_share`` per origin country and hour.

    ``msgs`` has each message's line as ``value``.  A message is re-sent when
    the same line was sent at most ``resent_within`` seconds before it.
    """
    rows = msgs.where("is_object").select(
        "line_id", "sent_at", "country", F.md5("value").alias("text"),
        F.when(usable_callsign("callsign"), F.col("callsign")).alias("flight"))
    rows = previous_in_key(rows, "text", "sent_at", ["line_id"], ["sent_at"], segment_seconds=segment_seconds)
    gap = F.unix_micros("sent_at") - F.unix_micros("prev_sent_at")
    resent = F.coalesce(gap <= resent_within * 1_000_000, F.lit(False)).cast("int")
    # One row per flight first, so a busy country is counted by many tasks.
    flights = rows.groupBy("country", hour_of("sent_at").alias("hour"), "flight").agg(
        F.count("*").alias("n"), F.sum(resent).alias("resent"))
    return flights.groupBy("country", "hour").agg(
        F.count("flight").alias("flights"), F.sum("n").alias("messages"),
        (F.sum("resent") / F.sum("n")).alias("resent_share"))


def transition_label(prev: str, cur: str) -> F.Column:
    return (F.when(F.col(prev) & ~F.col(cur), F.lit("takeoff"))
            .when(~F.col(prev) & F.col(cur), F.lit("landing")))


def ground_transitions(msgs: DataFrame, segment_seconds: int = 600) -> DataFrame:
    """``line_id, callsign, sent_at, transition, country``: messages whose
    on-ground flag differs from the flight's previous well-formed message
    with a flag; true to false is a take-off, false to true a landing."""
    f = (msgs.where(~F.col("malformed") & usable_callsign("callsign")
                    & F.col("on_ground").isNotNull())
         .select("line_id", "callsign", "sent_at", "on_ground", "country"))
    with_prev = previous_in_key(f, "callsign", "sent_at", ["line_id"], ["on_ground"],
                                segment_seconds=segment_seconds)
    return (with_prev.where(F.col("prev_on_ground") != F.col("on_ground"))
            .select("line_id", "callsign", "sent_at",
                    transition_label("prev_on_ground", "on_ground").alias("transition"),
                    "country"))


def transitions_by_country_hour(transitions: DataFrame) -> DataFrame:
    """``country, hour, transition, transitions``."""
    return (transitions.groupBy("country", hour_of("sent_at").alias("hour"), "transition")
            .agg(F.count(F.lit(1)).alias("transitions")))


def flight_summaries(msgs: DataFrame) -> DataFrame:
    """Per usable callsign: messages, first/last sighting, distinct positions,
    top speed (NaN ignored) and distinct countries."""
    f = flight_messages(msgs)
    pos = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
                 F.struct("longitude", "latitude"))
    speed = F.when(~F.isnan("velocity"), F.col("velocity"))
    return f.groupBy("callsign").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
        F.count_distinct(pos).alias("positions"),
        F.max(speed).alias("max_velocity"),
        F.count_distinct("country").alias("countries"),
    )


def grid_density(msgs: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon, messages, flights`` per one-degree cell.

    Coordinates beyond the range of an int are no position and are left out.
    """
    ok = (F.col("is_object") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude"))
    cells = msgs.where(ok).select(
        F.floor("latitude").try_cast("int").alias("cell_lat"),
        F.floor("longitude").try_cast("int").alias("cell_lon"),
        F.when(usable_callsign("callsign"), F.col("callsign")).alias("flight"))
    cells = cells.where("cell_lat is not null and cell_lon is not null")
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("flight").alias("flights"))


def regional_flights_by_country(msgs: DataFrame, **bounds: float) -> DataFrame:
    """Distinct usable callsigns per country among messages in the rectangle."""
    inside = msgs.where(F.col("is_object") & in_rectangle("latitude", "longitude", **bounds))
    return flights_by_country(inside)


def canonical_records(msgs: DataFrame) -> DataFrame:
    """One row per distinct record content (nulls equal, NaN equal) with
    its number of copies and first/last send time."""
    return (msgs.where(~F.col("malformed")).groupBy(*FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")))


def distinct_values_with_count(feed: DataFrame) -> DataFrame:
    """``value, copies``: each distinct raw line and its distinct line ids."""
    return (feed.select("line_id", "value").distinct().groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies")))


def distinct_values(feed: DataFrame) -> DataFrame:
    """``value``: each distinct raw line once (an aggregate, so a stream can
    keep it in complete mode)."""
    return feed.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).select("value")


def flight_table(feed: DataFrame) -> DataFrame:
    """Distinct raw lines parsed into the six wire columns (declared schema,
    nothing inferred); deduplicating before parsing parses each text once."""
    parsed = parse_feed(distinct_values(feed), keep=())
    return parsed.select("country", "callsign", "longitude", "latitude",
                         "velocity", "vertical_rate")


def sample_messages(feed: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """``n`` distinct messages chosen by the smallest MD5 of
    ``'<seed>:<line_id>'``: repeatable, without replacement, all when fewer.

    The hash depends on the line id only, so just the distinct ids are
    shuffled and ranked (a per-task top-k); the ``n`` chosen ids, a set
    bounded by ``n``, are broadcast to fetch their lines.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_id").cast("string")))
    chosen = (feed.select("line_id").distinct().select("line_id", h.alias("_h"))
              .orderBy("_h").limit(n).select("line_id"))
    picked = feed.join(F.broadcast(chosen), "line_id", "left_semi")
    return distinct_messages(picked).select("line_id", "value")


def late_lines(lines: DataFrame, time_col: str, delay_ms: int = 1000,
               order_col: str = "line_id") -> DataFrame:
    """Lines whose time is more than ``delay_ms`` behind the highest time of
    all lines delivered before them, with that high mark and the lag.

    ``lines`` may hold identical redelivered copies of a line: a copy can
    only raise a line's high mark to the line's own time, which never makes
    it late, so copies are dropped from the (small) result instead of
    deduplicating the whole input first.
    """
    marked = running_max_before(lines.select(order_col, time_col), order_col, time_col)
    lag_us = F.unix_micros(F.col("high")) - F.unix_micros(F.col(time_col))
    return (marked.where(lag_us > F.lit(delay_ms * 1000))
            .select(order_col, time_col, "high",
                    F.floor(lag_us / F.lit(1000)).cast("long").alias("lag_ms"))
            .dropDuplicates([order_col]))
