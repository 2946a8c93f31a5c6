"""Operators over typed aircraft states from the tracking service.

A state is identified by ``(snapshot_time, icao24)``; polls stored twice
are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.feed import encode_record, in_rectangle, usable_callsign, vertical_state
from streamlens.operators.feed import transition_label
from streamlens.operators.ordering import last_by, previous_in_key
from streamlens.operators.windows import hour_of

STATE_KEY = ["snapshot_time", "icao24"]
CURRENT_STATE_COLUMNS = ["icao24", "snapshot_time", "callsign", "origin_country", "longitude",
                         "latitude", "on_ground", "velocity", "vertical_rate"]


def dedupe_states(states: DataFrame, forget_after: str | None = None) -> DataFrame:
    """One row per (snapshot_time, icao24), all columns unchanged.

    On a stream the exact form keeps every key in state forever.  With
    ``forget_after`` (for example ``"10 minutes"``) a key is kept only until
    the watermark on ``snapshot_time`` passes it, which bounds the state but
    lets a copy stored later than that through again.
    """
    if forget_after is None:
        return states.dropDuplicates(STATE_KEY)
    return (states.withWatermark("snapshot_time", forget_after)
            .dropDuplicatesWithinWatermark(STATE_KEY))


def current_states(states: DataFrame) -> DataFrame:
    """Latest state per aircraft (largest snapshot_time)."""
    cols = [c for c in CURRENT_STATE_COLUMNS if c != "icao24"]
    return last_by(states, "icao24", ["snapshot_time"], cols).select(*CURRENT_STATE_COLUMNS)


def merge_current_states(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert rule: per aircraft keep the newest poll, so late polls never win."""
    rows = batch.select(*CURRENT_STATE_COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    return current_states(rows)


def aircraft_ground_transitions(states: DataFrame, segment_seconds: int = 600) -> DataFrame:
    """``icao24, snapshot_time, transition, callsign, origin_country`` for
    every state whose on-ground flag differs from the aircraft's previous
    state."""
    s = dedupe_states(states).select("icao24", "snapshot_time", "on_ground", "callsign",
                                     "origin_country")
    with_prev = previous_in_key(s, "icao24", "snapshot_time", [], ["on_ground"],
                                segment_seconds=segment_seconds)
    return (with_prev.where(F.col("prev_on_ground") != F.col("on_ground"))
            .select("icao24", "snapshot_time",
                    transition_label("prev_on_ground", "on_ground").alias("transition"),
                    "callsign", "origin_country"))


def aircraft_by_country_window(states: DataFrame, size: str = "10 seconds",
                               slide: str = "5 seconds") -> DataFrame:
    """Distinct aircraft, airborne and grounded, per country and window."""
    w = F.window("snapshot_time", size, slide).alias("w")
    return (states.groupBy(w, "origin_country").agg(
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(~F.col("on_ground"), F.col("icao24"))).alias("airborne"),
        F.count_distinct(F.when(F.col("on_ground"), F.col("icao24"))).alias("grounded"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "origin_country", "aircraft", "airborne", "grounded"))


def regional_states(states: DataFrame, **bounds: float) -> DataFrame:
    """Distinct states positioned inside the rectangle."""
    return dedupe_states(states).where(in_rectangle("latitude", "longitude", **bounds))


def encode_feed_lines(states: DataFrame) -> DataFrame:
    """``value``: the feed's six-key JSON object per state, nulls written."""
    return states.select(encode_record(
        callsign=F.col("callsign"), country=F.col("origin_country"),
        longitude=F.col("longitude"), latitude=F.col("latitude"),
        velocity=F.col("velocity"), vertical_rate=F.col("vertical_rate")).alias("value"))


def regional_vertical_states(states: DataFrame, **bounds: float) -> DataFrame:
    """``snapshot_time, vertical_state, aircraft`` inside the rectangle."""
    s = regional_states(states, **bounds).where(F.col("vertical_rate").isNotNull())
    return (s.groupBy("snapshot_time", vertical_state("vertical_rate").alias("vertical_state"))
            .agg(F.count(F.lit(1)).alias("aircraft")))


def feed_agreement(msgs: DataFrame, states: DataFrame, poll_seconds: int = 10) -> DataFrame:
    """Per hour, how a relaying feed's messages compare with the states they came from.

    ``hour, messages, agreeing, stale, disagreeing, unmatched``: a message
    belongs to the poll at or before its sending.  It agrees when a state of its
    callsign at that poll has the same content, is stale when only an earlier
    state has, and is unmatched without any state at that poll.
    """
    content = ["country", "longitude", "latitude", "velocity", "vertical_rate"]
    # Contents are compared by digest, in which null equals null and -0.0 equals 0.0.
    digest = F.md5(F.to_json(F.struct("country", *[(F.col(c) + 0.0).alias(c) for c in content[1:]])))
    poll = F.timestamp_seconds(F.floor(F.unix_micros("sent_at") / (poll_seconds * 1_000_000)) * poll_seconds)
    sent = (msgs.where(~F.col("malformed") & usable_callsign("callsign"))
            .select("callsign", poll.alias("poll"), digest.alias("content"))
            .groupBy("callsign", "poll", "content").agg(F.count("*").alias("n")))
    known = (states.where(usable_callsign("callsign")).withColumnRenamed("origin_country", "country")
             .select("callsign", F.col("snapshot_time").alias("poll"), digest.alias("content")))
    polled = known.select("callsign", "poll").distinct().withColumn("matched", F.lit(True))
    same = known.distinct().withColumn("same", F.lit(True))
    first = known.groupBy("callsign", "content").agg(F.min("poll").alias("first"))
    found = (sent.join(polled, ["callsign", "poll"], "left").join(same, ["callsign", "poll", "content"], "left")
             .join(first, ["callsign", "content"], "left"))
    kind = (F.when(F.col("matched").isNull(), "unmatched").when(F.col("same"), "agreeing")
            .when(F.col("first") < F.col("poll"), "stale").otherwise("disagreeing"))
    total = lambda name: F.sum(F.when(F.col("kind") == name, F.col("n")).otherwise(0)).alias(name)
    return (found.withColumn("kind", kind).groupBy(hour_of("poll").alias("hour"))
            .agg(F.sum("n").alias("messages"), *map(total, ["agreeing", "stale", "disagreeing", "unmatched"])))
