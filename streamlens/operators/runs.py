"""Runs: longest stretches of successive observations of one key and one kind.

A busy key's observations are first gathered into partial runs per time
segment, by as many tasks as there are segments.  Only the few partial runs of
a key then meet in one place, where neighbours of the same kind are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordering import last_by

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two positions in degrees on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def within(earlier: Column, later: Column, seconds: int) -> Column:
    """Whether two times lie ``seconds`` or less apart (null counts as no)."""
    return F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) <= seconds * 1_000_000, F.lit(False))


def join_parts(parts: DataFrame, key: str, kind: str, gap_seconds: int, order: list[str]) -> DataFrame:
    """Number the runs that partial runs make up.

    ``parts`` has ``key``, the boolean ``kind``, ``first_at`` and ``last_at``,
    and is ordered by ``order``.  A part continues the one before if both are
    of one kind and no more than ``gap_seconds`` apart.  Adds ``run``, and
    ``from_other`` and ``to_other``: the time of the neighbouring part's near
    end if it is of the other kind and no further away, else null.
    """
    by_key = Window.partitionBy(key).orderBy(*order)
    near = lambda a, b: within(a, b, gap_seconds)
    before, after = F.lag("last_at").over(by_key), F.lead("first_at").over(by_key)
    same_before, same_after = (F.coalesce(f(kind).over(by_key) == F.col(kind), F.lit(False)) for f in (F.lag, F.lead))
    marked = (parts.withColumn("_continues", same_before & near(before, F.col("first_at")))
              .withColumn("from_other", F.when(~same_before & near(before, F.col("first_at")), before))
              .withColumn("to_other", F.when(~same_after & near(F.col("last_at"), after), after)))
    return marked.withColumn("run", F.sum((~F.col("_continues")).cast("long")).over(by_key)).drop("_continues")


def tracked_flights(states: DataFrame, gap_seconds: int = 1800, segment_seconds: int = 21600) -> DataFrame:
    """Flights of each aircraft: runs of airborne states without a long gap.

    ``states`` has one row per ``snapshot_time`` and ``icao24``.  Returns
    ``icao24, started, ended, states, took_off, landed, callsign, distance_km,
    max_altitude``; the callsign is the last usable one, and states without a
    position are skipped in the distance.
    """
    at = F.col("snapshot_time")
    usable = F.trim("callsign") != ""
    position = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    segment = F.floor(F.unix_micros(at) / (segment_seconds * 1_000_000))
    rows = states.select("icao24", "snapshot_time", "on_ground", "baro_altitude", segment.alias("segment"),
                         F.when(usable, F.col("callsign")).alias("callsign"), position.alias("position"))
    in_segment = Window.partitionBy("icao24", "segment").orderBy("snapshot_time")
    joined = (F.lag("on_ground").over(in_segment) == F.col("on_ground")) & within(F.lag(at).over(in_segment), at, gap_seconds)
    rows = rows.withColumn("_new", (~F.coalesce(joined, F.lit(False))).cast("int"))
    rows = rows.withColumn("_part", F.sum("_new").over(in_segment))

    def hop(previous: Column, position: Column) -> Column:
        return F.coalesce(great_circle_km(previous["latitude"], previous["longitude"], position["latitude"], position["longitude"]), F.lit(0.0))

    def last_position(column: str, window) -> Column:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    in_part = Window.partitionBy("icao24", "segment", "_part").orderBy("snapshot_time")
    rows = rows.withColumn("_hop", hop(last_position("position", in_part), F.col("position")))
    located = F.when(F.col("position").isNotNull(), at)
    parts = rows.groupBy("icao24", "segment", "_part").agg(
        F.first("on_ground").alias("on_ground"), F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count("*").alias("states"),
        F.min_by("position", located).alias("first_position"), F.max_by("position", located).alias("last_position"),
        F.sum("_hop").alias("distance"), F.max("baro_altitude").alias("max_altitude"),
        F.max_by("callsign", F.when(F.col("callsign").isNotNull(), at)).alias("callsign"))
    joined = join_parts(parts, "icao24", "on_ground", gap_seconds, ["first_at"]).where("not on_ground")
    in_run = Window.partitionBy("icao24", "run").orderBy("first_at")
    joined = joined.withColumn("distance", F.col("distance") + hop(last_position("last_position", in_run), F.col("first_position")))
    return joined.groupBy("icao24", "run").agg(
        F.min("first_at").alias("started"), F.max("last_at").alias("ended"), F.sum("states").alias("states"),
        F.max(F.col("from_other").isNotNull()).alias("took_off"), F.max(F.col("to_other").isNotNull()).alias("landed"),
        F.max_by("callsign", F.when(F.col("callsign").isNotNull(), F.col("first_at"))).alias("callsign"),
        F.sum("distance").alias("distance_km"), F.max("max_altitude").alias("max_altitude")).drop("run")


def visits(reports: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits to a region, open ones included, from partial runs per hour.

    ``reports`` has ``icao24, hour, seen, parts``; of each aircraft and hour
    the report that has seen the most messages counts.  Returns ``partition,
    offset`` of the first message, ``icao24, entered_at, last_inside,
    left_at`` (null while the visit is open or when contact was lost) and
    ``messages``.
    """
    latest = last_by(reports, ["icao24", "hour"], ["seen"], ["parts"])
    parts = latest.select("icao24", F.explode("parts").alias("part")).select("icao24", "part.*")
    for column in ("first_at", "last_at"):
        parts = parts.withColumn(column, F.timestamp_micros(column))
    order = ["first_at", "partition", "offset"]
    found = join_parts(parts, "icao24", "inside", gap_seconds, order).where("inside")
    return found.groupBy("icao24", "run").agg(
        F.min(F.struct(*order)).alias("first"), F.max("last_at").alias("last_inside"), F.max("to_other").alias("left_at"),
        F.sum("messages").alias("messages")).select(
        "first.partition", "first.offset", "icao24", F.col("first.first_at").alias("entered_at"), "last_inside", "left_at", "messages")
