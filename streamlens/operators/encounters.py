"""Aircraft that come close to each other: a spatial join over grid cells.

Positions become points in space, cut into cubes as wide as the distance asked
for.  Two aircraft within that distance stand in the same cube or in cubes that
touch, wherever they are: the 180th meridian and the poles are ordinary places.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.runs import EARTH_RADIUS_KM, great_circle_km

# Cube numbers in each direction stay below this.
_CELLS = 1 << 20


def close_encounters(states: DataFrame, distance_km: float = 9.26, altitude_m: float = 304.8) -> DataFrame:
    """Pairs of airborne aircraft that were closer than ``distance_km`` at a poll.

    ``states`` has one row per ``snapshot_time`` and ``icao24``.  Returns
    ``icao24_a, icao24_b, first_close, last_close, polls, min_distance_km`` and
    ``conflicts``, the polls at which they were also less than ``altitude_m``
    apart in height.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = sum(((F.floor(axis * EARTH_RADIUS_KM / distance_km) + _CELLS // 2) * F.lit(_CELLS ** i) for i, axis in enumerate(axes)), F.lit(0))
    flying = (states.where("not on_ground and latitude is not null and longitude is not null")
              .select("snapshot_time", "icao24", "latitude", "longitude", "baro_altitude", cube.cast("bigint").alias("cube")))
    # Half of the touching cubes are enough: the other half sees the pair from the other side.
    steps = [sum(step * _CELLS ** i for i, step in enumerate(x)) for x in product((-1, 0, 1), repeat=3)]
    reach = F.explode(F.array(*[F.lit(step).cast("bigint") for step in steps if step >= 0])).alias("step")
    other = (flying.select("*", reach).withColumn("cube", F.col("cube") + F.col("step"))
             .select("snapshot_time", "cube", "step", *[F.col(c).alias(f"other_{c}") for c in ("icao24", "latitude", "longitude", "baro_altitude")]))
    apart = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    pairs = (flying.join(other, ["snapshot_time", "cube"])
             .where("icao24 != other_icao24 and (step != 0 or icao24 < other_icao24)")
             .withColumn("distance", apart).where(F.col("distance") < distance_km))
    conflict = F.abs(F.col("baro_altitude") - F.col("other_baro_altitude")) < altitude_m
    return pairs.groupBy(F.least("icao24", "other_icao24").alias("icao24_a"), F.greatest("icao24", "other_icao24").alias("icao24_b")).agg(
        F.min("snapshot_time").alias("first_close"), F.max("snapshot_time").alias("last_close"), F.count("*").alias("polls"),
        F.min("distance").alias("min_distance_km"), F.count_if(conflict).alias("conflicts"))
