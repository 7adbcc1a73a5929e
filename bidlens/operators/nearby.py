"""Stored replies near the cells of events, found without comparing every reply with every cell.

Both sides are placed in bins: a bin is one row of geohash cells high and, at any latitude, at least
as wide as the search distance.  A reply within reach of a cell's centre then lies in the centre's bin
or one next to it.  Rows of bins near a pole have few bins, down to one that holds every longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.geohash import cell_centre, cell_name, cell_position
from bidlens.functions.parsing import parse_double
from bidlens.operators.lookups import broadcast_if_small

EARTH_RADIUS = 6_371_000.0
ROWS = 1 << 15
ROW_HEIGHT = 180 / ROWS
MAX_DISTANCE = EARTH_RADIUS * math.radians(ROW_HEIGHT)  # beyond it, further rows would be within reach


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    h = F.pow(F.sin((other_lat - lat) / 2), 2) \
        + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def _bins_in_row(row: Column, distance: float) -> Column:
    """How many bins a row has: each spans the longitudes that ``distance`` can reach from it."""
    furthest = F.greatest(F.abs((row - 1) * ROW_HEIGHT - 90), F.abs((row + 2) * ROW_HEIGHT - 90))
    width = math.sin(distance / 2 / EARTH_RADIUS) * (1 + 1e-6) / F.cos(F.radians(F.least(furthest, F.lit(90.0))))
    return F.when(width < 1, F.greatest(F.floor(math.pi / F.asin(F.least(width, F.lit(1.0)))), F.lit(1))).otherwise(F.lit(1))


def _bin(lon: Column, bins: Column) -> Column:
    return F.floor((lon + 180) / 360 * bins) % bins


def nearby_replies(log: DataFrame, replies: DataFrame, distance: float = 500.0) -> DataFrame:
    """``(geohash, reply_id, distance_m)`` of replies within ``distance`` of the centre of a cell that
    holds an event.  Replies without a usable point take no part, whatever their body says."""
    if not 0 < distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be above 0 and at most {MAX_DISTANCE:.0f} m")
    cells = log.select(cell_position(parse_double(F.col("lat")), parse_double(F.col("long"))).alias("cell")) \
        .where("cell is not null").select("cell.x", "cell.y").distinct()
    lat, lon = cell_centre(F.col("x"), F.col("y"))
    reach = cells.select(cell_name(F.col("x"), F.col("y")).alias("geohash"), lat.alias("cell_lat"), lon.alias("cell_lon"),
                         F.explode(F.sequence(F.greatest(F.col("y") - 1, F.lit(0)), F.least(F.col("y") + 1, F.lit(ROWS - 1))))
                         .alias("row")).withColumn("bins", _bins_in_row(F.col("row"), distance))
    own = _bin(F.col("cell_lon"), F.col("bins"))
    around = F.array_distinct(F.array(*((own + F.col("bins") + k) % F.col("bins") for k in (-1, 0, 1))))
    reach = reach.select("geohash", "cell_lat", "cell_lon", "row", F.explode(around).alias("bin"))
    points = replies.select("reply_id", parse_double(F.col("lat")).alias("lat"), parse_double(F.col("long")).alias("lon")) \
        .withColumn("row", cell_position(F.col("lat"), F.col("lon"))["y"]).where("row is not null") \
        .withColumn("bin", _bin(F.col("lon"), _bins_in_row(F.col("row"), distance)))
    found = points.join(broadcast_if_small(reach), ["row", "bin"]).select(
        "geohash", "reply_id", distance_m(F.col("cell_lat"), F.col("cell_lon"), F.col("lat"), F.col("lon")).alias("distance_m"))
    return found.where(F.col("distance_m") <= distance)
