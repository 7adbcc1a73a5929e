"""Geohash cells, business areas and the area table.

Events are placed in six-character geohash cells computed from their text
coordinates (bad text reads as 0.0; NaN or out-of-range points have no cell).  The
area table maps a cell to an ordered list of business-area names.

Reports that only need per-cell facts aggregate the log by cell first, so the join
with the area table sees one row per cell (or per user and cell) instead of one per
event, and the cell with the most events never meets the join as a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.funnel import FUNNEL_INPUTS, funnel_aggregates, merge_funnel_aggregates
from bidlens.functions.geohash import geohash6, geohash6_text
from bidlens.functions.parsing import parse_double
from bidlens.functions.replies import business_area_names
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import broadcast_if_small
from bidlens.operators.replies import parsed_replies


def event_geo_cells(log: DataFrame) -> DataFrame:
    return log.select("sessionid", geohash6_text(F.col("lat"), F.col("long")).alias("geohash"))


def event_business_areas(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Each event with its cell and that cell's stored areas (null when unknown)."""
    cells = event_geo_cells(log)
    table = broadcast_if_small(area_cells.select(F.col("geohash").alias("_cell"), "areas"))
    return cells.join(table, F.col("geohash") == F.col("_cell"), "left") \
        .select("sessionid", "geohash", "areas")


def _cell_areas(area_cells: DataFrame) -> DataFrame:
    return area_cells.select(F.col("geohash").alias("_cell"), "areas")


def unresolved_geo_cells(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Cells of events that the area table does not know, with their event counts."""
    counts = event_geo_cells(log).where(F.col("geohash").isNotNull()) \
        .groupBy("geohash").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(area_cells.select("geohash"), "geohash", "left_anti")


def area_cell_coverage(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Per province: events, events with a cell, and events whose cell has areas."""
    per_cell = log.select("provincename", geohash6_text(F.col("lat"), F.col("long")).alias("g")) \
        .groupBy("provincename", "g").agg(F.count(F.lit(1)).alias("n"))
    joined = per_cell.join(_cell_areas(area_cells), F.col("g") == F.col("_cell"), "left")
    known = F.coalesce(F.size("areas") > 0, F.lit(False))
    return joined.groupBy("provincename").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.when(F.col("g").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("located"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).cast("bigint").alias("resolved"))


def business_area_funnel(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """The nine funnel metrics per business area; an event counts once under each
    distinct area of its cell, and under a null area when its cell has none."""
    per_cell = log.select(geohash6_text(F.col("lat"), F.col("long")).alias("g"), *FUNNEL_INPUTS) \
        .groupBy("g").agg(*funnel_aggregates())
    joined = per_cell.join(_cell_areas(area_cells), F.col("g") == F.col("_cell"), "left")
    distinct_areas = F.array_distinct(F.col("areas"))
    areas = F.when(F.size(distinct_areas) > 0, distinct_areas) \
        .otherwise(F.array(F.lit(None).cast("string")))
    return joined.select(F.explode(areas).alias("businessarea"), "*") \
        .groupBy("businessarea").agg(*merge_funnel_aggregates())


def business_area_tags(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Area tags ``(user_id, tag, weight)``: each area of an event's cell counts 1 for
    the event's user."""
    events = identified_events(log).where(F.col("user_id").isNotNull())
    per_cell = events.select("user_id", geohash6_text(F.col("lat"), F.col("long")).alias("g")) \
        .where(F.col("g").isNotNull()).groupBy("user_id", "g").agg(F.count(F.lit(1)).alias("n"))
    joined = per_cell.join(_cell_areas(area_cells), F.col("g") == F.col("_cell"), "inner")
    return joined.select("user_id", F.explode("areas").alias("tag"), "n") \
        .groupBy("user_id", "tag").agg(F.sum("n").cast("bigint").alias("weight"))


def refresh_area_table(log: DataFrame, area_cells: DataFrame, replies: DataFrame) -> DataFrame:
    """The area table plus every log cell it lacks that a stored reply resolves.

    A reply resolves the cell its own point lies in when it names at least one area;
    among several, the one with the smallest parsed (lat, long, areas) wins.  Known
    cells are never changed, so refreshing the result again adds nothing.
    """
    wanted = event_geo_cells(log).where(F.col("geohash").isNotNull()) \
        .select("geohash").distinct() \
        .join(area_cells.select("geohash"), "geohash", "left_anti")
    parsed = parsed_replies(replies)
    areas = F.when(F.col("status") != 0, business_area_names(F.col("_reply")))
    # A filter on the areas would parse each reply again; the minimum skips null answers instead.
    answers = parsed.select(parse_double(F.col("lat")).alias("plat"),
                            parse_double(F.col("long")).alias("plon"), areas.alias("areas")) \
        .select(geohash6(F.col("plat"), F.col("plon")).alias("geohash"),
                F.when(F.size("areas") > 0, F.struct("plat", "plon", "areas")).alias("answer")) \
        .where(F.col("geohash").isNotNull())
    best = answers.join(wanted, "geohash", "left_semi") \
        .groupBy("geohash").agg(F.min("answer").alias("answer")).where(F.col("answer").isNotNull())
    added = best.select("geohash", F.col("answer.areas").alias("areas"))
    return area_cells.select("geohash", "areas").unionByName(added)
