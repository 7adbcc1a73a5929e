"""Reports over stored reverse-geocoding replies.

Each body is parsed once per reply.  A reply is successful when its status is not 0
(``response_area_report`` asks for status 1).  Points of interest (POIs) are the
elements of ``regeocode.pois``; a POI's area is its ``businessarea`` as text (an empty
array reads as ``[]``, JSON null or a missing field as null), and its type pieces are
the ``;``-separated parts of ``type`` after trailing ``;`` are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.replies import (business_area_names, parse_body, poi_area, poi_type,
                                       pois, status, type_pieces)

EMPTY_AREA = "[]"


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Adds ``_reply`` (VARIANT or null) and ``status`` (int) to each reply row."""
    return replies.withColumn("_reply", parse_body(F.col("body"))) \
        .withColumn("status", status(F.col("_reply")))


def poi_rows(replies: DataFrame, strict: bool = False) -> DataFrame:
    """One row per POI of each successful reply, in array order (``pos`` from 0)."""
    parsed = parsed_replies(replies)
    ok = (F.col("status") == 1) if strict else (F.col("status") != 0)
    exploded = parsed.where(ok).select("reply_id", F.posexplode(pois(F.col("_reply"))))
    return exploded.select("reply_id", F.col("pos").cast("int").alias("pos"),
                           poi_area(F.col("col")).alias("businessarea"),
                           poi_type(F.col("col")).alias("type"))


def poi_count_report(replies: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """POI counts by area (``kind='area'``, ``[]`` left out unless ``keep_unknown``) and
    by type piece (``kind='type'``, over all POIs), in one aggregation."""
    p = poi_rows(replies)
    area_ok = F.lit(True) if keep_unknown else ~F.col("businessarea").eqNullSafe(EMPTY_AREA)
    area = F.when(area_ok, F.array(F.struct(F.lit("area").alias("kind"),
                                            F.col("businessarea").alias("name"))))
    pieces = F.transform(type_pieces(F.col("type")),
                         lambda t: F.struct(F.lit("type").alias("kind"), t.alias("name")))
    keys = F.concat(F.coalesce(area, F.array().cast("array<struct<kind:string,name:string>>")),
                    pieces)
    return p.select(F.inline(keys)).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("ct"))


def poi_type_by_area(replies: DataFrame) -> DataFrame:
    """Type-piece counts per business area (``[]`` areas left out, null its own group)."""
    p = poi_rows(replies).where(~F.col("businessarea").eqNullSafe(EMPTY_AREA))
    return p.select("businessarea", F.explode(type_pieces(F.col("type"))).alias("type_piece")) \
        .groupBy("businessarea", "type_piece").agg(F.count(F.lit(1)).alias("ct"))


def response_area_report(replies: DataFrame) -> DataFrame:
    """Replies counted by the area of their last POI; ``none`` when the status is not 1,
    there is no POI or the last POI has no area (``[]`` is kept as a label)."""
    parsed = parsed_replies(replies)
    last = F.try_element_at(pois(F.col("_reply")), F.lit(-1))
    label = F.when(F.col("status") == 1, poi_area(last))
    return parsed.select(F.coalesce(label, F.lit("none")).alias("businessarea")) \
        .groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def response_business_areas(replies: DataFrame) -> DataFrame:
    """Business-area names of each reply (empty for failed replies)."""
    parsed = parsed_replies(replies)
    areas = F.when(F.col("status") != 0, business_area_names(F.col("_reply"))) \
        .otherwise(F.array().cast("array<string>"))
    return parsed.select("reply_id", areas.alias("areas"))
