"""Fields of stored reverse-geocoding replies.

A reply body is parsed once into a VARIANT, so fields of mixed JSON type (a status
given as a number or as a digit string, a business area given as a string, an empty
array or null) keep their exact meaning.  A body that is not one valid JSON object is
a failed reply: every field of it reads as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.parsing import INT_FORM


def parse_body(body: Column) -> Column:
    """VARIANT of a body that is exactly one JSON object, else null.

    The parser stops at the end of the first value, so text after it would pass unnoticed.
    Such text cannot also fit inside both an array and an object, where the body must be the
    only element and a member.
    """
    trimmed = F.regexp_replace(body, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    is_object_text = trimmed.startswith("{") & trimmed.endswith("}")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"body":'), trimmed, F.lit("}")))
    return F.when(is_object_text & (F.size(listed) == 1) & member.isNotNull(), F.get(listed, F.lit(0)))


def status(reply: Column) -> Column:
    """Status as an integer from a number or a digit string; missing or '' is 0."""
    text = F.try_variant_get(reply, "$.status", "string")
    return F.coalesce(F.when(text.rlike(INT_FORM), text.try_cast("int")), F.lit(0))


def pois(reply: Column) -> Column:
    """``regeocode.pois`` as an array of variants (null when missing or not an array)."""
    return F.try_variant_get(reply, "$.regeocode.pois", "array<variant>")


def variant_text(v: Column) -> Column:
    """A JSON value as text: a string is itself, JSON null or missing is null, any other
    value is its JSON text (so an empty array reads as '[]')."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def poi_area(poi: Column) -> Column:
    return variant_text(F.try_variant_get(poi, "$.businessarea", "variant"))


def poi_type(poi: Column) -> Column:
    return F.try_variant_get(poi, "$.type", "string")


def business_area_names(reply: Column) -> Column:
    """Names of the objects in ``regeocode.addressComponent.businessAreas`` that carry a
    string ``name``, in order; other elements are skipped; empty when any level is
    missing."""
    items = F.try_variant_get(reply, "$.regeocode.addressComponent.businessAreas",
                              "array<variant>")
    names = F.transform(
        items,
        lambda x: F.when(
            F.schema_of_variant(F.try_variant_get(x, "$.name", "variant")) == "STRING",
            F.try_variant_get(x, "$.name", "string")))
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()),
                      F.array().cast("array<string>"))


def type_pieces(type_text: Column) -> Column:
    """Pieces of a POI type: trailing ';' removed, then cut at ';'.  A null, empty or
    all-';' type gives no pieces; an inner empty piece is kept as ''."""
    stripped = F.regexp_replace(type_text, r";+\z", "")
    return F.when(stripped.isNull() | (stripped == ""),
                  F.array().cast("array<string>")).otherwise(F.split(stripped, ";", -1))
