"""Tag rules and user tag weights.

A tag rule is a Column holding an ``array<struct<tag string, weight bigint>>`` for
each row; ``apply_tag_rules`` concatenates the arrays of all rules and expands them
with ``inline``, so every rule runs in the same scan and no union rescans the log.

The built-in rules for an identified event, each of weight 1:

- slot: ``LC`` + ``adspacetype`` with at least two digits (null as 0), and ``LN`` +
  ``adspacetypename`` (null as '');
- app: the resolved app name, unprefixed;
- keywords: each ``|``-separated piece of 3 to 8 code points that is not a stop word
  (compared exactly, repeats count, no trimming or case folding);
- device: the operating-system, network and carrier codes;
- business areas (when an area table is given): each area of the event's cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.functions.codes import carrier_code, network_code, os_code
from bidlens.functions.geohash import geohash6_text
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import broadcast_if_small, resolve_app_name

TAG_ARRAY = "array<struct<tag:string,weight:bigint>>"


def apply_tag_rules(df: DataFrame, rules: list[Column], keys: list[str]) -> DataFrame:
    """Rows of ``keys + [tag, weight]``, one per tag a rule emits (null arrays emit none)."""
    arrays = [F.coalesce(r.cast(TAG_ARRAY), F.array().cast(TAG_ARRAY)) for r in rules]
    return df.select(*keys, F.inline(F.concat(*arrays)))


def merge_tag_weights(tags: DataFrame, key: str = "user_id") -> DataFrame:
    """Sums weights of equal tag strings per key."""
    return tags.groupBy(key, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def _drop_stop_words(tagged: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop = broadcast_if_small(stop_words.select(F.col("word").alias("_stop")))
    return tagged.join(stop, F.col("word") == F.col("_stop"), "left_anti")


def slot_code(c: Column) -> Column:
    """``LC`` + the slot type with at least two digits (Java's ``%02d``: 3 gives LC03,
    123 gives LC123, -1 gives LC-1)."""
    v = F.coalesce(c, F.lit(0))
    digits = F.when((v >= 0) & (v < 10), F.concat(F.lit("0"), v.cast("string"))) \
        .otherwise(v.cast("string"))
    return F.concat(F.lit("LC"), digits)


_FIXED = 6


def _tag_strings(app: Column, areas: Column | None) -> Column:
    """All tag texts of an event as one string array: six fixed tags (two slot tags,
    the app, three device codes), then the cell's areas, then the keyword pieces.
    Exploding it with positions tells each tag's kind without building structs or
    evaluating lambdas per element."""
    fixed = [slot_code(F.col("adspacetype")),
             F.concat(F.lit("LN"), F.coalesce(F.col("adspacetypename"), F.lit(""))),
             app, os_code(), network_code(), carrier_code()]
    parts = [F.array(*[x.cast("string") for x in fixed])]
    if areas is not None:
        parts.append(F.coalesce(areas, F.array().cast("array<string>")))
    parts.append(F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1))
    return F.concat(*parts)


def _exploded_tags(df: DataFrame, keys: list[str], app: Column, areas: Column | None = None,
                   keyword_prefix: str = "",
                   min_len: int = 3, max_len: int = 8) -> DataFrame:
    """``keys + [tag, word, pos]`` per tag; keywords outside the length bounds
    are dropped, and keywords carry their raw ``word`` for the stop-word check."""
    no_areas = F.array().cast("array<string>")
    n_areas = F.size(F.coalesce(areas, no_areas)) if areas is not None else F.lit(0)
    exploded = df.select(*keys, n_areas.alias("_n_areas"),
                         F.posexplode(_tag_strings(app, areas)).alias("pos", "_t"))
    is_keyword = F.col("pos") >= F.lit(_FIXED) + F.col("_n_areas")
    kept = exploded.where(~is_keyword | F.length("_t").between(min_len, max_len))
    tag = F.when(is_keyword, F.concat(F.lit(keyword_prefix), F.col("_t"))) \
        .otherwise(F.col("_t"))
    return kept.select(*keys, tag.alias("tag"),
                       F.when(is_keyword, F.col("_t")).alias("word"), "pos")


def event_tags(log: DataFrame, entries: DataFrame, stop_words: DataFrame,
               keyword_prefix: str = "", area_cells: DataFrame | None = None,
               user: str | None = None) -> DataFrame:
    """Unmerged tags ``(sessionid, user_id, tag, weight)`` of every event with a user id;
    ``user`` names a column to use as the user id.

    With ``area_cells``, each business area of the event's geohash cell is a further
    unprefixed tag (the cell table is joined per row, broadcast when proven small).
    """
    events = identified_events(log).where(F.col("user_id").isNotNull())
    if user is not None:
        events = events.withColumn("user_id", F.col(user))
    named = resolve_app_name(events, entries, "_app")
    areas = None
    if area_cells is not None:
        cells = broadcast_if_small(area_cells.select(F.col("geohash").alias("_cell"),
                                                     F.col("areas").alias("_areas")))
        named = named.withColumn("_g", geohash6_text(F.col("lat"), F.col("long"))) \
            .join(cells, F.col("_g") == F.col("_cell"), "left")
        areas = F.col("_areas")
    tagged = _exploded_tags(named, ["sessionid", "user_id"], F.col("_app"), areas,
                            keyword_prefix=keyword_prefix)
    return _drop_stop_words(tagged, stop_words).select(
        "sessionid", "user_id", "tag", F.lit(1).cast("bigint").alias("weight"))


def user_tag_weights(log: DataFrame, entries: DataFrame, stop_words: DataFrame,
                     keyword_prefix: str = "", area_cells: DataFrame | None = None) -> DataFrame:
    """Summed tag weights per ``(user_id, tag)``.

    App names and, with ``area_cells``, the business areas of an event's cell are looked up before
    tags are merged, so tags are shuffled only once.
    """
    if area_cells is not None:
        # A cell listed twice counts its areas twice, but must not repeat the event's other tags.
        area_cells = area_cells.groupBy("geohash").agg(F.flatten(F.collect_list("areas")).alias("areas"))
    return merge_tag_weights(event_tags(log, entries, stop_words, keyword_prefix, area_cells))


def session_keywords(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each kept keyword once for every session that holds it, over events with a user id."""
    events = identified_events(log).where(F.col("user_id").isNotNull())
    words = events.select("sessionid", F.explode(
        F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)).alias("word")) \
        .where(F.length("word").between(3, 8))
    return _drop_stop_words(words, stop_words).distinct()


def keyword_counts(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each kept keyword over events with a user id."""
    events = identified_events(log).where(F.col("user_id").isNotNull())
    words = events.select(F.explode(
        F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)).alias("word")) \
        .where(F.length("word").between(3, 8))
    kept = _drop_stop_words(words, stop_words)
    return kept.groupBy(F.col("word").alias("keyword")).agg(
        F.count(F.lit(1)).alias("occurrences"))


def top_keywords(log: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent kept keywords, ties by keyword (code-point order)."""
    top = keyword_counts(log, stop_words).orderBy(F.desc("occurrences"), "keyword").limit(n)
    order = Window.orderBy(F.desc("occurrences"), "keyword")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "keyword", "occurrences")
