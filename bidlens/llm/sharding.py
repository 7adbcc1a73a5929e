"""Stable assignment of rows to numbered shards by jump consistent hashing.

Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014): a key draws
a series of ever higher shard numbers and takes the last one that exists.  No ring table is
kept, shards fill evenly, and when a shard is appended the only keys that move are those
whose next number is the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_GROUP = 200_000


def jump_shards(key: Column, shards: int) -> Column:
    """``struct(shard, grown_shard)``: the key's shard among ``shards``, and among one more.

    Any key type works; a null key is a key like any other.  The draws are Spark's own
    64-bit hash of the key and the last number drawn.  A fold makes them, at most one for
    each shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce(key.cast("string"), F.lit(""))
    known = key.isNotNull()

    def draw(state: Column, _: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(text, known, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.least((state["next"] + 1) / share, F.lit(float(shards + 1))).cast("int")
        more = state["next"] <= shards
        return F.struct(F.when(more & (state["next"] < shards), state["next"])
                        .otherwise(state["shard"]).alias("shard"),
                        F.when(more, state["next"]).otherwise(state["grown"]).alias("grown"),
                        F.when(more, further).otherwise(state["next"]).alias("next"))

    start = F.struct(*(F.lit(0).alias(n) for n in ("shard", "grown", "next")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, draw,
                       lambda s: F.struct(s["shard"].alias("shard"), s["grown"].alias("grown_shard")))


def assign_shards(rows: DataFrame, key: str, shards: int,
                  rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Adds ``shard``, ``grown_shard`` and ``slot`` (numbered from 0 in each shard, no gaps).

    Rows of one shard are numbered in groups by a hash of the key, each group starting where
    the groups before it end, so no task ever sorts a whole shard.  Rows with equal keys
    share a shard and get different slots; an empty input gives an empty result.  Columns
    already carrying these names are replaced.
    """
    groups = max(1, rows.select(key).count() // (shards * rows_per_group) + 1)
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    placed = rows.drop("shard", "grown_shard", "slot").withColumn(
        "_at", jump_shards(F.col(key), shards)).select(
        "*", "_at.shard", "_at.grown_shard",
        F.pmod(F.xxhash64(text, F.lit("group")), F.lit(groups)).alias("_group")).drop("_at")
    sizes = placed.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                           .alias("_offset"))
    own = Window.partitionBy("shard", "_group").orderBy(key)
    return placed.withColumn("_number", F.row_number().over(own)) \
        .join(offsets, ["shard", "_group"]) \
        .withColumn("slot", F.col("_offset") + F.col("_number") - 1) \
        .drop("_group", "_number", "_offset")
