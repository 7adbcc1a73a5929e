"""Users who resemble an advertiser's clickers, by their tag profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.audience import is_click
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import broadcast_if_small
from bidlens.session import checkpoint_root, ship_package

LISTED = 100
ENTRIES_AT_ONCE = 3_000_000
CELLS_AT_ONCE = 4_000_000
PARALLEL_PIECES = 6


def weighted_profiles(tag_weights: DataFrame) -> DataFrame:
    """``(user_id, tag, value)``: weights times the logarithm of how rare the tag is.

    ``tag`` becomes a number.  Tags that all users have are worth nothing and drop out, as do
    null tags; users with null tags alone still count as users.
    """
    users = tag_weights.select("user_id").distinct().count()
    tags = tag_weights.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("held")) \
        .where(F.col("held") < users) \
        .select(F.col("tag").alias("_tag"), F.monotonically_increasing_id().alias("number"),
                F.log(F.lit(float(users)) / F.col("held")).alias("rarity")).checkpoint()
    return tag_weights.join(broadcast_if_small(tags), F.col("tag") == F.col("_tag")) \
        .select("user_id", F.col("number").alias("tag"), (F.col("weight") * F.col("rarity")).alias("value"))


def audience_expansion(log: DataFrame, tag_weights: DataFrame, listed: int = LISTED,
                       entries_at_once: int = ENTRIES_AT_ONCE) -> DataFrame:
    """``(advertisersid, user_id, similarity)``: per advertiser, the ``listed`` users most like its clickers.

    An advertiser's model is the sum of its clickers' profiles; similarity is the cosine between
    it and a user's profile.  Users who clicked the advertiser's ads, and those who share no tag
    with its clickers, are left out.  ``tag_weights`` is ``(user_id, tag, weight)``.

    Almost every user shares some common tag with almost every advertiser, so pairs are never
    rows: users and models are cut into pieces, every two pieces meet in one task, and only each
    advertiser's best users leave it.  Every piece is sent once for each piece of the other side, so
    pieces are as large as a task can hold, about ``entries_at_once`` tags; smaller tables are cut
    into at most ``PARALLEL_PIECES``.
    """
    spark = log.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    profiles = weighted_profiles(tag_weights.checkpoint()).checkpoint()
    clicks = identified_events(log).where(is_click() & F.col("user_id").isNotNull() & F.col("advertisersid").isNotNull()) \
        .select("user_id", "advertisersid").distinct().checkpoint()
    models = profiles.join(clicks, "user_id").groupBy("advertisersid", "tag").agg(F.sum("value").alias("value")).checkpoint()
    pieces, blocks = (_pieces(t.count(), entries_at_once) for t in (profiles, models))

    def cut(key, count):
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def each(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    own = clicks.groupBy("user_id").agg(F.collect_list("advertisersid").alias("clicked"))
    users = profiles.groupBy("user_id").agg(F.collect_list(F.struct("tag", "value")).alias("held")) \
        .join(own, "user_id", "left") \
        .select("user_id", F.coalesce("clicked", F.array().cast("array<int>")).alias("clicked"),
                F.col("held.tag").alias("tags"), F.col("held.value").alias("values"),
                cut("user_id", pieces).alias("piece"), each(blocks).alias("block"))
    sides = models.select("*", cut("advertisersid", blocks).alias("block"), each(pieces).alias("piece"))

    def compare(people: pa.Table, sums: pa.Table) -> pa.Table:
        return _most_alike(people, sums, listed)

    near = users.groupBy("piece", "block").cogroup(sides.groupBy("piece", "block")) \
        .applyInArrow(compare, "advertisersid int, user_id string, similarity double")
    best = Window.partitionBy("advertisersid").orderBy(F.desc("similarity"), "user_id")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= listed).drop("place")


def _pieces(entries: int, at_once: int) -> int:
    return max(entries // at_once + 1, min(PARALLEL_PIECES, entries * 24 // at_once + 1))


def _most_alike(people: pa.Table, sums: pa.Table, listed: int) -> pa.Table:
    """Each advertiser's best users among ``people``."""
    count = people.num_rows
    advertisers, best = np.empty(0, np.int32), (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    if count and sums.num_rows:
        advertisers, owner = np.unique(sums["advertisersid"].to_numpy(), return_inverse=True)
        order = np.argsort(sums["tag"].to_numpy())
        tags, values = sums["tag"].to_numpy()[order], _unit(sums["value"].to_numpy(), owner)[order]
        owner = owner[order]
        user, held = _entries(people["tags"])
        weights = _unit(_entries(people["values"])[1], user)
        clicker, clicked = _entries(people["clicked"])
        low = np.searchsorted(tags, held)
        shared = np.searchsorted(tags, held, side="right") - low
        work = np.cumsum(np.bincount(user, shared, count) + len(advertisers)) // CELLS_AT_ONCE
        cuts = [0, *np.flatnonzero(np.diff(work)) + 1, count]
        enough = np.zeros(len(advertisers))
        for first, stop in zip(cuts, cuts[1:]):
            part = slice(*np.searchsorted(user, [first, stop]))
            times = shared[part]
            pick = np.repeat(low[part] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            cell = np.repeat((user[part] - first) * len(advertisers), times) + owner[pick]
            table = np.bincount(cell, np.repeat(weights[part], times) * values[pick], (stop - first) * len(advertisers)) \
                .reshape(-1, len(advertisers))
            own = slice(*np.searchsorted(clicker, [first, stop]))
            known = np.isin(clicked[own], advertisers)
            table[clicker[own][known] - first, np.searchsorted(advertisers, clicked[own][known])] = 0
            better = table > enough
            if len(table) > listed:
                better &= table >= np.partition(table, -listed, axis=0)[-listed]
            row, column = np.nonzero(better)
            best = [np.concatenate(pair) for pair in zip(best, (column, row + first, table[row, column]))]
            ranked = np.lexsort((-best[2], best[0]))
            best = [part[ranked] for part in best]
            place = np.arange(len(best[0])) - np.searchsorted(best[0], best[0])
            full = place == listed - 1
            enough[best[0][full]] = best[2][full]
            best = [part[place < listed] for part in best]
    return pa.table({"advertisersid": pa.array(advertisers[best[0]], pa.int32()), "user_id": people["user_id"].take(pa.array(best[1])),
                     "similarity": np.minimum(best[2], 1.0)})


def _entries(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all lists, each with the number of its row."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), pc.list_flatten(lists).to_numpy()


def _unit(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return values / np.sqrt(np.bincount(owner, values ** 2))[owner]
