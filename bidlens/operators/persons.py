"""Persons: the device ids that one person uses.

Ids seen in the same event belong to one person.  Some ids are placeholders, such as an imei of
zeros, that many strangers send; linking through them would merge those strangers.  An id that
meets too many different ids of one other kind is therefore shared: it links nobody and stands
for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.identity import ID_COLUMNS, all_user_ids
from bidlens.operators.graph import connected_components
from bidlens.operators.lookups import broadcast_if_small
from bidlens.operators.profiles import parse_profiles
from bidlens.operators.tags import event_tags
from bidlens.session import checkpoint_root

MAX_PARTNERS = 5


def id_set() -> Column:
    """A short key of the device ids an event holds (null without any): events with the same
    ids have the same key."""
    ids = all_user_ids()
    return F.when(F.size(ids) > 0, _key_of(ids))


def _key_of(ids: Column) -> Column:
    return F.unhex(F.md5(F.to_json(ids)))


def persons(log: DataFrame, max_partners: int = MAX_PARTNERS) -> tuple[DataFrame, DataFrame]:
    """``(device_id, person_key)`` of every device id, and ``(id_set, person_key)`` of events.

    A person's key is the smallest of its ids.  An id is shared if it occurs with more than
    ``max_partners`` different ids of one other kind.  An event belongs to the person of its
    first id that is not shared, else to its first id.
    """
    checkpoint_root(log.sparkSession)
    sets = log.select(all_user_ids().alias("ids")).where(F.size("ids") > 0).distinct() \
        .select(_key_of(F.col("ids")).alias("id_set"), "ids").checkpoint()
    held = sets.select("id_set", F.explode("ids").alias("device_id"))
    # An event holds at most one id of each kind, 15 in all, which bounds its pairs.  Ids stand in
    # the order of their kinds, so two ids always meet in the same order and are one pair.
    pairs = sets.select("ids", F.posexplode("ids").alias("pos", "one")) \
        .select("one", F.explode(F.slice("ids", F.col("pos") + 2, F.lit(len(ID_COLUMNS)))).alias("other")).distinct()
    both = F.array(*[F.struct(F.col(a).alias("device_id"), F.substring_index(b, ":", 1).alias("kind"))
                     for a, b in (("one", "other"), ("other", "one"))])
    shared = pairs.select(F.inline(both)).groupBy("device_id", "kind") \
        .agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") > max_partners) \
        .select("device_id").distinct().checkpoint()
    skipped = held.join(broadcast_if_small(shared), "device_id", "left_semi").groupBy("id_set") \
        .agg(F.collect_set("device_id").alias("skipped")).checkpoint()
    own = sets.join(broadcast_if_small(skipped), "id_set", "left") \
        .select("id_set", "ids", F.coalesce(F.array_except("ids", "skipped"), "ids").alias("own")).checkpoint()
    links = own.select(F.get("own", F.lit(0)).alias("src"), F.explode(F.slice("own", 2, len(ID_COLUMNS))).alias("dst"))
    devices = connected_components(held.select(F.col("device_id").alias("id")), links) \
        .select(F.col("id").alias("device_id"), F.col("component").alias("person_key")).checkpoint()
    events = own.select("id_set", F.coalesce(F.get("own", F.lit(0)), F.col("ids")[0]).alias("device_id")) \
        .join(devices, "device_id").select("id_set", "person_key").checkpoint()
    return devices, events


def person_profiles(log: DataFrame, entries: DataFrame, stop_words: DataFrame, store: DataFrame,
                    day: str, devices: DataFrame, events: DataFrame) -> DataFrame:
    """``(person_key, tag, log_weight, past_weight)`` from the log and from earlier profiles.

    ``past_weight`` totals the profiles stored before ``day`` under any of the person's ids; a
    stored id that no event holds is a person by itself.  Events meet their persons before their
    tags become rows, which are several times as large, and all tags are merged in one step.
    """
    owned = log.withColumn("id_set", id_set()).join(events, "id_set")
    now = event_tags(owned, entries, stop_words, user="person_key") \
        .select(F.col("user_id").alias("person_key"), "tag", F.col("weight").alias("log_weight"),
                F.lit(0).cast("bigint").alias("past_weight"))
    past = parse_profiles(store.where(F.col("day") < day)).groupBy("user_id", "tag").agg(F.sum("n").alias("n"))
    known = past.join(devices, past["user_id"] == devices["device_id"], "left") \
        .select(F.coalesce("person_key", "user_id").alias("person_key"), "tag",
                F.lit(0).cast("bigint").alias("log_weight"), F.coalesce("n", F.lit(0)).cast("bigint").alias("past_weight"))
    return now.unionByName(known).groupBy("person_key", "tag") \
        .agg(F.sum("log_weight").alias("log_weight"), F.sum("past_weight").alias("past_weight"))
