"""Patterns across users and sessions: keywords that occur together, and orders in which apps are used."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.audience import seconds_of
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import app_lookup_keys, attach_app_name, broadcast_if_small
from bidlens.operators.tags import session_keywords
from bidlens.session import new_work_dir

LONGEST_SEQUENCE = 1 << 30


def _stored(table: DataFrame, label: str) -> DataFrame:
    """The table written and read again: mining goes over it several times."""
    path = new_work_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _share(least: int, share: float, total: int) -> float:
    """The support share that stands for ``least`` rows and ``share`` of all, whichever is more."""
    return min(1.0, (max(least, math.ceil(share * total - 1e-9)) - 0.5) / total)


def keyword_rules(log: DataFrame, stop_words: DataFrame, least: int = 5, share: float = 0.005) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)`` for frequent sets of keywords.

    A set counts when ``least`` sessions and ``share`` of all sessions with keywords hold it.  Sets are
    found by FP-growth: sessions are divided among tasks by their frequent keywords, and no set is
    tried that is not frequent.
    """
    words = session_keywords(log, stop_words).groupBy("sessionid").agg(F.collect_list("word").alias("items"))
    sessions = _stored(words.select("items"), "keyword-sets")
    total = sessions.count()
    if total < least:
        return log.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, support bigint, confidence double, lift double")
    model = FPGrowth(itemsCol="items", minSupport=_share(least, share, total), minConfidence=0.0).fit(sessions)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("support"), "confidence", "lift")


def app_sequences(log: DataFrame, entries: DataFrame, least: int = 5, share: float = 0.01) -> DataFrame:
    """``(apps, users)``: sequences of two or more apps that many users follow at rising times.

    A sequence counts when ``least`` users and ``share`` of all users follow it.  They are found by
    PrefixSpan, which extends frequent beginnings by what comes after them.  Apps of one second have no
    order between them and cannot follow each other.
    """
    events = identified_events(log).withColumn("at", seconds_of(F.col("requestdate"))) \
        .where("user_id is not null and at is not null")
    seen = app_lookup_keys(events.select("user_id", "at", "appid", "appname")).drop("appid", "appname").distinct()
    named = attach_app_name(seen, broadcast_if_small(entries), "app").where("app is not null")
    moments = named.groupBy("user_id", "at").agg(F.collect_set("app").alias("apps"))
    ordered = moments.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("at", "apps"))).alias("seen"))
    sequences = _stored(ordered.select(F.col("seen.apps").alias("sequence")), "app-sequences")
    total = sequences.count()
    if total < least:
        return log.sparkSession.createDataFrame([], "apps array<string>, users bigint")
    found = PrefixSpan(minSupport=_share(least, share, total), maxPatternLength=LONGEST_SEQUENCE) \
        .findFrequentSequentialPatterns(sequences)
    one_each = (F.size("sequence") > 1) & F.forall("sequence", lambda apps: F.size(apps) == 1)
    return found.where(one_each).select(F.flatten("sequence").alias("apps"), F.col("freq").alias("users"))
