"""Model jobs: click propensity, audience segments and caller-supplied tag rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.parsing import exact_time, is_not_blank
from bidlens.operators import models as M
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.tags import apply_tag_rules, merge_tag_weights, user_tag_weights
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_stop_words,
                                    table_path)


# The share of the logged days that profiles are built from.
PROFILE_SHARE = 0.6


def _tag_weights(spark: SparkSession, tables_dir: str, log: DataFrame) -> DataFrame:
    entries = app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))
    stop = read_stop_words(spark, table_path(tables_dir, "stop_words"))
    return user_tag_weights(log, entries, stop)


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user click probability of the next impression, from tags and later clicks.

    Profiles come from the days before a cut-off and outcomes from the days after it, so the
    model predicts what it has not seen.  ``auc`` is its quality on held-out users.
    """
    log = read_ad_log(spark, table_path(tables_dir, "ad_log"))
    day = F.substring(exact_time(F.col("requestdate")), 1, 10).try_cast("date")
    first, last = log.agg(F.min(day), F.max(day)).first()
    cut = F.lit(first + (last - first) * PROFILE_SHARE)
    outcomes = M.click_outcomes(identified_events(log.where(day > cut)))
    weights = _tag_weights(spark, tables_dir, log.where(day <= cut))
    _, scored, auc = M.train_click_model(M.tag_documents(weights), outcomes)
    return scored.withColumn("auc", F.lit(auc))


def user_tag_segments(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Audience segment of every user, clustered on tag weight profiles."""
    weights = _tag_weights(spark, tables_dir, read_ad_log(spark, table_path(tables_dir, "ad_log")))
    _, segments = M.user_segments(M.tag_documents(weights), k=k)
    return segments


def _tags(*entries: tuple[Column, Column | int]) -> Column:
    """An array of ``(tag, weight)`` entries, leaving out null tags."""
    items = F.array(*[F.struct(t.cast("string").alias("tag"),
                               (w if isinstance(w, Column) else F.lit(w)).cast("bigint")
                               .alias("weight")) for t, w in entries])
    return F.filter(items, lambda e: e["tag"].isNotNull())


def example_rules() -> list[Column]:
    """A sample rule set: request hour, media type, device model and a spend tier."""
    hour = F.substring(exact_time(F.col("requestdate")), 12, 2)
    device = F.when(is_not_blank(F.col("device")), F.concat(F.lit("DV"), F.col("device")))
    spend = F.when(F.col("winprice") >= 1000, F.lit("SPEND_HIGH")) \
        .when(F.col("winprice") > 0, F.lit("SPEND_LOW"))
    return [
        _tags((F.concat(F.lit("H"), hour), 1)),
        _tags((F.concat(F.lit("MT"), F.col("mediatype").cast("string")), 1)),
        _tags((device, 1)),
        _tags((spend, F.when(F.col("winprice") >= 1000, 2).otherwise(1))),
    ]


def custom_rule_tags(spark: SparkSession, tables_dir: str,
                     rules: list[Column] | None = None) -> DataFrame:
    """Applies tag rules to every event with a user id and merges weights per user."""
    log = read_ad_log(spark, table_path(tables_dir, "ad_log"))
    events = identified_events(log).where(F.col("user_id").isNotNull())
    tagged = apply_tag_rules(events, rules or example_rules(), ["user_id"])
    return merge_tag_weights(tagged)
