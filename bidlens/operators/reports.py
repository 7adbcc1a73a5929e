"""Delivery-funnel and count reports over the typed log.

Every report is one grouped aggregation over the columns it needs, so the Parquet scan
reads only those columns and each group is combined map-side before the shuffle.
Grouping keys are compared exactly; null is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.functions.codes import carrier_code, network_code, os_code
from bidlens.functions.funnel import (FUNNEL_INPUTS, FUNNEL_METRICS, funnel_aggregates,
                                      merge_funnel_aggregates)
from bidlens.functions.parsing import exact_time
from bidlens.functions.schema import LOG_COLUMNS
from bidlens.operators.lookups import (LOOKUP_ID, OWN_NAME, app_lookup_keys,
                                       attach_app_name)

REGION = ["provincename", "cityname"]


def query_log(log: DataFrame, sql: str, view: str = "data") -> DataFrame:
    """Runs Spark SQL over the log registered as a temporary view named ``view``."""
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(sql)


def funnel_by(log: DataFrame, *keys) -> DataFrame:
    """The nine funnel metrics per distinct value of ``keys`` (names or Columns)."""
    return log.groupBy(*keys).agg(*funnel_aggregates())


def region_counts(log: DataFrame) -> DataFrame:
    """Row count per (provincename, cityname)."""
    return log.groupBy(*REGION).agg(F.count(F.lit(1)).alias("ct"))


def region_funnel(log: DataFrame) -> DataFrame:
    return funnel_by(log, *REGION)


def _app_keyed_funnel(log: DataFrame, entries: DataFrame, keys: list) -> DataFrame:
    """Funnel per ``keys`` + resolved app name, aggregating before the dictionary join."""
    keyed = app_lookup_keys(log.select(*keys, "appid", "appname", *FUNNEL_INPUTS))
    partial = keyed.groupBy(*keys, OWN_NAME, LOOKUP_ID).agg(*funnel_aggregates())
    named = attach_app_name(partial, entries, "appname")
    return named.groupBy(*keys, "appname").agg(*merge_funnel_aggregates())


def media_funnel(log: DataFrame, entries: DataFrame) -> DataFrame:
    """The nine metrics per resolved app name (ids sharing a name merge)."""
    return _app_keyed_funnel(log, entries, [])


def region_media_funnel(log: DataFrame, entries: DataFrame) -> DataFrame:
    return _app_keyed_funnel(log, entries, REGION)


def funnel_rollup(log: DataFrame) -> DataFrame:
    """Metrics for all rows, per province and per (province, city), with a ``level``.

    The city-level aggregate is computed first; the coarser levels roll up from it, so
    the log is scanned and shuffled once.
    """
    city = region_funnel(log)
    rolled = city.rollup(*REGION).agg(F.grouping_id().alias("_gid"),
                                      *merge_funnel_aggregates())
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province")
             .otherwise("all"))
    return rolled.select(level.alias("level"), *REGION, *FUNNEL_METRICS)


def app_funnel_rates(media: DataFrame) -> DataFrame:
    """Win rate, click rate and cost per click per app; null ratio on a zero denominator."""
    def ratio(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))
    return media.select(
        "appname", "bids", "wins", "impressions", "clicks", "ad_cost",
        ratio("wins", "bids").alias("win_rate"),
        ratio("clicks", "impressions").alias("click_rate"),
        ratio("ad_cost", "clicks").alias("cost_per_click"))


def top_apps_by_spend(media: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` app names with the highest win spend (NaN spend and null name left out),
    ties by name; a distributed top-k followed by numbering of at most ``n`` rows."""
    ranked = (media.where(F.col("appname").isNotNull() & ~F.isnan("win_spend"))
              .select("appname", "win_spend", "wins")
              .orderBy(F.desc("win_spend"), F.asc("appname")).limit(n))
    order = Window.orderBy(F.desc("win_spend"), F.asc("appname"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "appname", "win_spend", "wins")


def hourly_funnel(log: DataFrame) -> DataFrame:
    """Metrics per request hour ``yyyy-MM-dd HH:00:00``; malformed times in the null hour."""
    hour = F.concat(F.substring(exact_time(F.col("requestdate")), 1, 13), F.lit(":00:00"))
    return funnel_by(log, hour.alias("hour"))


def daily_region_funnel(log: DataFrame) -> DataFrame:
    day = F.substring(exact_time(F.col("requestdate")), 1, 10)
    return funnel_by(log, day.alias("day"), *REGION)


def slot_type_funnel(log: DataFrame) -> DataFrame:
    return funnel_by(log, "adspacetype")


def device_mix_by_region(log: DataFrame) -> DataFrame:
    return log.groupBy("provincename", os_code().alias("os_code"),
                       network_code().alias("network_code"),
                       carrier_code().alias("carrier_code")) \
        .agg(F.count(F.lit(1)).alias("events"))


def duplicate_sessions(log: DataFrame) -> DataFrame:
    """Sessions logged more than once, with row copies and distinct row variants.

    Rows are compared through two independent 64-bit hashes of all 85 columns, each
    column paired with its null flag so that a null and a value never swap places.
    Only ``(sessionid, hashes)`` is shuffled, never the wide rows.
    """
    parts = []
    for c in LOG_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    fingerprint = log.select("sessionid", F.xxhash64(*parts).alias("h1"),
                             F.hash(*parts).alias("h2"))
    per_variant = fingerprint.groupBy("sessionid", "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_variant.groupBy("sessionid").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_session.where(F.col("copies") >= 2)
