"""What users saw, when they came back, and what advertisers owe for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.parsing import exact_time
from bidlens.functions.schema import LOG_FIELDS
from bidlens.operators.identity import identified_events

VISIT_GAP_SECONDS = 1800
WHITE_SPACE = r"^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$"


def seconds_of(time: Column) -> Column:
    """Seconds since 1970 of a valid ``yyyy-MM-dd HH:mm:ss`` (else null); every day has 86,400."""
    exact = exact_time(time)
    hour, minute, second = (F.substring(exact, at, 2).cast("int") for at in (12, 15, 18))
    valid = (hour < 24) & (minute < 60) & (second < 60)
    days = F.unix_date(F.substring(exact, 1, 10).try_cast("date")).cast("bigint")
    return F.when(valid, days * 86400 + hour * 3600 + minute * 60 + second)


def is_impression() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def user_retention(log: DataFrame) -> DataFrame:
    """Users by the day they first appear, and how many of them are seen on each later day."""
    day = F.substring(exact_time(F.col("requestdate")), 1, 10)
    seen = identified_events(log).select("user_id", day.alias("day")) \
        .where("user_id is not null and day is not null").distinct()
    # A user has one row for each day by now, so the window stays small.
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = seen.withColumn("first_day", first).groupBy("first_day", "day") \
        .agg(F.count(F.lit(1)).alias("users"))
    started = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))) \
        .over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("users") / started)


def user_visits(log: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each user: runs of events with at most ``gap`` seconds between neighbours.

    Events of one second are counted together first, which bounds a busy device's rows by the
    seconds it was active.
    """
    moments = identified_events(log).withColumn("at", seconds_of(F.col("requestdate"))) \
        .where("user_id is not null and at is not null").groupBy("user_id", "at") \
        .agg(F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("user_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(order) > gap, F.lit(True))
    visits = moments.withColumn("begins", begins.cast("int")) \
        .withColumn("visit", F.sum("begins").over(order)).groupBy("user_id", "visit") \
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.sum("events").alias("events"))
    return visits.select("user_id", time_of(F.col("start")).alias("visit_start"),
                         time_of(F.col("end")).alias("visit_end"), "events")


def time_of(seconds: Column) -> Column:
    """The text form of :func:`seconds_of`, whatever the session's time zone."""
    day = F.date_format(F.date_from_unix_date((F.floor(seconds / 86400)).cast("int")), "yyyy-MM-dd")
    rest = seconds % 86400
    return F.when(seconds.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", day, F.floor(rest / 3600), F.floor(rest % 3600 / 60), rest % 60))


def reach_frequency(log: DataFrame) -> DataFrame:
    """Per advertiser, users by how often they saw its ads, and how many of them clicked."""
    per_user = identified_events(log).where(F.col("user_id").isNotNull() & (is_impression() | is_click())) \
        .groupBy("advertisersid", "user_id").agg(
            F.count_if(is_impression()).alias("frequency"), F.count_if(is_click()).alias("clicks"))
    return per_user.where("frequency > 0").groupBy("advertisersid", "frequency").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("clicks") > 0).alias("clicking_users"))


def advertiser_statement(log: DataFrame) -> DataFrame:
    """What each advertiser owes: every won session once, beside the sum of all logged rows."""
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    amount = F.coalesce(F.col("adpayment") / 1000, F.lit(0.0))
    charges = log.where(won).groupBy("advertisersid", "sessionid").agg(
        F.max(amount).alias("amount"), F.sum(amount).alias("logged"))
    return charges.groupBy("advertisersid").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("ad_cost"),
        F.sum("logged").alias("logged_cost"))


def click_attribution(log: DataFrame) -> DataFrame:
    """Each click with the latest impression of its advertiser that the user saw before it.

    Impressions are reduced to one for each second, then one ordered pass per user and
    advertiser carries the latest along; no click is paired with every impression.
    """
    events = identified_events(log).withColumn("at", seconds_of(F.col("requestdate"))) \
        .where("user_id is not null and at is not null")
    shown = events.where(is_impression() & F.col("advertisersid").isNotNull()) \
        .select("user_id", "advertisersid", "at").distinct() \
        .withColumn("sessionid", F.lit(None).cast("string")).withColumn("shown", F.col("at"))
    clicks = events.where(is_click()).select("user_id", "advertisersid", "at", "sessionid") \
        .withColumn("shown", F.lit(None).cast("bigint"))
    order = Window.partitionBy("user_id", "advertisersid").orderBy("at") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = clicks.withColumn("click", F.lit(True)).unionByName(shown.withColumn("click", F.lit(False)))
    latest = both.withColumn("seen", F.max("shown").over(order)).where("click")
    return latest.select("sessionid", "user_id", "advertisersid", time_of(F.col("at")).alias("clicked_at"),
                         time_of(F.col("seen")).alias("impression_at"), (F.col("at") - F.col("seen")).alias("delay_seconds"))


def column_profile(log: DataFrame) -> DataFrame:
    """Missing, blank and distinct values of every log column.

    Values are counted per column before anything else is asked of them, so a value that
    most rows share is one row after the first aggregation.
    """
    text = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"),
                              (F.col(name) + 0.0 if kind == "double" else F.col(name)).cast("string").alias("value"))
                     for name, kind in LOG_FIELDS])
    values = log.select(F.inline(text)).groupBy("column_name", "column_type", "value") \
        .agg(F.count(F.lit(1)).alias("rows"))
    blank = F.when(F.col("column_type") == "string", F.col("value").rlike(WHITE_SPACE)) \
        .otherwise(F.col("value").isin("0", "0.0", "-0.0"))
    return values.groupBy("column_name", "column_type").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("rows")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"))
