"""Streams that follow advertisers: clicks matched with impressions, and warnings about spend.

``spend_alert_stream`` keeps, in Spark's own state, one small summary per advertiser and hour: the
first and last charge and the amount.  Every batch stores the summaries it changed by day, then
decides anew about the days that its charges, or the time it brought along, can affect.  Only
differences from the alerts known so far are written, as raised or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.operators.audience import is_click, is_impression, seconds_of, time_of
from bidlens.operators.identity import identified_events
from bidlens.sinks.files import exists, read_small_text, write_small_text
from bidlens.streaming.common import BATCH_COL, latest_per_key, run_until_caught_up

DAY = 86_400
SPEND_HOURS = f"advertisersid int, hour bigint, first bigint, last bigint, amount double, day bigint, {BATCH_COL} bigint"
ALERTS = f"advertisersid int, kind string, at bigint, raised boolean, day bigint, {BATCH_COL} bigint"


def impression_click_stream(shown_log: DataFrame, clicked_log: DataFrame, output_path: str, checkpoint: str,
                            within: int = DAY, lateness: str = "48 hours") -> None:
    """Appends every pair of an impression and a click by the same user on the same advertiser's ad,
    the click at most ``within`` seconds later.

    Both streams may run late by ``lateness``.  Past it, rows are dropped and those that no later row
    can match leave the state, so the state holds about ``within`` plus ``lateness`` of events.
    """
    def side(log: DataFrame, wanted: Column, at: str, name: str, time: str) -> DataFrame:
        timed = identified_events(log.where(wanted)).select(
            F.col("user_id").alias(f"{name}_user"), F.col("advertisersid").alias(f"{name}_advertiser"),
            F.timestamp_seconds(seconds_of(F.col("requestdate"))).alias(at),
            F.col("sessionid").alias(f"{name}_session"), F.col("requestdate").alias(time))
        return timed.dropna(subset=[f"{name}_user", f"{name}_advertiser", at]).withWatermark(at, lateness)

    shown = side(shown_log, is_impression(), "shown", "impression", "impression_at")
    clicked = side(clicked_log, is_click(), "clicked", "click", "clicked_at")
    pairs = shown.join(clicked, F.expr(
        "impression_user = click_user and impression_advertiser = click_advertiser "
        f"and clicked >= shown and clicked <= shown + interval {within} seconds"))
    writer = pairs.select(
        F.col("click_user").alias("user_id"), F.col("click_advertiser").alias("advertisersid"),
        "impression_session", "click_session", "impression_at", "clicked_at") \
        .writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    run_until_caught_up(writer, output_path)


def _read_days(spark: SparkSession, root: str, days: set[int], schema: str, before: int) -> DataFrame:
    """Rows of the named days that batches before ``before`` wrote; no other day's folder is opened."""
    paths = [p for p in (f"{root}/day={d}" for d in sorted(days)) if exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).where(F.col(BATCH_COL) < before)


def _write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Writes a batch's rows by day; a repeated batch replaces what it wrote before."""
    rows.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day", BATCH_COL).parquet(root)


def spend_alerts(hours: DataFrame, now: int) -> DataFrame:
    """``(advertisersid, kind, at)`` from hourly summaries, ``now`` being the latest time in the log.

    ``stopped``: a charge without another in the day after it.  ``jumped``: an hour with more spend than
    the 24 before it, which must hold a charge.  Differences within rounding do not count.
    """
    order = Window.partitionBy("advertisersid").orderBy("hour")
    earlier = order.rangeBetween(-24, -1)
    size = F.abs("amount")
    seen = hours.select(
        "advertisersid", "hour", "last", "amount", F.lead("first").over(order).alias("next"),
        F.sum("amount").over(earlier).alias("before"), (size + F.coalesce(F.sum(size).over(earlier), F.lit(0.0))).alias("scale"))
    stopped = (F.col("last") + DAY <= now) & (F.col("next").isNull() | (F.col("next") > F.col("last") + DAY))
    jumped = F.col("amount") - F.col("before") > F.col("scale") * 1e-9
    kinds = F.array(F.when(stopped, F.struct(F.lit("stopped").alias("kind"), F.col("last").alias("at"))),
                    F.when(jumped, F.struct(F.lit("jumped").alias("kind"), (F.col("hour") * 3600).alias("at"))))
    return seen.select("advertisersid", F.inline(F.array_compact(kinds)))


def spend_alert_stream(log: DataFrame, output_path: str, checkpoint: str) -> None:
    """Raises alerts about advertisers' spend while the log arrives, and withdraws those that late
    rows refute; :func:`current_alerts` reads the outcome.

    Late rows count at the time they name however late they are, so summaries are kept for good:
    at most one for each advertiser and hour.
    """
    at = seconds_of(F.col("requestdate"))
    charged = F.coalesce((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1), F.lit(False)) \
        & F.col("advertisersid").isNotNull()
    amount = F.when(F.isnan("adpayment"), 0.0).otherwise(F.coalesce("adpayment", F.lit(0.0))) / 1000
    # Every row also counts for a summary without advertiser, whose last time is the stream's clock.
    keys = F.array_compact(F.array(F.struct(F.lit(None).cast("int").alias("advertisersid"), F.lit(None).cast("bigint").alias("hour")),
                                   F.when(charged, F.struct("advertisersid", F.floor(F.col("at") / 3600).alias("hour")))))
    timed = log.select("advertisersid", "iseffective", "isbilling", "iswin", amount.alias("amount"), at.alias("at")) \
        .where("at is not null")
    hours = timed.select("at", "amount", F.inline(keys)).groupBy("advertisersid", "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("amount").alias("amount"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, clocks = batch.sparkSession, f"{checkpoint}/clock"
        batch = batch.withColumn("day", F.floor(F.col("hour") / 24)).persist()
        try:
            clock = batch.where("hour is null").select("last").first()
            if clock is None:
                return
            earlier = int(read_small_text(spark, f"{clocks}/last-{batch_id - 1}")) \
                if exists(spark, f"{clocks}/last-{batch_id - 1}") else None
            changed = batch.where("hour is not null")
            days = {r["day"] for r in changed.select("day").distinct().collect()}
            # A charge matters to the day before and after it; passing time to charges one day back.
            due = {(clock["last"] - DAY) // DAY}
            if earlier is not None:
                due = set(range((earlier - DAY) // DAY, (clock["last"] - DAY) // DAY + 1))
            open_days = {d + k for d in days for k in (-2, -1, 0, 1)} | due
            _write_batch(changed, f"{output_path}/hours", batch_id)
            near = _read_days(spark, f"{output_path}/hours", {d + k for d in open_days for k in (-1, 0, 1, 2)},
                              SPEND_HOURS, batch_id + 1)
            here = F.floor(F.col("at") / DAY)
            true_now = spend_alerts(latest_per_key(near, ["advertisersid", "hour"]), clock["last"]) \
                .withColumn("day", here).where(F.col("day").isin(sorted(open_days)))
            keys = ["advertisersid", "kind", "at", "day"]
            known = latest_per_key(_read_days(spark, f"{output_path}/alerts", open_days, ALERTS, batch_id), keys) \
                .where("raised").select(*keys)
            news = true_now.withColumn("now", F.lit(True)).join(known.withColumn("known", F.lit(True)), keys, "full") \
                .where("now is null or known is null").select(*keys, F.col("now").isNotNull().alias("raised"))
            _write_batch(news, f"{output_path}/alerts", batch_id)
            write_small_text(spark, f"{clocks}/last-{batch_id}", str(clock["last"]))
        finally:
            batch.unpersist()

    writer = hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    run_until_caught_up(writer)


def current_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The alerts that stand after all batches."""
    if not exists(spark, f"{output_path}/alerts"):
        return spark.createDataFrame([], "advertisersid int, kind string, at string")
    alerts = spark.read.schema(ALERTS).parquet(f"{output_path}/alerts")
    return latest_per_key(alerts, ["advertisersid", "kind", "at"]).where("raised") \
        .select("advertisersid", "kind", time_of(F.col("at")).alias("at"))
