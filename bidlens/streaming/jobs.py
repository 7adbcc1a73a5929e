"""Structured Streaming versions of the ingest, report, dedup and profile jobs.

Every job takes a source stream, an output path and a checkpoint path.  The
checkpoint holds source offsets and operator state (use a RocksDB state store for
large state), so a stopped job restarts where it stopped without losing or repeating
input.  ``run_*`` helpers process what is available and stop; pass
``trigger(processingTime=...)`` semantics by starting the writer yourself instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.funnel import FUNNEL_INPUTS, funnel_aggregates
from bidlens.functions.parsing import exact_time
from bidlens.functions.replies import type_pieces
from bidlens.operators import ingest as IG
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import resolve_app_name
from bidlens.operators.profiles import render_profiles
from bidlens.operators.replies import poi_rows
from bidlens.operators.tags import event_tags, merge_tag_weights
from bidlens.sinks.files import exists
from bidlens.sinks.profile_store import add_profiles, upsert_day
from bidlens.streaming.common import BATCH_COL, append_changes, latest_per_key, run_until_caught_up


def ingest_stream(lines: DataFrame, output_path: str, checkpoint: str) -> None:
    """Appends typed kept lines to a Parquet folder; the file sink's commit log makes
    every line land exactly once across restarts."""
    writer = (IG.typed_log(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_until_caught_up(writer, output_path)


def dedup_sessions_stream(log: DataFrame, output_path: str, checkpoint: str,
                          lateness: str | None = None) -> None:
    """Appends one row per distinct session id.

    Without ``lateness`` every session id seen is kept in state, so repeats arriving at
    any delay are removed.  With a lateness bound (for example ``'2 days'``) state is
    dropped once request time passes it, which bounds state but lets later repeats
    through.
    """
    if lateness:
        ts = F.try_to_timestamp(exact_time(F.col("requestdate")), F.lit("yyyy-MM-dd HH:mm:ss"))
        deduped = (log.withColumn("_ts", ts).withWatermark("_ts", lateness)
                   .dropDuplicatesWithinWatermark(["sessionid"]).drop("_ts"))
    else:
        deduped = log.dropDuplicates(["sessionid"])
    writer = (deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    run_until_caught_up(writer, output_path)


def funnel_stream(log: DataFrame, keys: list, changes_path: str, checkpoint: str) -> None:
    """Maintains the nine funnel metrics per key; each batch appends updated totals."""
    totals = log.groupBy(*keys).agg(*funnel_aggregates())
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(changes_path)))
    run_until_caught_up(writer)


def region_funnel_stream(log: DataFrame, changes_path: str, checkpoint: str) -> None:
    funnel_stream(log.select("provincename", "cityname", *FUNNEL_INPUTS),
                  ["provincename", "cityname"], changes_path, checkpoint)


def media_funnel_stream(log: DataFrame, entries: DataFrame, changes_path: str,
                        checkpoint: str) -> None:
    """Funnel per resolved app name; the dictionary is a static table joined per row."""
    named = resolve_app_name(log.select("appid", "appname", *FUNNEL_INPUTS), entries, "_name")
    funnel_stream(named.drop("appname").withColumnRenamed("_name", "appname"),
                  ["appname"], changes_path, checkpoint)


def poi_count_stream(replies: DataFrame, changes_path: str, checkpoint: str) -> None:
    """POI counts by area and type piece; malformed bodies simply yield no POIs."""
    p = poi_rows(replies)
    area = F.when(~F.col("businessarea").eqNullSafe("[]"),
                  F.array(F.struct(F.lit("area").alias("kind"),
                                   F.col("businessarea").alias("name"))))
    pieces = F.transform(type_pieces(F.col("type")),
                         lambda t: F.struct(F.lit("type").alias("kind"), t.alias("name")))
    keys = F.concat(F.coalesce(area, F.array().cast("array<struct<kind:string,name:string>>")),
                    pieces)
    counts = p.select(F.inline(keys)).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("ct"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(changes_path)))
    run_until_caught_up(writer)


def hourly_funnel_stream(log: DataFrame, output_path: str, checkpoint: str,
                         lateness: str = "36 hours") -> None:
    """Hourly funnel by request time, appended once an hour closes.

    An hour closes when the largest request time seen passes its end by ``lateness``;
    rows arriving for a closed hour are dropped, and rows without a well-formed
    request time have no hour.  Devices deliver events up to a day and more after the
    request, hence the long default.
    """
    ts = F.try_to_timestamp(exact_time(F.col("requestdate")), F.lit("yyyy-MM-dd HH:mm:ss"))
    timed = log.select(ts.alias("ts"), *FUNNEL_INPUTS).where(F.col("ts").isNotNull())
    hourly = (timed.withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour")).agg(*funnel_aggregates()))
    out = hourly.select(F.date_format("window.start", "yyyy-MM-dd HH:mm:ss").alias("hour"),
                        *[c for c in hourly.columns if c != "window"])
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    run_until_caught_up(writer, output_path)


WEIGHT_CHANGES = f"user_id string, tag string, weight bigint, bucket int, {BATCH_COL} bigint"
USER_BUCKETS = 256
MAX_VERSIONS = 100


def profile_upsert_stream(log: DataFrame, entries: DataFrame, stop_words: DataFrame,
                          store_path: str, day: str, checkpoint: str) -> None:
    """Keeps the day's profiles in the store current as events arrive.

    Spark's own aggregation state holds the weight of every (user, tag).  Each batch appends
    the weights it changed to a change log beside that state, divided into buckets of users, and
    reads only the buckets of the users it touched to render their profiles.  These are added to
    the store as a new version, so a batch never rewrites the day; every ``MAX_VERSIONS`` batches
    the versions are made part of it.  The store so equals the daily job over all rows seen; a
    replayed batch repeats the same changes and the same upsert.
    """
    changes_path = f"{checkpoint}/tag-weights"
    weights = merge_tag_weights(event_tags(log, entries, stop_words)) \
        .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One task for each bucket, and with it one file; a repeated batch replaces its own.
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).repartition("bucket").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL, "bucket").parquet(changes_path)
        changes = spark.read.schema(WEIGHT_CHANGES).parquet(changes_path).where(F.col(BATCH_COL) <= batch_id)
        new = changes.where(F.col(BATCH_COL) == batch_id)
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not buckets:
            return
        near = changes.where(F.col("bucket").isin(buckets)).drop("bucket")
        latest = latest_per_key(near.join(new.select("user_id").distinct(), "user_id", "left_semi"), ["user_id", "tag"])
        profiles = render_profiles(latest)
        if not exists(spark, store_path):
            upsert_day(spark, profiles, store_path, day)
        elif add_profiles(spark, profiles, store_path, day) >= MAX_VERSIONS:
            upsert_day(spark, profiles.limit(0), store_path, day)

    writer = (weights.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    run_until_caught_up(writer)


CAP_CHANGES = f"day string, user_id string, advertisersid int, impressions bigint, {BATCH_COL} bigint"


def frequency_cap_stream(log: DataFrame, changes_path: str, checkpoint: str, cap: int = 3) -> None:
    """Keeps a list of users who saw an advertiser's ads ``cap`` times or more on a day.

    The state is one count per day, user and advertiser.  It is kept for every day, so late rows
    still count on the day they name.  Each batch appends the counts it raised to ``cap`` or beyond.
    """
    day = F.substring(exact_time(F.col("requestdate")), 1, 10)
    seen = identified_events(log.where("requestmode = 2 and iseffective = 1")) \
        .select(day.alias("day"), "user_id", "advertisersid").dropna()
    counts = seen.groupBy("day", "user_id", "advertisersid").agg(F.count(F.lit(1)).alias("impressions"))
    writer = (counts.where(F.col("impressions") >= cap).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(append_changes(changes_path)))
    run_until_caught_up(writer)


def read_changes(spark: SparkSession, changes_path: str, keys: list[str]) -> DataFrame:
    return latest_per_key(spark.read.parquet(changes_path), keys)
