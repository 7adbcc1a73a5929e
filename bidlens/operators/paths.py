"""What each ad slot type contributes to clicks, from the paths of impressions that lead to them.

Paths form an absorbing Markov chain: from ``start`` over the slot types a user saw to ``click`` or, when
the user's events end without one, to ``none``.  Steps are counted on Spark.  What is left is one row
for each pair of slot types, from which the chances follow by a small system of equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.audience import is_click, is_impression, seconds_of
from bidlens.operators.identity import identified_events

START, CLICK, NONE = "start", "click", "none"
CHUNK_SECONDS = 3600
MAX_STATES, MAX_STEPS = 2_000, 1_000_000  # far above any list of slot types


def path_steps(log: DataFrame) -> DataFrame:
    """``(source, target, steps)``: how often a state follows another over all users' paths.

    A user's events are put in order hour by hour, and only the first and last state of each hour meet
    those of other hours, so a busy device's events are shared by many tasks.
    """
    kind = F.when(is_click(), 1).when(is_impression(), 0)
    events = identified_events(log).select(
        "user_id", seconds_of(F.col("requestdate")).alias("at"), kind.alias("clicked"),
        F.when(kind == 0, F.col("adspacetype")).alias("slot")).where("user_id is not null and at is not null and clicked is not null")
    state = F.when(F.col("clicked") == 1, CLICK).otherwise(F.coalesce(F.col("slot").cast("string"), F.lit("null")))
    moments = events.groupBy("user_id", "at", "clicked", "slot").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("state", state).withColumn("hour", F.floor(F.col("at") / CHUNK_SECONDS))
    order = Window.partitionBy("user_id", "hour").orderBy("at", "clicked", F.asc_nulls_first("slot"))
    inside = moments.select("state", "n", F.lag("state").over(order).alias("before"))
    first, last = (f(F.struct("at", "clicked", F.col("slot").isNotNull().alias("known"), "slot", "state"))["state"]
                   for f in (F.min, F.max))
    hours = moments.groupBy("user_id", "hour").agg(first.alias("first"), last.alias("last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    joints = hours.select("last", "first", F.coalesce(F.lag("last").over(by_hour), F.lit(START)).alias("before"),
                          F.lead("hour").over(by_hour).isNull().alias("ends"))

    def after(source: Column) -> Column:
        return F.when(source == CLICK, START).otherwise(source)

    def step(source: Column, target: Column, n: Column) -> Column:
        return F.struct(after(source).alias("source"), target.alias("target"), n.cast("bigint").alias("n"))

    one, here = F.lit(1), F.col("state")
    steps = inside.select(F.inline(F.array(
        step(F.coalesce("before", F.lit("")), here, F.when(F.col("before").isNotNull(), one).otherwise(0)),
        step(here, here, F.col("n") - 1)))) \
        .unionByName(joints.select(F.inline(F.array(
            step(F.col("before"), F.col("first"), one),
            step(F.col("last"), F.lit(NONE), (F.col("ends") & (F.col("last") != CLICK)).cast("int"))))))
    return steps.where("n > 0").groupBy("source", "target").agg(F.sum("n").alias("steps"))


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """The share of clicks that needs each slot type, from counted steps (null without any click)."""
    slots = sorted({s for step in steps for s in step[:2]} - {START, CLICK, NONE})
    at = {name: i for i, name in enumerate([START, *slots])}
    if len(at) > MAX_STATES or len(steps) > MAX_STEPS:
        raise ValueError(f"{len(slots)} slot types are too many for one system of equations")
    moves, clicks = np.zeros((len(at), len(at))), np.zeros(len(at))
    total = np.zeros(len(at))
    for source, target, n in steps:
        total[at[source]] += n
        if target == CLICK:
            clicks[at[source]] += n
        elif target != NONE:
            moves[at[source], at[target]] += n
    total[total == 0] = 1
    visits = np.linalg.inv(np.eye(len(at)) - moves / total[:, None])
    chance = visits @ (clicks / total)
    # Without a slot type, exactly those paths fail that reach it and click afterwards.
    return {s: float(visits[0, i] / visits[i, i] * chance[i] / chance[0]) if chance[0] > 0 else None
            for s, i in at.items() if s != START}


def slot_removal_effect(log: DataFrame) -> DataFrame:
    """``(adspacetype, removal_effect, lost_clicks)`` for every slot type with an impression."""
    steps = [tuple(r) for r in path_steps(log).limit(MAX_STEPS + 1).collect()]
    clicks = sum(n for _, target, n in steps if target == CLICK)
    rows = [(None if s == "null" else int(s), effect, None if effect is None else effect * clicks)
            for s, effect in removal_effects(steps).items()]
    return log.sparkSession.createDataFrame(rows, "adspacetype int, removal_effect double, lost_clicks double")
