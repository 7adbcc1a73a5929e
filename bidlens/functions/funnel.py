"""The nine delivery-funnel metrics.

Each metric is one aggregate over a flat row condition, so a report computes all nine
in a single scan and a single partial + final aggregation.  Null flags and prices act
as 0 (a null condition is not counted); a NaN price makes its sum NaN.

    raw_requests    requestmode = 1 and processnode >= 1
    valid_requests  requestmode = 1 and processnode >= 2
    ad_requests     requestmode = 1 and processnode = 3
    bids            iseffective = 1 and isbilling = 1 and isbid = 1
    wins            iseffective = 1 and isbilling = 1 and iswin = 1 and adorderid != 0
    impressions     requestmode = 2 and iseffective = 1
    clicks          requestmode = 3 and iseffective = 1
    win_spend       sum of winprice / 1000 where iseffective = 1, isbilling = 1, iswin = 1
    ad_cost         sum of adpayment / 1000 under the same condition
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FUNNEL_INPUTS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid",
                 "iswin", "adorderid", "winprice", "adpayment"]

COUNT_METRICS = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                 "impressions", "clicks"]
SPEND_METRICS = ["win_spend", "ad_cost"]
FUNNEL_METRICS = COUNT_METRICS + SPEND_METRICS


def _conditions() -> dict[str, Column]:
    rm, pn = F.col("requestmode"), F.col("processnode")
    eff, bill = F.col("iseffective") == 1, F.col("isbilling") == 1
    won = eff & bill & (F.col("iswin") == 1)
    return {
        "raw_requests": (rm == 1) & (pn >= 1),
        "valid_requests": (rm == 1) & (pn >= 2),
        "ad_requests": (rm == 1) & (pn == 3),
        "bids": eff & bill & (F.col("isbid") == 1),
        "wins": won & (F.coalesce(F.col("adorderid"), F.lit(0)) != 0),
        "impressions": (rm == 2) & eff,
        "clicks": (rm == 3) & eff,
        "won": won,
    }


def funnel_contributions() -> list[Column]:
    """Each row's contribution to the nine metrics (1/0 counts, prices / 1000 or 0)."""
    cond = _conditions()
    counts = [F.when(cond[name], 1).otherwise(0).cast("bigint").alias(name)
              for name in COUNT_METRICS]
    win = F.when(cond["won"], F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000.0)
    cost = F.when(cond["won"], F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000.0)
    return counts + [win.otherwise(0.0).alias("win_spend"), cost.otherwise(0.0).alias("ad_cost")]


def with_funnel_metrics(log):
    """The log with its per-row funnel contributions as nine extra columns."""
    return log.select("*", *funnel_contributions())


def funnel_aggregates() -> list[Column]:
    """Aggregate expressions for the nine metrics, named as in ``FUNNEL_METRICS``."""
    cond = _conditions()
    counts = [F.count_if(cond[name]).alias(name) for name in COUNT_METRICS]
    win = F.sum(F.when(cond["won"], F.coalesce(F.col("winprice"), F.lit(0.0)))
                .otherwise(F.lit(0.0))) / 1000.0
    cost = F.sum(F.when(cond["won"], F.coalesce(F.col("adpayment"), F.lit(0.0)))
                 .otherwise(F.lit(0.0))) / 1000.0
    return counts + [win.alias("win_spend"), cost.alias("ad_cost")]


def merge_funnel_aggregates() -> list[Column]:
    """Re-aggregate partial funnel rows (already carrying the nine metrics)."""
    return ([F.sum(m).cast("bigint").alias(m) for m in COUNT_METRICS]
            + [F.sum(m).alias(m) for m in SPEND_METRICS])


def funnel_list_text() -> Column:
    """The metrics rendered as ``List(m1, ..., m9)`` with every value as a double."""
    parts = [F.col(m).cast("double").cast("string") for m in FUNNEL_METRICS]
    return F.concat(F.lit("List("), F.concat_ws(", ", *parts), F.lit(")"))
