"""How likely a bid is to win, by its price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root, ship_package


def pooled(bids: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """The first member of each entry's pool, for entries in order of price.

    Neighbours are pooled as long as the dearer one wins no larger share of its bids; the pools'
    shares then rise, and they are the closest such curve.  Shares are compared as whole numbers.
    """
    starts: list[int] = []
    totals: list[tuple[int, int]] = []
    for at, (n, won) in enumerate(zip(bids.tolist(), wins.tolist())):
        start = at
        while totals and totals[-1][1] * n >= won * totals[-1][0]:
            n, won = n + totals[-1][0], won + totals[-1][1]
            start = starts.pop()
            totals.pop()
        starts.append(start)
        totals.append((n, won))
    return np.repeat(starts, np.diff([*starts, len(bids)])).astype(np.int64)


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby("adspacetype", dropna=False):
            first = pooled(rows["bids"].to_numpy(), rows["wins"].to_numpy())
            yield rows.assign(pool=rows["bidprice"].to_numpy()[first])


def _win_chances(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("pool")
    first = pooled(rows["bids"].to_numpy(), rows["wins"].to_numpy())
    sums = rows[["wins", "bids"]].groupby(first).transform("sum")
    return rows[["adspacetype", "pool"]].assign(win_chance=sums["wins"] / sums["bids"])


def bid_landscape(log: DataFrame) -> DataFrame:
    """``(adspacetype, bidprice, bids, win_chance)``: per slot type, the chance to win at a price.

    The chance never falls as the price rises, and of all such curves it is the one closest to
    the outcomes in least squares.  Bids without a price take no part.  Bids are counted per
    price first.  Runs of neighbouring prices are then pooled in parallel, and only the pools of
    a slot type meet in one task: pooling runs first does not change the result.
    """
    spark = log.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    price = F.col("bidprice") + 0.0  # one zero
    prices = log.where("iseffective = 1 and isbilling = 1 and isbid = 1") \
        .where(F.col("bidprice").isNotNull() & ~F.isnan("bidprice")) \
        .groupBy("adspacetype", price.alias("bidprice")) \
        .agg(F.count(F.lit(1)).alias("bids"), F.count_if(F.col("iswin") == 1).alias("wins"))
    schema = "adspacetype int, bidprice double, bids bigint, wins bigint, pool double"
    runs = prices.repartitionByRange("adspacetype", "bidprice") \
        .sortWithinPartitions("adspacetype", "bidprice").mapInPandas(_pool_batches, schema).checkpoint()
    chances = runs.groupBy("adspacetype", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins")) \
        .groupBy("adspacetype").applyInPandas(_win_chances, "adspacetype int, pool double, win_chance double") \
        .checkpoint().select(F.col("adspacetype").alias("_type"), F.col("pool").alias("_pool"), "win_chance")
    same = F.col("adspacetype").eqNullSafe(F.col("_type")) & (F.col("pool") == F.col("_pool"))
    return runs.join(chances, same).select("adspacetype", "bidprice", "bids", "win_chance")
