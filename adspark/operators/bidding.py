"""How likely a bid is to win at each price.

A higher bid should never be less likely to win, but the share of won bids at
each single price jumps about. The estimate is therefore the rising curve
closest to the outcomes in squared distance: neighbouring prices whose shares
fall are pooled into one level until all levels rise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.session import ship_package
from adspark.sources.store import materialize

_CHANNEL, _PRICE = "adplatformproviderid", "bidprice"


def bids_by_price(log: DataFrame) -> DataFrame:
    """``(adplatformproviderid, bidprice, bids, wins)`` over billed bids with a finite price above 0."""
    made = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
    priced = (F.col(_PRICE) > 0) & (F.col(_PRICE) < F.lit(float("inf")))
    won = (F.col("iswin") == 1) & (F.col("adorderid") != 0)
    return log.where(made & priced).groupBy(_CHANNEL, _PRICE).agg(F.count(F.lit(1)).alias("bids"), F.count(F.when(won, 1)).alias("wins"))


def rising_levels(bids: list[int], wins: list[int]) -> list[tuple[int, int, int]]:
    """``(first position, bids, wins)`` of each level, the share of wins rising from level to level.

    Shares are compared as whole-number products, so the levels are exact.
    """
    levels: list[tuple[int, int, int]] = []
    for first, (b, w) in enumerate(zip(bids, wins, strict=True)):
        while levels and levels[-1][2] * b >= w * levels[-1][1]:
            first, more_b, more_w = levels.pop()
            b, w = b + more_b, w + more_w
        levels.append((first, b, w))
    return levels


def _pool_prices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each price the first price of its level among the neighbours in the same task."""
    rows = pd.concat([pd.DataFrame({_CHANNEL: [], _PRICE: [], "bids": [], "wins": []}, dtype="int64"), *batches])
    for _, prices in rows.groupby(_CHANNEL, sort=False):
        starts = [first for first, _, _ in rising_levels(prices["bids"].tolist(), prices["wins"].tolist())]
        lengths = [b - a for a, b in zip(starts, [*starts[1:], len(prices)], strict=True)]
        yield prices.assign(level=prices[_PRICE].iloc[starts].repeat(lengths).to_numpy())


def _pool_levels(levels: pd.DataFrame) -> pd.DataFrame:
    """The final share of wins for each first level of a channel."""
    levels = levels.sort_values("level")
    found = rising_levels(levels["bids"].tolist(), levels["wins"].tolist())
    ends = [*(first for first, _, _ in found[1:]), len(levels)]
    shares = [w / b for (first, b, w), end in zip(found, ends, strict=True) for _ in range(end - first)]
    return levels[[_CHANNEL, "level"]].assign(win_probability=shares)


def win_probabilities(spark: SparkSession, prices: DataFrame) -> DataFrame:
    """Adds ``win_probability`` to the rows of :func:`bids_by_price`.

    Pooling neighbours first and their levels afterwards gives the same curve
    as pooling all at once. So a channel's prices are spread over tasks by
    range, and only the levels of a channel come together in one task. Shares
    of whole numbers that rise all the way need ever larger numbers: n bids
    in a range have at most about n ** (2/3) levels, however many prices.
    """
    ship_package(spark)
    ranged = prices.repartitionByRange(_CHANNEL, _PRICE).sortWithinPartitions(_CHANNEL, _PRICE)
    schema = f"{_CHANNEL} int, {_PRICE} double, bids bigint, wins bigint, level double"
    pooled = materialize(spark, ranged.mapInPandas(_pool_prices, schema), "bid_price_levels")
    levels = pooled.groupBy(_CHANNEL, "level").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    curve = levels.groupBy(_CHANNEL).applyInPandas(_pool_levels, f"{_CHANNEL} int, level double, win_probability double")
    return pooled.join(curve, [_CHANNEL, "level"]).select(_CHANNEL, _PRICE, "bids", "wins", "win_probability")
