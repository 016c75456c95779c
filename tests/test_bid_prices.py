"""The share of bids won at each price: exact for every split of the prices over tasks."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from adspark.operators import bidding

COLUMNS = "adplatformproviderid int, bidprice double, bids bigint, wins bigint"


def closest_rising_curve(prices):
    """For each price the largest, over starts up to it, of the smallest share over ends from it."""
    share = lambda a, b: Fraction(sum(p[1] for p in prices[a : b + 1]), sum(p[0] for p in prices[a : b + 1]))
    n = len(prices)
    return [float(max(min(share(a, b) for b in range(i, n)) for a in range(i + 1))) for i in range(n)]


def test_win_probabilities_match_brute_force_when_prices_are_spread_over_tasks(spark):
    rng = random.Random(4)
    channels = {0: 40, 7: 25, 8: 1}
    prices = {c: [(b := rng.randrange(1, 9), rng.randrange(b + 1)) for _ in range(n)] for c, n in channels.items()}
    rows = [(c, i + 0.5, b, w) for c, found in prices.items() for i, (b, w) in enumerate(found)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = bidding.win_probabilities(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows)
    for channel, found in prices.items():
        curve = [r.win_probability for r in sorted(r for r in got if r.adplatformproviderid == channel)]
        assert curve == pytest.approx(closest_rising_curve(found))
        assert sum(b * p for (b, _), p in zip(found, curve, strict=True)) == pytest.approx(sum(w for _, w in found))


def test_no_bids_give_no_prices(spark):
    got = bidding.win_probabilities(spark, spark.createDataFrame([], COLUMNS))
    assert got.columns == ["adplatformproviderid", "bidprice", "bids", "wins", "win_probability"] and not got.collect()
