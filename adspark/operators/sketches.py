"""Distinct counts and quantiles per group, exact and approximate.

The approximate versions use Spark's mergeable sketches (HyperLogLog for
distinct counts, Greenwald-Khanna summaries for quantiles): each task builds
a small sketch per group and only sketches are shuffled, so a hot group costs
one sketch per task instead of all its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.kpi import WIN_FLAG
from adspark.functions.parse import text
from adspark.operators.tags import identified_events, with_device_ids, with_user_key

# Base-2 logarithm of a full sketch's registers: 14 gives a standard error of 0.8%. Small groups keep small sketches.
SKETCH_LG_SIZE = 14
# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _region_devices(log: DataFrame) -> DataFrame:
    events = with_device_ids(identified_events(log))
    return events.select(
        text("provincename").alias("provincename"), text("cityname").alias("cityname"), F.explode("ids").alias("id")
    )


def distinct_devices_by_region(log: DataFrame) -> DataFrame:
    """Exact number of distinct prefixed device IDs per province and city.

    Deduplicating (region, id) first keeps every shuffle keyed by the pair,
    so a hot region is spread over many tasks.
    """
    pairs = _region_devices(log).distinct()
    return pairs.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("devices"))


def approx_distinct_devices_by_region(log: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    return _region_devices(log).groupBy("provincename", "cityname").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(lg_size))).cast("double").alias("devices_est")
    )


def approx_distinct_users_by_app(log: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    events = with_user_key(identified_events(log))
    return events.groupBy(text("appid").alias("appid")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_key", F.lit(lg_size))).cast("double").alias("users_est")
    )


def win_price_quantiles_by_province(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(provincename, n, p50, p90)`` of winprice over won, billed events."""
    won = log.where(WIN_FLAG.paid()).select(text("provincename").alias("provincename"), "winprice")
    q = F.percentile_approx("winprice", [0.5, 0.9], accuracy)
    agg = won.groupBy("provincename").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("provincename", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))
