"""Reach and frequency: how many users saw an advertiser's ads how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.operators.tags import identified_events, with_user_key


def reach_and_frequency(log: DataFrame) -> DataFrame:
    """``(advertisersid, impressions, users, clicks)`` over identified events.

    ``users`` counts those with exactly that many impressions; ``clicks`` are
    theirs together. Users who only clicked stand at 0 impressions.
    """
    count = lambda mode: F.sum(F.when((F.col("requestmode") == mode) & (F.col("iseffective") == 1), 1).otherwise(0))
    users = with_user_key(identified_events(log)).groupBy("advertisersid", "user_key").agg(count(2).alias("impressions"), count(3).alias("clicks"))
    seen = users.where("impressions + clicks > 0")
    return seen.groupBy("advertisersid", "impressions").agg(F.count(F.lit(1)).alias("users"), F.sum("clicks").alias("clicks"))
