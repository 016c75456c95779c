"""Sketch and metrics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.operators.reach import reach_and_frequency
from adspark.operators import metrics, sketches
from adspark.plans.sql_fragments import DEVICE_IDS_SQL, IDENTIFIED_SQL, USER_KEY_SQL
from adspark.sources.tables import read_log_table, read_table

BATCH_LATENCY_SQL = """
with g as (
  select snapshot_id, try_cast(json_extract(body, '$.gauges') as map(varchar, json)) as m
  from metric_snapshots where json_valid(body)),
kv as (select snapshot_id, unnest(map_keys(m)) as k, unnest(map_values(m)) as v from g),
se as (
  select snapshot_id,
    count(*) filter (where suffix(k, 'lastReceivedBatch_processingStartTime')) as ns,
    count(*) filter (where suffix(k, 'lastReceivedBatch_processingEndTime')) as ne,
    max(json_extract(v, '$.value')::bigint) filter (where suffix(k, 'lastReceivedBatch_processingStartTime')) as s,
    max(json_extract(v, '$.value')::bigint) filter (where suffix(k, 'lastReceivedBatch_processingEndTime')) as e
  from kv group by 1)
select snapshot_id, e - s as duration_ms, strftime(make_timestamp(e * 1000), '%Y-%m-%d %H:%M:%S') as end_time
from se where ns = 1 and ne = 1 and s is not null and e is not null"""


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing time and UTC end time of the last received batch per metrics document."""
    return metrics.batch_latency(read_table(spark, data_dir, "metric_snapshots"))


DISTINCT_DEVICES_BY_REGION_SQL = f"""
select provincename, cityname, count(distinct id)::bigint as devices from (
  select coalesce(provincename, '') as provincename, coalesce(cityname, '') as cityname, unnest({DEVICE_IDS_SQL}) as id
  from ad_events where {IDENTIFIED_SQL})
group by 1, 2"""


def distinct_devices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct device IDs seen per province and city."""
    return sketches.distinct_devices_by_region(read_log_table(spark, data_dir, spread=True))


def approx_distinct_devices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct device IDs per province and city (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_devices_by_region(read_log_table(spark, data_dir, spread=True))


def approx_distinct_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user keys per app ID (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_users_by_app(read_log_table(spark, data_dir))


def win_price_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of win price per province over won, billed events."""
    return sketches.win_price_quantiles_by_province(read_log_table(spark, data_dir))


REACH_AND_FREQUENCY_BY_ADVERTISER_SQL = f"""
with u as (select advertisersid, {USER_KEY_SQL} as user_key,
    sum(case when requestmode = 2 and iseffective = 1 then 1 else 0 end)::bigint as impressions,
    sum(case when requestmode = 3 and iseffective = 1 then 1 else 0 end)::bigint as clicks
  from ad_events where {IDENTIFIED_SQL} group by 1, 2)
select advertisersid, impressions, count(*)::bigint as users, sum(clicks)::bigint as clicks
from u where impressions + clicks > 0 group by 1, 2"""


def reach_and_frequency_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser, how many users saw its ads once, twice and so on, and their clicks."""
    return reach_and_frequency(read_log_table(spark, data_dir))
