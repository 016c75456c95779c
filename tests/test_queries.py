"""Every job with a DuckDB check statement agrees with DuckDB over the same tables.

Runs on the sf0.01 tables and on the small odd copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck

JOBS = [
    ("reports", n)
    for n in (
        "region_counts kpi_by_region kpi_by_carrier kpi_by_network kpi_by_device_type kpi_by_os "
        "kpi_by_region_bid_flag kpi_by_os_bid_flag kpi_totals_win_flag kpi_totals_bid_flag "
        "kpi_rule_differences_by_region kpi_region_preview mean_win_price_by_app kpi_by_day top_apps_by_spend "
        "kpi_by_region_bid_flag_lines adhoc_sql_over_log"
    ).split()
] + [
    ("lookups", n)
    for n in (
        "read_app_dict read_stopwords upsert_app_dict resolved_app_names resolved_app_names_stored "
        "kpi_by_app kpi_by_app_stored"
    ).split()
] + [
    ("tagging", n)
    for n in (
        "slot_type_tag_counts slot_name_tag_counts app_tag_counts channel_tag_counts os_tag_counts "
        "network_tag_counts carrier_tag_counts keyword_tag_counts region_tag_counts area_tag_counts "
        "event_tag_counts user_key_counts device_id_sets daily_user_profiles upsert_daily_profiles "
        "profile_lines top_keywords daily_user_profile_rows merged_user_profiles"
    ).split()
] + [
    ("identity", n)
    for n in (
        "identity_edges identity_vertices device_components identity_component_member_rows "
        "component_size_histogram identity_profiles tag_audience_sizes device_id_sharing upsert_identity_profile_rows"
    ).split()
] + [
    ("geo", n)
    for n in (
        "geocell_event_counts geocoder_areas event_area_lookup nearby_business_areas refresh_area_cache "
        "refresh_area_cache_from_replies area_tags_after_refresh"
    ).split()
] + [
    ("exports", n)
    for n in "ingest_log_to_parquet region_counts_json_export region_counts_to_jdbc kpi_by_region_json_export kpi_by_region_json_partitioned".split()
] + [("deliveries", "raw_log_to_daily_profiles"), ("deliveries", "add_log_delivery"), ("prediction", "win_probability_by_bid_price")] + [("metrics", n) for n in "batch_latency distinct_devices_by_region reach_and_frequency_by_advertiser".split()] + [
    ("streams", n) for n in "streaming_kpi_by_region streaming_hourly_kpis streaming_user_profiles".split()
]


def _run(spark, data_dir, module, name, tmp_path):
    m = importlib.import_module(f"adspark.plans.{module}")
    job = getattr(m, name)
    kwargs = {"stream_dir": str(tmp_path / "stream")} if module == "streams" else {}
    return job(spark, data_dir, **kwargs), getattr(m, f"{name.upper()}_SQL")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_duckdb_sf001(spark, sf001, module, name, tmp_path):
    df, sql = _run(spark, sf001, module, name, tmp_path)
    assert_same_rows(df, duck(sf001), sql)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_duckdb_odd(spark, odd, module, name, tmp_path):
    df, sql = _run(spark, odd, module, name, tmp_path)
    assert_same_rows(df, duck(odd), sql)


LOOKUP_JOBS = [
    ("tagging", n)
    for n in "app_tag_counts area_tag_counts event_tag_counts daily_user_profiles profile_lines".split()
] + [("identity", "identity_vertices"), ("identity", "identity_profiles"), ("geo", "area_tags_after_refresh"), ("streams", "streaming_user_profiles")]


@pytest.mark.parametrize("module,name", LOOKUP_JOBS, ids=[n for _, n in LOOKUP_JOBS])
def test_tags_match_duckdb_without_broadcasting(spark, odd, module, name, tmp_path):
    """Lookups too large to broadcast give the same rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df, sql = _run(spark, odd, module, name, tmp_path)
        assert_same_rows(df, duck(odd), sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
