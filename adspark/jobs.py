"""Names of the end-to-end jobs, for running them from the command line."""

from __future__ import annotations

from adspark.plans import deliveries, exports, geo, identity, lookups, metrics, prediction, reports, streams, tagging

_MODULES = (reports, lookups, tagging, identity, geo, exports, metrics, deliveries, prediction)

JOB_NAMES = (
    "region_counts kpi_by_region kpi_by_carrier kpi_by_network kpi_by_device_type kpi_by_os "
    "kpi_by_region_bid_flag kpi_by_os_bid_flag kpi_totals_win_flag kpi_totals_bid_flag "
    "kpi_rule_differences_by_region kpi_region_preview mean_win_price_by_app kpi_by_day top_apps_by_spend "
    "kpi_by_region_bid_flag_lines adhoc_sql_over_log "
    "read_app_dict read_stopwords upsert_app_dict resolved_app_names resolved_app_names_stored kpi_by_app "
    "kpi_by_app_stored "
    "slot_type_tag_counts slot_name_tag_counts app_tag_counts channel_tag_counts os_tag_counts network_tag_counts "
    "carrier_tag_counts keyword_tag_counts region_tag_counts area_tag_counts event_tag_counts user_key_counts "
    "device_id_sets daily_user_profiles upsert_daily_profiles profile_lines top_keywords approx_keyword_frequencies "
    "identity_edges identity_vertices device_components identity_component_member_rows component_size_histogram "
    "identity_profiles "
    "geocell_event_counts geocoder_areas event_area_lookup nearby_business_areas refresh_area_cache "
    "refresh_area_cache_from_replies area_tags_after_refresh "
    "ingest_log_to_parquet region_counts_json_export region_counts_to_jdbc kpi_by_region_json_export "
    "batch_latency distinct_devices_by_region approx_distinct_devices_by_region approx_distinct_users_by_app "
    "win_price_quantiles_by_province "
    "tag_audience_sizes device_id_sharing upsert_identity_profile_rows kpi_by_region_json_partitioned "
    "reach_and_frequency_by_advertiser "
    "raw_log_to_daily_profiles add_log_delivery daily_user_profile_rows merged_user_profiles "
    "identity_changes_by_day predict_ad_clicks win_probability_by_bid_price "
    "streaming_kpi_by_region streaming_hourly_kpis streaming_user_profiles"
).split()


def job(name: str):
    """The job function ``(spark, data_dir, ...) -> DataFrame`` called ``name``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    if name.startswith("streaming_"):
        return getattr(streams, name)
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
