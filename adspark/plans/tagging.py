"""Tagging jobs: tag counts per family, user keys, device ID lists and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.functions.ids import device_ids, is_identified, user_key
from adspark.operators import kpi, profiles, tags
from adspark.plans.sql_fragments import (
    DEVICE_IDS_SQL,
    EVENT_TAGS_SQL,
    IDENTIFIED_SQL,
    USER_KEY_SQL,
    family_counts_sql,
)
from adspark.session import store_dir
from adspark.sources import dictionaries, store
from adspark.sources.tables import read_log_table, read_table

DEFAULT_DAY = "2026-03-08"


def load_sides(spark: SparkSession, data_dir: str) -> tags.TagSides:
    """The app dictionary, stop words and area cache of a data folder."""
    return tags.TagSides(
        app_dict=dictionaries.read_app_dict(read_table(spark, data_dir, "app_dict_lines")),
        stopwords=dictionaries.read_stopwords(read_table(spark, data_dir, "stopwords")),
        area_cache=dictionaries.read_area_cache(read_table(spark, data_dir, "area_cache")),
    )


def family_tag_counts(spark: SparkSession, data_dir: str, families: tuple[str, ...]) -> DataFrame:
    log = read_log_table(spark, data_dir, spread=True)
    sides = load_sides(spark, data_dir)
    return tags.tag_counts(tags.event_tags(log, sides, families=families))


SLOT_TYPE_TAG_COUNTS_SQL = family_counts_sql(("slot_type",))


def slot_type_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot type tags (LC..) over identified events."""
    return family_tag_counts(spark, data_dir, ("slot_type",))


SLOT_NAME_TAG_COUNTS_SQL = family_counts_sql(("slot_name",))


def slot_name_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot name tags (LN..) over identified events."""
    return family_tag_counts(spark, data_dir, ("slot_name",))


APP_TAG_COUNTS_SQL = family_counts_sql(("app",))


def app_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tags (APP..) over identified events, names filled from the dictionary."""
    return family_tag_counts(spark, data_dir, ("app",))


CHANNEL_TAG_COUNTS_SQL = family_counts_sql(("channel",))


def channel_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-channel tags (CN..) over identified events."""
    return family_tag_counts(spark, data_dir, ("channel",))


OS_TAG_COUNTS_SQL = family_counts_sql(("os",))


def os_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system tags over identified events."""
    return family_tag_counts(spark, data_dir, ("os",))


NETWORK_TAG_COUNTS_SQL = family_counts_sql(("network",))


def network_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-type tags over identified events."""
    return family_tag_counts(spark, data_dir, ("network",))


CARRIER_TAG_COUNTS_SQL = family_counts_sql(("carrier",))


def carrier_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier tags over identified events."""
    return family_tag_counts(spark, data_dir, ("carrier",))


KEYWORD_TAG_COUNTS_SQL = family_counts_sql(("keyword",))


def keyword_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags (K..) over identified events, stop words removed."""
    return family_tag_counts(spark, data_dir, ("keyword",))


REGION_TAG_COUNTS_SQL = family_counts_sql(("region",))


def region_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province (ZP..) and city (ZC..) tags over identified events."""
    return family_tag_counts(spark, data_dir, ("region",))


AREA_TAG_COUNTS_SQL = family_counts_sql(("area",))


def area_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags over identified events, from the area cache by geocell."""
    return family_tag_counts(spark, data_dir, ("area",))


EVENT_TAG_COUNTS_SQL = family_counts_sql(None)


def event_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten tag families of each identified event, counted together."""
    return family_tag_counts(spark, data_dir, tags.FAMILIES)


USER_KEY_COUNTS_SQL = f"""
select {USER_KEY_SQL} as user_key, count(*)::bigint as events from ad_events where {IDENTIFIED_SQL} group by 1"""


def user_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified events per user key."""
    log = read_log_table(spark, data_dir, spread=True)
    return log.where(is_identified()).groupBy(user_key().alias("user_key")).agg(F.count(F.lit(1)).alias("events"))


DEVICE_ID_SETS_SQL = f"""
select {DEVICE_IDS_SQL} as ids, count(*)::bigint as events from ad_events where {IDENTIFIED_SQL} group by 1"""


def device_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kind-prefixed device ID lists of identified events, with event counts."""
    log = read_log_table(spark, data_dir, spread=True)
    return log.where(is_identified()).groupBy(device_ids().alias("ids")).agg(F.count(F.lit(1)).alias("events"))


def user_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.user_profiles(read_log_table(spark, data_dir, spread=True), load_sides(spark, data_dir))


DAILY_USER_PROFILES_SQL = f"""{EVENT_TAGS_SQL}
select s.user_key, t.tag, count(*)::bigint as weight from tags t join src s using (ev) group by 1, 2"""


def daily_user_profiles(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store_path: str | None = None
) -> DataFrame:
    """Tag the day's identified events, sum weights per (user_key, tag), upsert the day's profiles.

    The caller picks the day's input; ``day`` labels the stored rows. The
    profile rows are computed once, written, and both the upsert and the
    returned result read them back.
    """
    rows = store.materialize(spark, user_profile_rows(spark, data_dir), "user_profiles")
    write_daily_profiles(spark, data_dir, rows, day, store_path)
    return rows


def write_daily_profiles(
    spark: SparkSession, data_dir: str, rows: DataFrame, day: str, store_path: str | None = None
) -> DataFrame:
    """Upserts ``rows`` for ``day`` into the profile store seeded by ``profile_store``.

    Only the written users' rows are added; all other rows are neither rewritten nor lost.
    Returns the whole stored table as it reads after the write.
    """
    path = store_path or store_dir(spark, "profile_store", data_dir)
    new = profiles.pack_profiles(rows).select("user_key", F.lit(day).alias("day"), "tags")
    store.append_write(new, path, by=["day"])
    base = read_table(spark, data_dir, "profile_store").select("user_key", "day", "tags").dropDuplicates(["user_key", "day"])
    return store.read_store(spark, path, ["user_key", "day"], base)


UPSERT_DAILY_PROFILES_SQL = f"""
with p as ({DAILY_USER_PROFILES_SQL}),
new as (select user_key, '{DEFAULT_DAY}' as day, list_sort(list({{'tag': tag, 'weight': weight}})) as tags
        from p group by user_key),
stored as (select distinct on (user_key, day) user_key, day, tags from profile_store)
select user_key, day, tags from stored
where not (day = '{DEFAULT_DAY}' and user_key in (select user_key from new))
union all
select user_key, day, tags from new"""


def upsert_daily_profiles(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store_path: str | None = None
) -> DataFrame:
    """Stores the day's user profiles: the day's rows of written users replaced, all else kept."""
    rows = store.materialize(spark, user_profile_rows(spark, data_dir), "user_profiles")
    return write_daily_profiles(spark, data_dir, rows, day, store_path)


PROFILE_LINES_SQL = f"""
select user_key, string_agg('(' || tag || ',' || weight || ')', ',' order by tag) as tags
from ({DAILY_USER_PROFILES_SQL}) group by user_key"""


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's profile as one text of (tag,weight) pairs in tag order."""
    return profiles.profile_lines(user_profile_rows(spark, data_dir))


TOP_KEYWORDS_SQL = f"""
select (row_number() over (order by weight desc, tag))::int as rank, tag, weight
from ({KEYWORD_TAG_COUNTS_SQL}) order by rank limit 50"""


def top_keywords(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent keyword tags over identified events."""
    counts = keyword_tag_counts(spark, data_dir)
    return kpi.ranked(counts, [F.col("weight").desc(), F.col("tag").asc()], n)


def approx_keyword_frequencies(spark: SparkSession, data_dir: str, support: float = 0.0005) -> DataFrame:
    """Weights of the frequent keyword tags: every tag with at least ``support`` of the total weight.

    The counts come from one partially aggregated group-by, so they carry no
    error; tags under the support threshold are left out.
    """
    counts = store.materialize(spark, keyword_tag_counts(spark, data_dir), "keyword_tag_counts")
    total = counts.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    return counts.where(F.col("weight") >= F.lit(support * total)).select(
        "tag", F.col("weight").cast("double").alias("weight_est")
    )


def store_profile_rows(spark: SparkSession, data_dir: str, rows: DataFrame, path: str) -> DataFrame:
    """Stores profiles ``(user_key, day, tag, weight)`` and returns the whole table, one row per tag.

    The rows of each user and day written replace earlier ones, those in
    ``profile_store`` included; all others stay.
    """
    store.append_write(rows.select("user_key", "day", "tag", "weight").hint("rebalance", "day"), path, by=["day"])
    return store.read_store(spark, path, ["user_key", "day"], profiles.profile_rows(read_table(spark, data_dir, "profile_store")))


DAILY_USER_PROFILE_ROWS_SQL = f"""
with p as ({DAILY_USER_PROFILES_SQL})
select user_key, day, t.tag as tag, t.weight as weight from (select user_key, day, unnest(tags) as t from profile_store
  where not (day = '{DEFAULT_DAY}' and user_key in (select user_key from p)))
union all
select user_key, '{DEFAULT_DAY}', tag, weight from p"""


def daily_user_profile_rows(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store_path: str | None = None
) -> DataFrame:
    """Stores the day's user profiles, one row per tag, so that no user's tags need to fit in one value."""
    rows = user_profile_rows(spark, data_dir).withColumn("day", F.lit(day))
    return store_profile_rows(spark, data_dir, rows, store_path or store_dir(spark, "user_profile_rows", data_dir))


MERGED_USER_PROFILES_SQL = """
select user_key, t.tag as tag, sum(coalesce(t.weight, 0))::bigint as weight, count(distinct day)::bigint as days,
  min(day) as first_day, max(day) as last_day
from (select user_key, day, unnest(tags) as t from profile_store) where t.tag is not null group by 1, 2"""


def merged_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's lasting profile: every tag's total weight over all stored days, and the days it was seen."""
    return profiles.merge_days(profiles.profile_rows(read_table(spark, data_dir, "profile_store")))
