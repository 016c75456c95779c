"""Geo jobs: geocells of events, geocoder replies, the area cache and nearby areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.operators import geo, tags
from adspark.plans.sql_fragments import GEOHASH_OF_EVENT_SQL, IDENTIFIED_SQL, decode_sql
from adspark.plans.tagging import load_sides
from adspark.session import store_dir
from adspark.sources import dictionaries, store
from adspark.sources.tables import read_log_table, read_table

GEOCELL_EVENT_COUNTS_SQL = f"""
select geohash, count(*)::bigint as events from (select {GEOHASH_OF_EVENT_SQL} as geohash from ad_events)
where geohash is not null group by 1"""


def geocell_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 6-character geohash cell of their reported position."""
    return geo.event_cells(read_log_table(spark, data_dir, spread=True))


GEOCODER_AREAS_SQL = """
select geohash, case when json_valid(body) and json_type(body) = 'OBJECT'
                      and json_extract(body, '$.status')::varchar in ('"1"', '1')
  then coalesce(list_transform(
         list_filter(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]'),
                     lambda e: json_type(e) = 'OBJECT' and json_type(e, '$.name') = 'VARCHAR'),
         lambda e: json_extract_string(e, '$.name')), [])
  else [] end as areas
from geocoder_replies"""


def geocoder_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names extracted from stored reverse-geocoder JSON replies."""
    return geo.extract_areas(read_table(spark, data_dir, "geocoder_replies"))


EVENT_AREA_LOOKUP_SQL = f"""
with cells as ({GEOCELL_EVENT_COUNTS_SQL})
select cells.geohash, cells.events,
  case when c.geohash is null then null else list_filter(string_split(c.areas, ','), lambda x: x <> '') end as areas
from cells left join area_cache c on cells.geohash = c.geohash"""


def event_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business areas cached for each geocell where events occur."""
    cells = geo.event_cells(read_log_table(spark, data_dir, spread=True))
    cache = dictionaries.read_area_cache(read_table(spark, data_dir, "area_cache"))
    return geo.with_cached_areas(cells, cache)


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 6371000.0 * asin(sqrt(least({h}, 1.0))))"


_CX, _CY = decode_sql("geohash")

# Brute force over all cell-area pairs: fine for a test oracle, not for a job.
NEARBY_CELLS_SQL = f"""
select geohash, ({_CX} + 0.5) * (360.0 / 32768) - 180 as c_lon, ({_CY} + 0.5) * (180.0 / 32768) - 90 as c_lat
from cells"""
NEARBY_PAIRS_SQL = f"""
select geohash, name, min(d) as distance_m from (
  select c.geohash, a.name, {_haversine_sql('c.c_lon', 'c.c_lat', 'a.lon', 'a.lat')} as d
  from ({NEARBY_CELLS_SQL}) c, business_areas a where a.lon is not null and a.lat is not null)
where d <= 3000 group by 1, 2"""

NEARBY_BUSINESS_AREAS_SQL = f"""
with cells as (select distinct geohash from ({GEOCELL_EVENT_COUNTS_SQL}))
{NEARBY_PAIRS_SQL}"""


def nearby_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business areas within 3000 m of the centre of each geocell where events occur."""
    cells = geo.event_cells(read_log_table(spark, data_dir, spread=True))
    return geo.nearby_areas(cells, read_table(spark, data_dir, "business_areas"))


REFRESH_AREA_CACHE_SQL = f"""
with filled as (select geohash, areas from area_cache where areas <> ''),
cells as (
  select geohash from area_cache where areas = ''
  union select geohash from ({GEOCELL_EVENT_COUNTS_SQL})
  except select geohash from filled),
near as ({NEARBY_PAIRS_SQL})
select geohash, areas from filled
union all
select cells.geohash, coalesce((select string_agg(distinct name, ',' order by name) from near
                                where near.geohash = cells.geohash), '') from cells"""


def update_area_cache(spark: SparkSession, data_dir: str, path: str, resolve) -> DataFrame:
    """Stores the cells that the cache lacks or holds as empty, resolved by ``resolve``, and returns the whole cache."""
    base = dictionaries.read_area_cache(read_table(spark, data_dir, "area_cache"))
    cells = geo.event_cells(read_log_table(spark, data_dir, spread=True))
    store.append_write(geo.resolved_cells(store.read_store(spark, path, ["geohash"], base), cells, resolve), path)
    return store.read_store(spark, path, ["geohash"], base)


def refresh_area_cache(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Fills missing or empty cache cells from nearby areas, stores them, and returns the refreshed cache."""
    areas = read_table(spark, data_dir, "business_areas")
    path = store_path or store_dir(spark, "area_cache", data_dir)
    return update_area_cache(spark, data_dir, path, lambda todo: geo.nearby_areas(todo, areas).select("geohash", "name"))


AREA_TAGS_AFTER_REFRESH_SQL = f"""
with cache as ({REFRESH_AREA_CACHE_SQL}),
ev as (select {GEOHASH_OF_EVENT_SQL} as geohash from ad_events where {IDENTIFIED_SQL})
select a as tag, count(*)::bigint as weight from (
  select unnest(string_split(cache.areas, ',')) as a from ev join cache on ev.geohash = cache.geohash)
where a <> '' group by 1"""


def area_tags_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags over identified events, looked up in the refreshed area cache."""
    refreshed = refresh_area_cache(spark, data_dir)
    sides = load_sides(spark, data_dir)
    sides = tags.TagSides(app_dict=sides.app_dict, stopwords=sides.stopwords, area_cache=refreshed)
    return tags.tag_counts(tags.event_tags(read_log_table(spark, data_dir, spread=True), sides, families=("area",)))


REFRESH_AREA_CACHE_FROM_REPLIES_SQL = f"""
with filled as (select geohash, areas from area_cache where areas <> ''),
cells as (
  select geohash from area_cache where areas = ''
  union select geohash from ({GEOCELL_EVENT_COUNTS_SQL})
  except select geohash from filled),
names as (select geohash, unnest(areas) as name from ({GEOCODER_AREAS_SQL}))
select geohash, areas from filled
union all
select cells.geohash, coalesce((select string_agg(distinct name, ',' order by name) from names
                                where names.geohash = cells.geohash and name <> ''), '') from cells"""


def refresh_area_cache_from_replies(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Fills missing or empty cache cells from the stored geocoder replies of each cell.

    A cell's entry becomes all area names of all its replies, distinct and
    sorted, joined by ',' ('' when none). Stores those cells and returns the refreshed cache.
    """
    replies = geo.reply_names(read_table(spark, data_dir, "geocoder_replies"))
    path = store_path or store_dir(spark, "area_cache_from_replies", data_dir)
    return update_area_cache(spark, data_dir, path, lambda todo: replies)
