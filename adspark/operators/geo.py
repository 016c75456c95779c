"""Business areas by geocell: the cache lookup, nearby areas and cache refresh.

``nearby_areas`` is an exact distance join without a cross join. Latitude is
cut into bands at least one search radius tall, and each band's longitude
into as many buckets as keep a bucket at least as wide as the largest
longitude difference a point within the radius can have anywhere in the
band and its two neighbours (wider towards the poles, one bucket at the
poles). Every area is copied into the 3 x 3 buckets around it, at most nine
copies, and cells join areas on (band, bucket); the haversine filter then
keeps the true neighbours. Longitude buckets wrap at +-180 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.functions.geohash import EARTH_RADIUS_M, band_height_deg, haversine_m, with_cell_centre
from adspark.operators.tags import identified_events, with_geocell
from adspark.sources.dictionaries import split_areas

DEFAULT_RADIUS_M = 3000.0


def extract_areas(replies: DataFrame, body: str = "body") -> DataFrame:
    """``(geohash, areas)`` from reverse-geocoder JSON replies, one row per reply.

    ``areas`` lists, in order, the string ``name`` of each object in
    ``regeocode.addressComponent.businessAreas``; it is empty unless the body
    is a JSON object with status 1 (string or number). Other elements and
    bodies that are not JSON give nothing.
    """
    v = F.try_parse_json(F.col(body))
    status = F.try_variant_get(v, "$.status", "string")
    elements = F.try_variant_get(v, "$.regeocode.addressComponent.businessAreas", "array<variant>")

    def is_named_object(x: Column) -> Column:
        name = F.try_variant_get(x, "$.name", "variant")
        return F.startswith(F.schema_of_variant(x), F.lit("OBJECT")) & (F.schema_of_variant(name) == "STRING")

    names = F.transform(F.filter(elements, is_named_object), lambda x: F.try_variant_get(x, "$.name", "string"))
    ok = F.startswith(F.schema_of_variant(v), F.lit("OBJECT")) & (status == "1")
    empty = F.array().cast("array<string>")
    areas = F.when(ok, F.coalesce(names, empty)).otherwise(empty)
    return replies.select("geohash", areas.alias("areas"))


def event_cells(log: DataFrame, identified_only: bool = False) -> DataFrame:
    """``(geohash, events)`` over events with a usable position."""
    events = identified_events(log) if identified_only else log
    cells = with_geocell(events.select("long", "lat"), "geohash")
    # Dropping the null cell after the aggregate, by a count the aggregate computes,
    # keeps the optimizer from pushing a copy of the whole geocell expression into the scan.
    counted = cells.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.count("geohash").alias("_located")
    )
    return counted.where(F.col("_located") > 0).drop("_located")


def with_cached_areas(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds ``areas``: the cached names of each cell, or null when the cell is not cached."""
    c = cache.select(F.col("geohash").alias("_g"), F.col("areas").alias("_areas"))
    joined = cells.join(c, cells["geohash"] == F.col("_g"), "left")
    areas = F.when(F.col("_g").isNotNull(), split_areas("_areas"))
    return joined.withColumn("areas", areas).drop("_g", "_areas")


def _band_layout(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> tuple[float, int, float]:
    band = band_height_deg(radius_m, earth_radius_m)
    return band, int(math.ceil(180.0 / band)), math.sin(radius_m / (2.0 * earth_radius_m))


def _band_of(lat: Column, band: float, n_bands: int) -> Column:
    return F.least(F.floor((lat + 90.0) / band), F.lit(n_bands - 1)).cast("long")


def _buckets_in_band(t: Column, band: float, s: float) -> Column:
    """Longitude bucket count of band ``t``: each bucket at least as wide as the widest match."""
    edge_lo = (t - 1).cast("double") * band - 90.0
    edge_hi = (t + 2).cast("double") * band - 90.0
    widest_lat = F.least(F.greatest(F.abs(edge_lo), F.abs(edge_hi)), F.lit(90.0))
    cos_m = F.cos(F.radians(widest_lat))
    span = F.degrees(2.0 * F.asin(F.least(F.lit(s) / cos_m, F.lit(1.0))))
    n = F.floor(F.lit(360.0) / (span * 1.000001))
    return F.when(cos_m <= s, F.lit(1)).otherwise(F.greatest(n, F.lit(1))).cast("long")


def _bucket_of(lon: Column, n: Column) -> Column:
    return F.pmod(F.floor((lon + 180.0) / (F.lit(360.0) / n)).cast("long"), n)


def nearby_areas(
    cells: DataFrame, areas: DataFrame, radius_m: float = DEFAULT_RADIUS_M, earth_radius_m: float = EARTH_RADIUS_M
) -> DataFrame:
    """``(geohash, name, distance_m)``: areas within ``radius_m`` of each cell centre, nearest per name.

    ``cells`` has ``geohash``; ``areas`` has ``name, lon, lat`` (rows with a null
    position are ignored).
    """
    band, n_bands, s = _band_layout(radius_m, earth_radius_m)
    # A text that is not a geohash decodes to a null centre and null join keys, so it
    # matches nothing; no filter is needed (one would be pushed into the encoder).
    centres = with_cell_centre(cells.select("geohash").distinct(), "geohash", "c_lon", "c_lat")
    centres = centres.withColumn("t", _band_of(F.col("c_lat"), band, n_bands))
    centres = centres.withColumn("k", _bucket_of(F.col("c_lon"), _buckets_in_band(F.col("t"), band, s)))

    pts = areas.select("name", F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"))
    pts = pts.where(F.col("a_lon").isNotNull() & F.col("a_lat").between(-90.0, 90.0)).distinct()
    b = _band_of(F.col("a_lat"), band, n_bands)
    pts = pts.withColumn("t", F.explode(F.sequence(F.greatest(b - 1, F.lit(0).cast("long")), F.least(b + 1, F.lit(n_bands - 1).cast("long")))))
    pts = pts.withColumn("_n", _buckets_in_band(F.col("t"), band, s))
    pts = pts.withColumn("_k", _bucket_of(F.col("a_lon"), F.col("_n")))
    pts = pts.withColumn("k", F.explode(F.array_distinct(F.array(*[F.pmod(F.col("_k") + d, F.col("_n")) for d in (-1, 0, 1)]))))
    pts = pts.drop("_n", "_k")

    # Null-safe keys add no inferred not-null filters, which the optimizer would push
    # through the decoder and the encoder into the scan; areas never have null keys.
    pairs = centres.join(pts, centres["t"].eqNullSafe(pts["t"]) & centres["k"].eqNullSafe(pts["k"]))
    pairs = pairs.select("geohash", "c_lon", "c_lat", "name", "a_lon", "a_lat")
    dist = haversine_m(F.col("c_lon"), F.col("c_lat"), F.col("a_lon"), F.col("a_lat"), earth_radius_m)
    near = pairs.select("geohash", "name", dist.alias("distance_m")).where(F.col("distance_m") <= radius_m)
    return near.groupBy("geohash", "name").agg(F.min("distance_m").alias("distance_m"))


def refresh_area_cache(
    cache: DataFrame, cells: DataFrame, areas: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """The cache with every missing or empty cell resolved from nearby areas.

    Non-empty entries stay unchanged. Cells cached as empty, and event cells
    not cached, get the sorted distinct nearby names joined by ',' ('' when
    none). Refreshing the result again changes nothing.
    """
    return refresh_cache_with(cache, cells, lambda todo: nearby_areas(todo, areas, radius_m).select("geohash", "name"))


def reply_names(replies: DataFrame) -> DataFrame:
    """``(geohash, name)``: every non-empty area name of every stored geocoder reply."""
    names = extract_areas(replies).select("geohash", F.explode("areas").alias("name"))
    return names.where(F.col("name") != "")


def refresh_cache_with(cache: DataFrame, cells: DataFrame, resolve) -> DataFrame:
    """The cache with the cells of ``resolved_cells`` filled in; non-empty entries stay unchanged."""
    filled = cache.where(F.col("areas") != "").select("geohash", "areas")
    return filled.unionByName(resolved_cells(cache, cells, resolve))


def resolved_cells(cache: DataFrame, cells: DataFrame, resolve) -> DataFrame:
    """``(geohash, areas)`` of the missing and empty cache cells only, from ``resolve(cells) -> (geohash, name)``.

    Each such cell gets its resolved names, distinct and sorted, joined by ','
    ('' when none).
    """
    filled = cache.where(F.col("areas") != "")
    todo = (
        cache.where(F.coalesce("areas", F.lit("")) == "").select("geohash")
        .unionByName(cells.select("geohash"))
        .distinct()
        .join(filled.select("geohash"), "geohash", "left_anti")
    )
    found = resolve(todo).join(todo, "geohash", "left_semi")
    names = found.groupBy("geohash").agg(F.array_join(F.sort_array(F.collect_set("name")), ",").alias("areas"))
    return todo.join(names, "geohash", "left").select("geohash", F.coalesce("areas", F.lit("")).alias("areas"))
