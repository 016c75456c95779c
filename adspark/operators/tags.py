"""Event tags: each identified event emits weighted tags in ten families.

All families are built in one projection as an array of ``(tag, kw, weight)``
structs and exploded once, so tagging is a single pass over the log. The
keyword family carries its piece in ``kw`` so that stop words are removed
with one anti join on that field; rows of other families match no stop word
and are always kept. Repeated tags are kept: each emission has weight 1, and
device IDs listed as tags of an identity have weight 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.functions.geohash import parsed_position
from adspark.functions.geohash import with_geocell as add_geocell
from adspark.functions.ids import device_ids, is_identified, user_key
from adspark.functions.parse import text
from adspark.operators.lookups import OTHER_APP, drop_stopwords
from adspark.sources.dictionaries import split_areas

# Operating-system tags by client code, and the tag of every other code.
OS_TAGS = {1: "1Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003"}
OS_OTHER = "_ 其他 D00010004"
# Network tags by exact, case-sensitive network name, and the tag of every other name.
NETWORK_TAGS = {"Wifi": "WifiD00020001", "4G": "4GD00020002", "3G": "3GD00020003", "2G": "2GD00020004"}
NETWORK_OTHER = "_ D00020005"
# Carrier tags by exact carrier name (China Mobile, Unicom, Telecom), and the tag of every other name.
CARRIER_TAGS = {"移动": "移动D00030001", "联通": "联通D00030002", "电信": "电信D00030003"}
CARRIER_OTHER = "_ D00030004"

KEYWORD_MIN_UNITS = 3  # keyword length bounds, in UTF-16 code units
KEYWORD_MAX_UNITS = 8

FAMILIES = ("slot_type", "slot_name", "app", "channel", "os", "network", "carrier", "keyword", "region", "area")

def _no_kw() -> Column:
    return F.lit(None).cast("string")


@dataclass(frozen=True)
class TagSides:
    """Side tables of tagging: ``app_dict(appid, appname)``, ``stopwords(word)``,
    ``area_cache(geohash, areas)``. Families that need none of them may leave them unset."""

    app_dict: DataFrame | None = None
    stopwords: DataFrame | None = None
    area_cache: DataFrame | None = None


def _one(tag: Column, weight: int = 1) -> Column:
    return F.array(F.struct(tag.alias("tag"), _no_kw().alias("kw"), F.lit(weight).cast("long").alias("weight")))


def _lookup(mapping: dict, key: Column, other: str) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr.otherwise(other)


def slot_type_tags() -> Column:
    """'LC' + adspacetype zero-padded to two digits, when it is above 0."""
    c = F.col("adspacetype")
    return _one(F.when(c > 0, F.format_string("LC%02d", c)))


def slot_name_tags() -> Column:
    return _one(F.when(text("adspacetypename") != "", F.concat(F.lit("LN"), F.col("adspacetypename"))))


def app_tags(dict_name: str = "_dict_name") -> Column:
    """'APP' + the resolved app name; nothing when both name and ID are empty."""
    name = F.when(text("appname") != "", F.col("appname")).otherwise(F.coalesce(F.col(dict_name), F.lit(OTHER_APP)))
    emits = (text("appname") != "") | (text("appid") != "")
    return _one(F.when(emits, F.concat(F.lit("APP"), name)))


def channel_tags() -> Column:
    c = F.col("adplatformproviderid")
    return _one(F.when(c != 0, F.concat(F.lit("CN"), c.cast("string"))))


def os_tags() -> Column:
    return _one(_lookup(OS_TAGS, F.col("client"), OS_OTHER))


def network_tags() -> Column:
    return _one(_lookup(NETWORK_TAGS, text("networkmannername"), NETWORK_OTHER))


def carrier_tags() -> Column:
    return _one(_lookup(CARRIER_TAGS, text("ispname"), CARRIER_OTHER))


def utf16_units(s: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return F.octet_length(F.encode(s, "UTF-16BE")) / 2


def keyword_pieces() -> Column:
    """Pipe-separated keyword pieces of 3 to 8 UTF-16 units, untrimmed, repeats kept."""
    pieces = F.split(text("keywords"), "[|]", -1)
    return F.filter(pieces, lambda w: utf16_units(w).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS))


def keyword_tags() -> Column:
    return F.transform(
        keyword_pieces(),
        lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), w.alias("kw"), F.lit(1).cast("long").alias("weight")),
    )


def region_tags() -> Column:
    return F.array(
        F.struct(
            F.when(text("provincename") != "", F.concat(F.lit("ZP"), F.col("provincename"))).alias("tag"),
            _no_kw().alias("kw"),
            F.lit(1).cast("long").alias("weight"),
        ),
        F.struct(
            F.when(text("cityname") != "", F.concat(F.lit("ZC"), F.col("cityname"))).alias("tag"),
            _no_kw().alias("kw"),
            F.lit(1).cast("long").alias("weight"),
        ),
    )


def area_tags(areas_col: str = "_areas") -> Column:
    """Each non-empty cached business-area name of the event's cell, no prefix."""
    pieces = F.coalesce(split_areas(areas_col), F.array().cast("array<string>"))
    return F.transform(
        pieces, lambda a: F.struct(a.alias("tag"), _no_kw().alias("kw"), F.lit(1).cast("long").alias("weight"))
    )


def id_tags(ids_col: str = "ids") -> Column:
    """Every device ID of the event as a tag of weight 0."""
    return F.transform(
        F.col(ids_col), lambda i: F.struct(i.alias("tag"), _no_kw().alias("kw"), F.lit(0).cast("long").alias("weight"))
    )


_FAMILY_EXPR = {
    "slot_type": slot_type_tags,
    "slot_name": slot_name_tags,
    "app": app_tags,
    "channel": channel_tags,
    "os": os_tags,
    "network": network_tags,
    "carrier": carrier_tags,
    "keyword": keyword_tags,
    "region": region_tags,
    "area": area_tags,
}


def identified_events(log: DataFrame) -> DataFrame:
    """Events with at least one non-empty device ID (the md5/sha1 IDs, uuid and userid are not read)."""
    return log.where(is_identified())


def with_user_key(log: DataFrame) -> DataFrame:
    return log.withColumn("user_key", user_key())


def with_device_ids(log: DataFrame) -> DataFrame:
    return log.withColumn("ids", device_ids())


def with_geocell(log: DataFrame, name: str = "geohash") -> DataFrame:
    """Adds the 6-character geohash of the event's reported position, null when unusable."""
    lon, lat = parsed_position()
    return add_geocell(log, lon, lat, name)


def with_app_dict_name(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    return log.join(d, text("appid") == F.col("_dict_appid"), "left").drop("_dict_appid")


def with_areas(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Attaches the cached areas of each event's geocell as ``_areas`` (null on a miss)."""
    cells = with_geocell(log, "_geohash")
    c = area_cache.select(F.col("geohash").alias("_cache_geohash"), F.col("areas").alias("_areas"))
    return cells.join(c, F.col("_geohash") == F.col("_cache_geohash"), "left").drop("_cache_geohash", "_geohash")


def event_tags(
    log: DataFrame,
    sides: TagSides,
    families: tuple[str, ...] = FAMILIES,
    keep: tuple[str, ...] = (),
    with_ids: bool = False,
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Tag emissions of each identified event: ``keep`` columns, ``tag``, ``weight``.

    ``with_ids`` adds the event's device IDs as weight-0 tags; ``extra`` takes
    more ``array<struct<tag, kw, weight>>`` columns to emit as well.

    All families are one projection exploded once. The lookups are plain left
    joins, which Spark broadcasts when the table is small enough.
    """
    events = identified_events(log)
    if with_ids and "ids" not in events.columns:
        events = with_device_ids(events)
    if "app" in families:
        events = with_app_dict_name(events, sides.app_dict)
    if "area" in families:
        events = with_areas(events, sides.area_cache)
    parts = [_FAMILY_EXPR[f]() for f in families] + list(extra)
    if with_ids:
        parts.append(id_tags("ids"))
    exploded = events.select(*keep, F.explode(F.concat(*parts)).alias("_t"))
    exploded = exploded.select(*keep, "_t.tag", "_t.kw", "_t.weight").where(F.col("tag").isNotNull())
    if "keyword" in families:
        # Other tags get a key that no stop word has (a piece never holds '|'), so that they don't all share the null key.
        exploded = exploded.withColumn("kw", F.coalesce("kw", F.concat(F.lit("|"), "tag")))
        exploded = drop_stopwords(exploded, sides.stopwords.where(~F.contains("word", F.lit("|"))), "kw")
    return exploded.drop("kw")


def tag_counts(tags: DataFrame) -> DataFrame:
    """Total weight per distinct tag text."""
    return tags.groupBy("tag").agg(F.sum("weight").alias("weight"))


def user_profiles(log: DataFrame, sides: TagSides, by: tuple[str, ...] = ()) -> DataFrame:
    """``(user_key, *by, tag, weight)``: tag weights summed per user key, and per value of ``by``, over identified events."""
    keys = ("user_key", *by)
    return event_tags(with_user_key(log), sides, keep=keys).groupBy(*keys, "tag").agg(F.sum("weight").alias("weight"))
