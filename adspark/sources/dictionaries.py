"""Side inputs: the app dictionary, stop words and the area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DICT_FIELDS = 5
DICT_NAME_FIELD = 1
DICT_ID_FIELD = 4


def read_app_dict(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """``(appid, appname)``, one row per ID, from tab-separated dictionary lines.

    Lines with fewer than five fields are dropped. Field 4 is the ID and field
    1 the name, as written. When an ID repeats, the line latest in file order
    (largest ``order_col``) wins, so joining the result never multiplies events.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    kept = lines.select(fields.alias("f"), F.col(order_col).alias("_order")).where(F.size("f") >= MIN_DICT_FIELDS)
    entries = kept.select(
        F.get("f", DICT_ID_FIELD).alias("appid"),
        F.get("f", DICT_NAME_FIELD).alias("appname"),
        "_order",
    )
    return entries.groupBy("appid").agg(F.max_by("appname", "_order").alias("appname"))


def app_dict_lines_from_text(text: DataFrame) -> DataFrame:
    """Numbers the lines of a text file in file order, for ``read_app_dict``."""
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return text.select(F.col("value").alias("line"), order.alias("line_no"))


def read_stopwords(words: DataFrame, word_col: str = "word") -> DataFrame:
    """The distinct stop words, exact text (no trimming, case-sensitive)."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_area_cache(cache: DataFrame) -> DataFrame:
    """``(geohash, areas string)`` with areas as comma-joined names; '' means cached as empty."""
    return cache.select("geohash", F.coalesce("areas", F.lit("")).alias("areas"))


def split_areas(areas: str = "areas"):
    """The non-empty comma-separated names of a cache entry, in order."""
    return F.filter(F.split(F.col(areas), ",", -1), lambda x: x != "")
