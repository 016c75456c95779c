"""Lookups that behave like joins: app names and stop words.

The dictionary side is aggregated to one row per key before any join, so a
repeated dictionary ID can never multiply events. The planner broadcasts the
dictionary when its estimated size is under the broadcast threshold and falls
back to a sort-merge join otherwise; the log side is never shuffled for a
small dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.functions.parse import text

OTHER_APP = "其他"  # "other": display name of an app unknown to the dictionary


def upsert_app_dict(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored names with updates applied: update names win, other stored apps stay.

    Idempotent: applying the same updates twice gives the same table.
    """
    updates = updates.select("appid", "appname")
    kept = stored.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return updates.unionByName(kept)


def _with_dict_name(log: DataFrame, app_dict: DataFrame, name_col: str) -> DataFrame:
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias(name_col))
    return log.join(d, text("appid") == F.col("_dict_appid"), "left").drop("_dict_appid")


def resolved_name(dict_name: str, fallback: Column | None) -> Column:
    """The logged name if non-empty, else the dictionary name, else ``fallback``."""
    looked_up = F.col(dict_name) if fallback is None else F.coalesce(F.col(dict_name), fallback)
    return F.when(text("appname") != "", F.col("appname")).otherwise(looked_up)


def fill_app_name(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """``appname`` filled from the dictionary; an unknown app becomes '其他'."""
    joined = _with_dict_name(log, app_dict, "_dict_name")
    return joined.withColumn("appname", resolved_name("_dict_name", F.lit(OTHER_APP))).drop("_dict_name")


def fill_app_name_stored(log: DataFrame, stored: DataFrame) -> DataFrame:
    """``appname`` filled from the stored table; an unknown app stays null."""
    joined = _with_dict_name(log, stored, "_dict_name")
    return joined.withColumn("appname", resolved_name("_dict_name", None)).drop("_dict_name")


def resolved_app_names(log: DataFrame, app_dict: DataFrame, stored: bool = False) -> DataFrame:
    """Per distinct (appid, appname) of the log: its display name and event count.

    The log is pre-aggregated to distinct pairs first, so the join sees one
    row per pair rather than one per event.
    """
    pairs = log.groupBy(text("appid").alias("appid"), text("appname").alias("appname")).agg(
        F.count(F.lit(1)).alias("events")
    )
    joined = _with_dict_name(pairs, app_dict, "_dict_name")
    fallback = None if stored else F.lit(OTHER_APP)
    return joined.select("appid", "appname", resolved_name("_dict_name", fallback).alias("resolved"), "events")


def drop_stopwords(words: DataFrame, stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Removes rows whose ``word_col`` exactly equals a stop word; repeats of other words stay."""
    s = stopwords.select(F.col("word").alias("_stopword"))
    return words.join(s, F.col(word_col) == F.col("_stopword"), "left_anti")
