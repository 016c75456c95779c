"""User profiles: packing, text export and the daily upsert.

A profile is packed only after tag weights are summed per (user, tag), so a
packed list is bounded by the number of distinct tags of that user, never by
the user's event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_profiles(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """``(key, tags)`` with tags the ``(tag, weight)`` pairs sorted by tag."""
    pair = F.struct(F.col("tag").alias("tag"), F.col("weight").cast("long").alias("weight"))
    return profiles.groupBy(key).agg(F.sort_array(F.collect_list(pair)).alias("tags"))


def profile_rows(stored: DataFrame) -> DataFrame:
    """``(user_key, day, tag, weight)``: one row per entry of the stored tag lists; a null entry gives a null tag and weight."""
    entries = stored.select("user_key", "day", F.explode("tags").alias("_t"))
    return entries.select("user_key", "day", "_t.tag", "_t.weight")


def merge_days(rows: DataFrame) -> DataFrame:
    """``(user_key, tag, weight, days, first_day, last_day)`` from the tags of single days.

    Weights add up, a null one as 0; a day counts once however often it has the
    tag. Rows without a tag are skipped. Each user's tags are added up by day
    first, so a tag's days are counted without gathering them.
    """
    by_day = rows.where(F.col("tag").isNotNull()).groupBy("user_key", "tag", "day").agg(F.sum(F.coalesce("weight", F.lit(0))).alias("weight"))
    return by_day.groupBy("user_key", "tag").agg(
        F.sum("weight").alias("weight"), F.count("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def profile_lines(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """``(key, tags)`` with tags written ``(tag,weight),(tag,weight)`` in tag order."""
    packed = pack_profiles(profiles, key)
    text = F.array_join(
        F.transform(
            "tags", lambda p: F.concat(F.lit("("), p["tag"], F.lit(","), p["weight"].cast("string"), F.lit(")"))
        ),
        ",",
    )
    return packed.select(key, text.alias("tags"))


def upsert_profiles(stored: DataFrame, profiles: DataFrame, day: str, key: str = "user_key") -> DataFrame:
    """The stored table with ``day``'s rows of the written users replaced.

    ``stored`` has ``(user_key, day, tags)``; ``profiles`` has ``(key, tag, weight)``.
    Every stored row of another day, or of a user not written, stays unchanged.
    Stored copies of one (user_key, day) collapse to one row. Idempotent.
    """
    new = pack_profiles(profiles, key).select(
        F.col(key).alias("user_key"), F.lit(day).alias("day"), F.col("tags")
    )
    stored = stored.select("user_key", "day", "tags").dropDuplicates(["user_key", "day"])
    written = new.select("user_key", "day")
    kept = stored.join(written, ["user_key", "day"], "left_anti")
    return kept.unionByName(new)
