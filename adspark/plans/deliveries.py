"""Jobs that take in raw log lines: user profiles of every day, and a typed log stored by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.functions.ids import is_identified
from adspark.operators import kpi, tags
from adspark.plans.exports import INGEST_LOG_TO_PARQUET_SQL
from adspark.plans.reports import DAY_SQL, WIN_MEASURES_SQL
from adspark.plans.sql_fragments import EVENT_TAGS_SQL
from adspark.plans.tagging import load_sides, store_profile_rows
from adspark.schema import LOG_SCHEMA
from adspark.session import new_output_dir, session_with, store_dir
from adspark.sources import ingest, store
from adspark.sources.tables import read_log_table, read_table, spread_partitions


def event_day() -> Column:
    """The request day as text, null if unreadable."""
    return kpi.request_day().cast("string")


def set_aside_lines(lines: DataFrame) -> DataFrame:
    """``(reason, value)``: lines with too few fields, and identified events whose day can't be read."""
    fields = ingest.with_fields(lines)
    short = F.size("fields") < len(LOG_SCHEMA)
    event = fields.select("value", short.alias("_short"), *ingest.typed_fields())
    reason = F.when(F.col("_short"), "too few fields").when(is_identified() & event_day().isNull(), "no day")
    return event.select(reason.alias("reason"), "value").where(F.col("reason").isNotNull())


RAW_LOG_TO_DAILY_PROFILES_SQL = f"""
with ad_events as ({INGEST_LOG_TO_PARQUET_SQL}),{EVENT_TAGS_SQL.strip().removeprefix('with')}
select user_key, day::varchar as day, tag, count(*)::bigint as weight
from (select s.user_key, t.tag, {DAY_SQL} as day from tags t join src s using (ev)) where day is not null group by 1, 2, 3"""


def raw_log_to_daily_profiles(
    spark: SparkSession, data_dir: str, store_path: str | None = None, set_aside_path: str | None = None
) -> DataFrame:
    """From raw log lines to stored user profiles of every day in the log.

    The typed log is written as Parquet. Lines with too few fields and
    identified events without a day go to a table of their own, with the
    reason. The profiles of all days are stored in one write, one row per tag:
    they replace those of the same user and day, and a rerun changes nothing.
    Returns the log's profiles ``(user_key, day, tag, weight)``.
    """
    lines = spread_partitions(read_table(spark, data_dir, "log_lines"))
    typed = store.materialize(spark, ingest.typed_lines(lines), "typed_log")
    set_aside_lines(lines).write.mode("errorifexists").parquet(set_aside_path or new_output_dir(spark, "log_lines_set_aside"))
    events = typed.withColumn("day", event_day()).where(F.col("day").isNotNull())
    rows = store.materialize(spark, tags.user_profiles(events, load_sides(spark, data_dir), by=("day",)), "raw_log_profiles")
    store_profile_rows(spark, data_dir, rows, store_path or store_dir(spark, "raw_log_profile_rows", data_dir))
    return rows


def store_delivery(log: DataFrame, name: str, store_path: str) -> None:
    """Adds a typed log to the log stored by day, and its measures to the daily region report.

    A delivery of a name already stored replaces it. The report keeps each
    delivery's share apart, so a new one never reads the older log again, and
    deliveries added at the same time don't disturb each other.
    """
    store.append_write(log.withColumn("day", event_day()), f"{store_path}/log", name=name, by=["day"])
    store.append_write(kpi.daily_region_parts(log), f"{store_path}/region_report", name=name)


def read_stored_log(spark: SparkSession, store_path: str, day: str | None = None) -> DataFrame:
    """The log stored by day, or one day of it; other days' files are not read."""
    log = store.read_store(spark, f"{store_path}/log")
    return log if day is None else log.where(F.col("day") == day)


def read_region_report(spark: SparkSession, store_path: str) -> DataFrame:
    """The nine win-rule measures per day, province and city over all stored deliveries."""
    return kpi.daily_region_report(store.read_store(spark, f"{store_path}/region_report"))


#: A task that writes the log by day keeps a file open for each of up to this many days. Otherwise
#: it would sort its whole rows by day first, which doesn't fit in memory for large logs.
OPEN_DAYS = 40

#: The delivery that holds the log from before the first one was added.
FIRST = "first"

ADD_LOG_DELIVERY_SQL = f"""
select {DAY_SQL} as day, coalesce(provincename, '') as provincename, coalesce(cityname, '') as cityname, {WIN_MEASURES_SQL}
from (select * from ad_events union all by name {INGEST_LOG_TO_PARQUET_SQL}) group by 1, 2, 3"""


def add_log_delivery(spark: SparkSession, data_dir: str, delivery: str = "1", store_path: str | None = None) -> DataFrame:
    """Adds raw log lines to the typed log stored by day and returns the daily region report brought up to date.

    The first delivery also takes in ``ad_events``, the log so far.
    """
    path = store_path or store_dir(spark, "log_by_day", data_dir)
    writer = session_with(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS)})
    if not any(w.name == FIRST for w in store.committed_writes(spark, f"{path}/region_report")):
        store_delivery(read_log_table(writer, data_dir, spread=True), FIRST, path)
    typed = store.materialize(writer, ingest.typed_lines(spread_partitions(read_table(writer, data_dir, "log_lines"))), "typed_log")
    store_delivery(typed, f"delivery {delivery}", path)
    return read_region_report(spark, path)
