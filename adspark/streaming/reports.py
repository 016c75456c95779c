"""Streaming reports maintained over the ad log as it arrives.

Each stream is a stateful aggregation in update mode with no watermark, so
rows that arrive late or out of order are never dropped. A ``foreachBatch``
sink appends the rows a micro-batch changed, with their running totals, to
``<table>/batch_id=<n>/attempt=<run>``; nothing is ever overwritten. The
current report is the latest batch's row per key. A batch replayed after a
failure writes the same totals again under a new attempt, so the latest view
cannot double count. Progress and state live in the checkpoint folder, and a
restarted stream resumes from it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adspark.functions.kpi import WIN_FLAG, kpi_aggregates
from adspark.functions.parse import text
from adspark.operators.tags import TagSides, event_tags, with_user_key
from adspark.schema import LOG_SCHEMA
from adspark.session import checkpoint_root, run_id
from adspark.sources.tables import table_path

# Part of every default stream folder name; changing an aggregation changes
# its state layout, so a new layout must start from a new folder.
STATE_VERSION = "2"

REQUEST_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ?([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def request_hour() -> Column:
    """The request time truncated to the hour as a zone-free timestamp; null for other text."""
    s = text("requestdate")
    part = [F.regexp_extract(s, REQUEST_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    # make_timestamp would roll a second of 60 into the next minute; the text form has no such second.
    valid = s.rlike(REQUEST_TIME_PATTERN) & (part[5] < 60)
    seconds_ok = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]).isNotNull()
    hour = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0))
    return F.when(valid & seconds_ok, hour)


def _stream_location(path: str) -> tuple[str, str | None]:
    """A folder to watch and a file-name filter: a table stored as one local file is
    watched through its folder; anything else is taken as a folder of files."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return path, None


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream of Parquet files arriving under ``path``."""
    folder, name = _stream_location(path)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def default_stream_dir(spark: SparkSession, name: str, source: str, layout: str = "") -> str:
    """A stable folder for one stream over one source: ``checkpoint/`` and ``table/`` inside.

    Taken from ``spark.sql.streaming.checkpointLocation`` or ``spark.checkpoint.dir``,
    so a rerun with the same settings resumes the same stream. ``layout`` (the
    output schema) is part of the name, so a changed aggregation starts afresh
    instead of resuming state of another shape.
    """
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        # The context's folder has a part of its own for each session; progress must outlast the session.
        root = checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]
    digest = hashlib.sha1(f"{source}|{STATE_VERSION}|{layout}".encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/adspark-streams/{name}-{digest}"


def _append_batches(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt={run_id()}")

    return write


def run_update_stream(aggregated: DataFrame, stream_dir: str, name: str) -> None:
    """Runs an aggregated stream over all data available now, appending changed rows per batch."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .foreachBatch(_append_batches(f"{stream_dir}/table"))
        .trigger(availableNow=True)
        .queryName(f"{name}_{run_id().replace('-', '_')}")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_compaction(spark: SparkSession, stream_dir: str):
    """The newest compacted view and the last batch it covers, or (None, -1)."""
    try:
        compacted = spark.read.parquet(f"{stream_dir}/compacted")
    except AnalysisException:
        return None, -1
    upto = compacted.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return compacted.where(F.col("upto") == upto), upto


def current_view(spark: SparkSession, stream_dir: str, keys: list[str], template: DataFrame) -> DataFrame:
    """The latest row per key: the newest compacted view overlaid by every later batch.

    Batches at or below the compaction point are pruned by partition and never read.
    Empty before the first batch.
    """
    values = [c for c in template.columns if c not in keys]
    base, upto = _latest_compaction(spark, stream_dir)
    parts = []
    if base is not None:
        parts.append(base.select(*keys, *values, F.col("upto").alias("batch_id")))
    try:
        rows = spark.read.parquet(f"{stream_dir}/table")
        parts.append(rows.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id"))
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], template.schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_stream(spark: SparkSession, stream_dir: str, keys: list[str], template: DataFrame) -> int:
    """Writes the current view as ``compacted/upto=<last batch>/run=<id>``; returns that batch id.

    Later views start from it instead of re-reading every batch. Nothing is
    deleted; compacting twice at the same point writes the same rows again.
    """
    try:
        last = spark.read.parquet(f"{stream_dir}/table").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return -1
    view = current_view(spark, stream_dir, keys, template)
    view.write.mode("errorifexists").parquet(f"{stream_dir}/compacted/upto={last}/run={run_id()}")
    return last


def _run(spark, name, source, stream_dir, aggregated, keys):
    stream_dir = stream_dir or default_stream_dir(spark, name, source, aggregated.schema.simpleString())
    run_update_stream(aggregated, stream_dir, name)
    return current_view(spark, stream_dir, keys, aggregated)


def kpi_by_region_stream(log: DataFrame) -> DataFrame:
    keys = [text("provincename").alias("provincename"), text("cityname").alias("cityname")]
    return log.groupBy(*keys).agg(*kpi_aggregates(WIN_FLAG))


def hourly_kpis_stream(log: DataFrame) -> DataFrame:
    timed = log.withColumn("window_start", request_hour()).where(F.col("window_start").isNotNull())
    return timed.groupBy("window_start").agg(*kpi_aggregates(WIN_FLAG))


def user_profiles_stream(log: DataFrame, sides: TagSides) -> DataFrame:
    tagged = event_tags(with_user_key(log), sides, keep=("user_key",))
    return tagged.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def streaming_kpi_by_region(
    spark: SparkSession, data_dir: str, stream_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the win-rule region report up to date as ``ad_events`` files arrive."""
    source = table_path(data_dir, "ad_events")
    agg = kpi_by_region_stream(read_log_stream(spark, source, max_files_per_trigger))
    return _run(spark, "kpi_by_region", source, stream_dir, agg, ["provincename", "cityname"])


def streaming_hourly_kpis(
    spark: SparkSession, data_dir: str, stream_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Win-rule measures per hour of request time, maintained over the event stream."""
    source = table_path(data_dir, "ad_events")
    agg = hourly_kpis_stream(read_log_stream(spark, source, max_files_per_trigger))
    return _run(spark, "hourly_kpis", source, stream_dir, agg, ["window_start"])


def streaming_user_profiles(
    spark: SparkSession, data_dir: str, stream_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running tag weights per user key; side tables are read once when the stream starts."""
    from adspark.plans.tagging import load_sides

    source = table_path(data_dir, "ad_events")
    agg = user_profiles_stream(read_log_stream(spark, source, max_files_per_trigger), load_sides(spark, data_dir))
    return _run(spark, "user_profiles", source, stream_dir, agg, ["user_key", "tag"])
