"""Streaming-metrics documents: latency of the last received batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_SUFFIX = "lastReceivedBatch_processingStartTime"
END_SUFFIX = "lastReceivedBatch_processingEndTime"
GAUGES_SCHEMA = "struct<gauges: map<string, struct<value: bigint>>>"


def _only_gauge(gauges: str, suffix: str):
    matching = F.map_filter(F.col(gauges), lambda k, v: F.endswith(k, F.lit(suffix)))
    return F.when(F.size(matching) == 1, F.get(F.map_values(matching), 0)["value"])


def batch_latency(snapshots: DataFrame, body: str = "body") -> DataFrame:
    """``(snapshot_id, duration_ms, end_time)`` per document with exactly one start and one end gauge.

    Gauges are matched by name suffix, so any application's prefix works.
    ``end_time`` is the end instant as UTC text ``yyyy-MM-dd HH:mm:ss``,
    independent of the session time zone. Documents that do not parse are skipped.
    """
    parsed = snapshots.select("snapshot_id", F.from_json(F.col(body), GAUGES_SCHEMA)["gauges"].alias("g"))
    times = parsed.select("snapshot_id", _only_gauge("g", START_SUFFIX).alias("s"), _only_gauge("g", END_SUFFIX).alias("e"))
    times = times.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    end_utc = F.timestamp_add("MILLISECOND", F.col("e"), epoch)
    return times.select(
        "snapshot_id",
        (F.col("e") - F.col("s")).alias("duration_ms"),
        F.date_format(end_utc, "yyyy-MM-dd HH:mm:ss").alias("end_time"),
    )
