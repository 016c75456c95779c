"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.schema import LOG_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed ad log from Parquet, columns in log order.

    Selecting by name keeps the scan prunable: later projections decide which
    of the 85 columns are actually read.
    """
    return spark.read.parquet(path).select(*LOG_COLUMNS)


SCAN_PARTITIONS_CONF = "adspark.scan.partitions"


def spread_partitions(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deals the rows out to ``partitions`` (default: the setting ``adspark.scan.partitions``); unset leaves them as read.

    Of use for a log stored in a few large row groups, which few tasks would read.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, "0"))
    return df.repartition(partitions) if partitions else df


def read_log_table(spark: SparkSession, data_dir: str, name: str = "ad_events", spread: bool = False) -> DataFrame:
    """The typed log of a data folder; ``spread`` parallelises a scan with few splits."""
    log = read_log(spark, table_path(data_dir, name))
    return spread_partitions(log) if spread else log
