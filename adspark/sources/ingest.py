"""Raw text log to the typed log.

A raw line is split on every comma with no quoting, so a quoted title with a
comma shifts later fields exactly as the producer wrote them. Lines with fewer
than 85 fields are dropped; extra fields are ignored. Numbers that do not
parse become 0, text is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.functions.parse import parse_double, parse_int
from adspark.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS, N_FIELDS


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Text log lines as one ``value`` column."""
    return spark.read.text(path)


def with_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds each line's comma-separated ``fields``, whatever their number."""
    return lines.withColumn("fields", F.split(F.col(value_col), ",", -1))


def split_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``fields`` array of each line with at least 85 comma-separated fields."""
    return with_fields(lines, value_col).select("fields").where(F.size("fields") >= N_FIELDS)


def _typed_field(i: int, name: str, numeric: str) -> Column:
    raw = F.get(F.col("fields"), i)
    if name in INT_COLUMNS:
        return parse_int(raw).alias(name)
    if name in DOUBLE_COLUMNS:
        return parse_double(raw, numeric).alias(name)
    return raw.alias(name)


def typed_fields(numeric: str = "decimal") -> list[Column]:
    """The 85 columns of the log, from the array ``fields``; missing fields are null or 0."""
    return [_typed_field(i, name, numeric) for i, name in enumerate(LOG_COLUMNS)]


def type_log(fields: DataFrame, numeric: str = "decimal") -> DataFrame:
    """Names and types the first 85 fields in a single projection."""
    return fields.select(*typed_fields(numeric))


def typed_lines(lines: DataFrame, value_col: str = "value", numeric: str = "decimal") -> DataFrame:
    """Split, drop short lines, and type: the whole ingest as one narrow stage."""
    return type_log(split_log(lines, value_col), numeric)


def convert_log(spark: SparkSession, src: str, dst: str, numeric: str = "decimal") -> str:
    """Writes the typed form of a text log as Parquet at ``dst`` (must not exist)."""
    typed_lines(read_raw_log(spark, src), numeric=numeric).write.mode("errorifexists").parquet(dst)
    return dst
