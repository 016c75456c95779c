"""Builders for small typed logs in tests."""

from __future__ import annotations

from adspark.schema import DOUBLE_COLUMNS, INT_COLUMNS, LOG_COLUMNS, LOG_SCHEMA


def log_rows(spark, rows: list[dict]):
    """A typed log from partial rows: unset strings are '', unset numbers 0."""
    full = []
    for r in rows:
        full.append(
            tuple(
                r.get(c, 0 if c in INT_COLUMNS else 0.0 if c in DOUBLE_COLUMNS else "") for c in LOG_COLUMNS
            )
        )
    return spark.createDataFrame(full, LOG_SCHEMA)


def raw_line(values: dict, n_fields: int = 85) -> str:
    fields = [""] * n_fields
    for c, v in values.items():
        fields[LOG_COLUMNS.index(c)] = str(v)
    return ",".join(fields)
