"""Row-set comparison between a Spark result and DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    rows = rel.fetchall()
    return sorted((tuple(norm(r[i], digits) for i in idx) for r in rows), key=repr)


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
