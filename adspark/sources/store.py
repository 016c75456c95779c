"""Stored tables on plain files that several jobs may write at the same time.

A write only ever adds. Its rows go to a folder of their own, and a commit
record, one small file, then makes all of them visible at once. For each key the
newest write counts, so an upsert stores just the rows it changes, and two
writers never undo each other's work. Writes are ordered by the time they
began. ``merge_writes`` folds many writes into one to keep reads quick.

A stored table's folder holds ``rows/write=<id>/`` and ``commits/write=<id>/``.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.session import new_output_dir, run_id

_COMMIT = "name string, schema string, replaces array<string>"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the output root and reads it back.

    Later steps then start from stored rows instead of recomputing them, and
    a lost executor costs a re-read, not a recomputation.
    """
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_write(
    df: DataFrame, store_path: str, name: str | None = None, by: Sequence[str] = (), replaces: Iterable[str] = ()
) -> str:
    """Adds the rows of ``df`` to a stored table and returns the write's ID.

    Of several writes with the same ``name`` only the newest counts, so a
    delivery that is added again replaces itself. ``by`` names columns whose
    values get a folder each, so that readers skip those they don't need; an
    empty text there reads back as null. ``replaces`` are writes that this one
    stands for.
    """
    spark, write, root = df.sparkSession, run_id(), store_path.rstrip("/")
    df = df if "written" in df.columns else df.withColumn("written", F.lit(write))
    df.write.mode("errorifexists").partitionBy(*by).parquet(f"{root}/rows/write={write}")
    values = F.lit(name), F.lit(df.schema.json()), F.array(*map(F.lit, replaces))
    record = spark.range(1, numPartitions=1).select(*(v.cast(c.dataType).alias(c.name) for v, c in zip(values, T.StructType.fromDDL(_COMMIT), strict=True)))
    record.write.mode("errorifexists").parquet(f"{root}/commits/write={write}")
    return write


def committed_writes(spark: SparkSession, store_path: str) -> list[Row]:
    """The commit records that count, oldest first; none before the first write."""
    try:
        found = spark.read.schema(f"{_COMMIT}, write string").parquet(f"{store_path.rstrip('/')}/commits").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    replaced = {w for record in found for w in record.replaces}
    live = sorted((r for r in found if r.write not in replaced), key=lambda r: r.write)
    newest = {r.name: r.write for r in live}
    return [r for r in live if r.name is None or newest[r.name] == r.write]


def _rows(spark: SparkSession, store_path: str, writes: list[Row]) -> DataFrame | None:
    """All rows of the given writes, with the write's ID in ``write``."""
    root, same = f"{store_path.rstrip('/')}/rows", defaultdict(list)
    for record in writes:
        same[record.schema].append(f"{root}/write={record.write}")
    parts = []
    for schema, paths in same.items():
        # The recorded types hold for folder names too, so days stay text.
        kind = T.StructType.fromJson(json.loads(schema)).add("write", "string")
        parts.append(spark.read.schema(kind).option("basePath", root).parquet(*paths).select(*kind.names))
    return reduce(DataFrame.unionByName, parts) if parts else None


def newest_rows(rows: DataFrame, keys: Sequence[str], order: str = "written") -> DataFrame:
    """Of each key's rows those with the largest ``order``; a key may have many rows.

    The keys' newest writes are found first and joined back, so the rows of a
    key are never gathered in one task. Null keys are compared like any value.
    """
    newest = rows.groupBy(*keys).agg(F.max(order).alias("_newest")).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(newest, [*same, F.col(order) == F.col("_newest")], "left_semi")


def _without_keys(rows: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key ``newer`` doesn't have; null keys are compared like any value."""
    found = newer.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    return rows.join(found, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")


def read_store(spark: SparkSession, store_path: str, keys: Sequence[str] = (), base: DataFrame | None = None) -> DataFrame | None:
    """The stored table: for each value of ``keys`` the rows of the newest write that has it.

    ``base`` holds rows older than every write. Without ``keys`` all rows of all
    writes count. Gives ``base``, or None, before the first write.
    """
    writes = committed_writes(spark, store_path)
    if not writes:
        return base
    # No write has newer rows than the last one, unless that is a merge of older ones; its rows all stay and need no search.
    last = writes[-1:] if keys and not writes[-1].replaces else []
    rows = _rows(spark, store_path, writes[: len(writes) - len(last)])
    if base is not None:
        base = base.select("*", F.lit("").alias("written"), F.lit("").alias("write"))
        rows = base if rows is None else rows.unionByName(base)
    if keys and rows is not None and len(writes) - len(last) + (base is not None) > 1:
        # Two merges of the same writes hold the same rows; only one of them counts.
        rows = newest_rows(rows.withColumn("_order", F.struct("written", "write")), keys, "_order").drop("_order")
    if last:
        newest = _rows(spark, store_path, last)
        rows = newest if rows is None else newest.unionByName(_without_keys(rows, newest, keys))
    return rows.drop("written", "write")


def merge_writes(spark: SparkSession, store_path: str, keys: Sequence[str], by: Sequence[str] = ()) -> str | None:
    """Folds a table's unnamed writes into one that holds each key's newest rows; gives its ID.

    Writes that are committed meanwhile stay as they are. The old folders are
    no longer read but not removed.
    """
    writes = [r for r in committed_writes(spark, store_path) if r.name is None]
    if len(writes) < 2:
        return None
    rows = _rows(spark, store_path, writes).withColumn("_order", F.struct("written", "write"))
    return append_write(newest_rows(rows, keys, "_order").drop("_order", "write"), store_path, by=by, replaces=[r.write for r in writes])
