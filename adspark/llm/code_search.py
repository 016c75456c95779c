"""Exact nearest neighbours of binary codes by Hamming distance.

A code of 64-bit words is cut into segments of 16 bits, with an index for each. A
search visits the codes whose segment differs in 0, then 1, 2, ... bits. After
radius r, every code not met differs in more than r bits of each segment, so
in at least s (r + 1) bits for s segments; the search ends once the k-th distance found is
below that (Norouzi et al., "Fast Exact Search in Hamming Space with
Multi-Index Hashing", 2014).
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import ship_package

BITS = 16
#: Codes in one index, and queries in one task: 1M of either take about 50 MB.
SHARD = 1 << 20


def sign_codes(vectors: DataFrame, vector_col: str = "embedding", out_col: str = "code") -> DataFrame:
    """Adds a code, an array of 64-bit words: bit i, counted through the words, says whether component i is positive.

    Null components count as not positive, an empty vector has an empty code and
    a null vector a null one.
    """
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i % 64)).otherwise(none)
    word = lambda w: F.aggregate(F.slice("__bits", w * 64 + 1, 64), none, lambda a, b: a.bitwiseOR(b))
    words = F.ceil(F.size("__bits") / 64).cast("int")
    code = F.when(words > 0, F.transform(F.sequence(F.lit(0), words - 1), word)).when(words == 0, F.array().cast("array<bigint>"))
    return vectors.withColumn("__bits", F.transform(vector_col, bit)).withColumn(out_col, F.when(F.col(vector_col).isNotNull(), code)).drop("__bits")


@functools.cache
def _masks(radius: int) -> np.ndarray:
    """All segments with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], np.int64)


def _segments(codes: np.ndarray) -> np.ndarray:
    """The segments of each code, as numbers."""
    return np.ascontiguousarray(codes, "<u8").view("<u2").astype(np.int64).reshape(len(codes), -1)


class CodeIndex:
    """Segment tables over codes, one row of words each, in order of (code, ID); of equal codes only the k + 1 smallest IDs can be among the nearest."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        same = np.r_[False, (codes[1:] == codes[:-1]).all(1)][: len(codes)]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(codes)))) if len(codes) else order
        keep = np.arange(len(codes)) - first <= k
        self.ids, self.codes, self.k = ids[keep], codes[keep], k
        self.tables = []
        for part in _segments(self.codes).T:
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange((1 << BITS) + 1))))

    def search(self, own: int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """IDs and distances of the k nearest codes, the smaller ID first among equals; ``own`` is left out."""
        seen, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        segments = _segments(code[None])[0]
        for radius in range(BITS + 1):
            met = []
            for segment, (order, starts) in zip(segments, self.tables, strict=True):
                places = segment ^ _masks(radius)
                a, b = starts[places], starts[places + 1]
                full = b > a
                met += [order[x:y] for x, y in zip(a[full], b[full], strict=True)]
            if met:
                new = np.setdiff1d(np.concatenate(met), seen)
                new = new[self.ids[new] != own]
                seen = np.r_[seen, new]
                distances = np.r_[distances, np.bitwise_count(self.codes[new] ^ code).sum(1, dtype=np.int64)]
            if len(seen) >= self.k and np.partition(distances, self.k - 1)[self.k - 1] < len(segments) * (radius + 1):
                break
        best = np.lexsort((self.ids[seen], distances))[: self.k]
        return self.ids[seen[best]], distances[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", code_col: str = "code") -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: the k nearest codes of each query, ties by smaller ID.

    A code is one 64-bit number or an array of them; shorter codes are filled up with 0.
    A query doesn't find rows with its own ID. Rows with a null ID or code are
    left out on both sides; a repeated query gives its rows once. Codes are
    indexed in shards, each searched by every block of queries, and the
    shards' best are merged.
    """
    spark = codes.sparkSession
    ship_package(spark)
    words = lambda df: F.col(code_col) if "array" in dict(df.dtypes)[code_col] else F.when(F.col(code_col).isNotNull(), F.array(code_col))
    usable = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), words(df).alias("code")).dropna().distinct()
    codes, queries = usable(codes), usable(queries)
    length = max((df.agg(F.max(F.size("code"))).first()[0] or 0) for df in (codes, queries))
    filled = lambda df: df.withColumn("code", F.slice(F.concat("code", F.array_repeat(F.lit(0).cast("bigint"), length)), 1, length)).distinct()
    codes, queries = (filled(df) if length else df.limit(0) for df in (codes, queries))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = -(-codes.count() // SHARD) or 1
    blocks = max(-(-queries.count() // SHARD), -(-parts // shards))
    packed = "shard int, block int, query boolean, ids binary, codes binary"

    def pack(query: bool, n: int):
        """Rows of packed codes, one for each of n groups and batch."""

        def run(batches):
            for batch in batches:
                ids, values = batch["id"].to_numpy(), batch["code"].flatten().to_numpy().reshape(-1, length)
                group = np.arange(len(ids)) % n
                used = range(min(n, len(ids)))
                columns = [
                    pa.array([None if query else g for g in used], pa.int32()),
                    pa.array([g if query else None for g in used], pa.int32()),
                    pa.array([query] * len(used)),
                    pa.array([ids[group == g].tobytes() for g in used], pa.binary()),
                    pa.array([values[group == g].tobytes() for g in used], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "query", "ids", "codes"])

        return run

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = codes.mapInArrow(pack(False, shards), packed).withColumn("block", every(blocks))
    right = queries.mapInArrow(pack(True, blocks), packed).withColumn("shard", every(shards))
    dealt = left.unionByName(right).withColumn("part", F.col("shard") * blocks + F.col("block")).repartitionById(shards * blocks, F.col("part"))

    def search(batches):
        held = {True: [], False: []}
        for batch in batches:
            for query, ids, values in zip(batch["query"].to_pylist(), batch["ids"].to_pylist(), batch["codes"].to_pylist(), strict=True):
                held[query].append((np.frombuffer(ids, np.int64), np.frombuffer(values, np.uint64).reshape(-1, length)))
        if not (held[True] and held[False]):
            return
        index = CodeIndex(*(np.concatenate(x) for x in zip(*held[False], strict=True)), k)
        for ids, values in held[True]:
            found = [(i, *index.search(i, c)) for i, c in zip(ids.tolist(), values, strict=True)]
            if found:
                columns = [np.repeat(ids, [len(f[1]) for f in found]), *(np.concatenate([f[j] for f in found]) for j in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "neighbour_id", "distance"])

    near = dealt.select("query", "ids", "codes").mapInArrow(search, "query_id bigint, neighbour_id bigint, distance bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
