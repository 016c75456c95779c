"""Near-duplicate join of texts by Jaccard similarity of their word shingles.

The join is exact. Texts with the same shingle set form one class first, so
copies cost one member. Candidates then come from prefix filters under several
global orders: every order puts rare shingles first and breaks ties by its own
hash, and two similar sets must share a shingle of their prefixes under each.

1. One pass over the texts hashes the shingles and deals them out by hash,
   packed into binary chunks. Shingles that only one class has can never
   match, and fill up the prefixes of most texts, which drop out there.
2. In the list of classes sharing a prefix shingle, all are compared with one
   pivot, the class with the fewest unshared shingles (usually the original of
   a family of copies). That is linear in the list's size.
3. Two classes that are not both linked to their common pivot are compared
   only if they also meet in a shingle that the pivot lacks (or both are mostly
   part of a larger pivot), their overlaps with it leave room for the similarity
   asked for, and the prefixes of all orders meet. So texts that have a template
   in common, but too little else, are not compared with each other.

Connected links give the components. Memory of a task follows the input size
over ``spark.sql.shuffle.partitions``; about 10 MB of Parquet text each is right.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adspark.llm.shingles import U, mix, shingle_set, utf8_arrays
from adspark.operators.graph import connected_components
from adspark.session import checkpoint_root, ship_package

ORDERS = 3
#: Texts whose shingles are packed at a time; a whole batch of them takes ten times the memory of its texts.
TEXTS = 2000

#: Rows between the passes: documents (id, n, set_id), or packed shingles with the classes that own them.
PACKED = "part int, id bigint, n bigint, set_id bigint, first bigint, tokens binary, owners binary, counts binary, sets binary, sizes binary"
CLASSES = (
    "id bigint, n bigint, set_id bigint, shared bigint, tokens binary, "
    + ", ".join(f"prefix{k} array<bigint>" for k in range(ORDERS))
)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in schema.split(", "))])


def _batch(schema: pa.Schema, length: int, /, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema
    )


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts in sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _narrow(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs, after one byte with that width."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(value: pa.Scalar) -> np.ndarray:
    """The numbers that ``_narrow`` packed."""
    data = np.frombuffer(value.as_buffer(), np.uint8)
    narrow = data[1:].reshape(-1, int(data[0]))
    out = np.zeros((len(narrow), 8), np.uint8)
    out[:, : narrow.shape[1]] = narrow
    return out.view("<u8")[:, 0]


def _pack(schema, part, tokens, owner, sets, sizes, counts=None):
    """A row for each part; the arrays are sorted by part, then token, and owner points into sets and sizes.

    Hashes do not compress, but the steps between sorted ones are small: only the first is stored whole.
    """
    starts = _runs(part)
    rows = {"part": part[starts], "first": tokens[starts].view(np.int64), "tokens": [], "owners": [], "counts": [], "sets": [], "sizes": []}
    for a, b in zip(starts, np.r_[starts[1:], len(part)], strict=True):
        used, local = np.unique(owner[a:b], return_inverse=True)
        rows["tokens"].append(_narrow(np.diff(tokens[a:b], prepend=tokens[a])))
        rows["owners"].append(_narrow(local))
        rows["counts"].append(None if counts is None else _narrow(counts[a:b]))
        rows["sets"].append(sets[used].tobytes())
        rows["sizes"].append(_narrow(sizes[used]))
    return _batch(schema, len(starts), **rows)


def _unpack(chunks: list[pa.RecordBatch]):
    """tokens, set and size of each packed shingle, and its count where there is one."""
    tokens, sets, sizes, counts = [], [], [], []
    for chunk in chunks:
        for f, t, o, c, s, z in zip(*(chunk[k] for k in ("first", "tokens", "owners", "counts", "sets", "sizes")), strict=True):
            tokens.append(np.cumsum(_widen(t)) + np.int64(f.as_py()).view(np.uint64))
            owner = _widen(o).astype(np.intp)
            sets.append(np.frombuffer(s.as_buffer(), np.int64)[owner])
            sizes.append(_widen(z).astype(np.uint32)[owner])
            if c.is_valid:
                counts.append(_widen(c).astype(np.uint32))
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    return join(tokens, np.uint64), join(sets, np.int64), join(sizes, np.uint32), join(counts, np.uint32)


def _split(batches, schema: pa.Schema, parts: int, chunks: list[pa.RecordBatch]):
    """Passes document rows on, dealt out evenly, and keeps packed shingles for the end."""
    at = 0
    for batch in batches:
        packed = batch["tokens"].is_valid()
        chunks.append(batch.filter(packed))
        docs = batch.filter(pa.compute.invert(packed))
        if len(docs):
            part = (np.arange(at, at + len(docs)) % parts).astype(np.int32)
            at += len(docs)
            names = [n for n in ("id", "n", "set_id") if n in schema.names]
            extra = {"part": part} if "part" in schema.names else {}
            yield _batch(schema, len(docs), **extra, **{k: docs[k] for k in names})


def _hashed(width: int, parts: int):
    schema = _arrow(PACKED)

    def run(batches):
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            sets = [shingle_set(text, width) for text in utf8_arrays(batch["text"])]
            ids = [_set_id(s) if len(s) else None for s in sets]
            spread = (np.arange(len(sets)) % parts).astype(np.int32)
            yield _batch(schema, len(sets), part=spread, id=batch["id"], n=[len(s) for s in sets], set_id=ids)
            own = list({i: s for i, s in zip(ids, sets, strict=True) if i is not None}.items())
            if not own:
                continue
            sizes = np.array([len(s) for _, s in own])
            tokens, owner = np.concatenate([s for _, s in own]), np.repeat(np.arange(len(own)), sizes)
            order = np.argsort(tokens)
            tokens, owner = tokens[order], owner[order]
            part = ((tokens >> U(32)) * U(parts) >> U(32)).astype(np.int32)
            yield _pack(schema, part, tokens, owner, np.array([i for i, _ in own], np.int64), sizes)

    return run


def _shared(parts: int):
    """Keeps the shingles that at least two classes have, with that number of classes, dealt out by class."""
    schema = _arrow(PACKED)

    def run(batches):
        chunks: list[pa.RecordBatch] = []
        yield from _split(batches, schema, parts, chunks)
        tokens, sets, sizes, _ = _unpack(chunks)
        chunks.clear()
        order = np.argsort(tokens)
        same = tokens[order[1:]] == tokens[order[:-1]]
        order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        tokens, sets, sizes = tokens[order], sets[order], sizes[order]
        order = np.lexsort((sets, tokens))
        tokens, sets, sizes = tokens[order], sets[order], sizes[order]
        once = _runs(tokens, sets)
        tokens, sets, sizes = tokens[once], sets[once], sizes[once]
        starts = _runs(tokens)
        counts = np.diff(np.r_[starts, len(tokens)])
        counts = np.repeat(counts, counts)
        part = (sets % parts).astype(np.int32)
        keep = np.flatnonzero(counts > 1)
        keep = keep[np.argsort(part[keep], kind="stable")]
        if len(keep):
            ids, first, owner = np.unique(sets[keep], return_index=True, return_inverse=True)
            yield _pack(schema, part[keep], tokens[keep], owner, ids, sizes[keep][first], counts[keep])

    return run


def _classes(percent: int):
    """Of the classes with a shared shingle in their prefix: the shared shingles, and the prefix under each order."""
    schema = _arrow(CLASSES)

    def run(batches):
        chunks: list[pa.RecordBatch] = []
        yield from _split(batches, schema, 1, chunks)
        tokens, sets, sizes, counts = _unpack(chunks)
        chunks.clear()
        order = np.lexsort((tokens, sets))
        tokens, sets, sizes, counts = tokens[order], sets[order], sizes[order].astype(np.int64), counts[order]
        starts = _runs(sets)
        ends = np.r_[starts[1:], len(sets)]
        n = sizes[starts]
        left = n - -(-percent * n // 100) + 1 - (n - (ends - starts))  # of the prefix, after the unshared shingles
        rows = {name: [] for name in schema.names}
        for i in np.flatnonzero(left > 0):
            own, rare = tokens[starts[i] : ends[i]], np.log2(counts[starts[i] : ends[i]]).astype(np.uint8)
            for k, v in (("set_id", sets[starts[i]]), ("n", n[i]), ("shared", len(own)), ("tokens", own.tobytes() + rare.tobytes())):
                rows[k].append(v)
            for k in range(ORDERS):
                rows[f"prefix{k}"].append(own[np.lexsort((mix(own, k + 11), rare))[: left[i]]].view(np.int64))
            if len(rows["n"]) == 1000:
                yield _batch(schema, 1000, **{k: v for k, v in rows.items() if v})
                rows = {name: [] for name in schema.names}
        if rows["n"]:
            yield _batch(schema, len(rows["n"]), **{k: v for k, v in rows.items() if v})

    return run


def _inside(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which values of a sorted array are in another one."""
    at = np.searchsorted(other, own)
    at[at == len(other)] = 0
    return other[at] == own if len(other) else np.zeros(len(own), bool)


def _shingles(packed: bytes) -> np.ndarray:
    """The sorted shingles of a class; one byte for each one's rarity follows them."""
    return np.frombuffer(packed, np.uint64, len(packed) // 9)


@F.pandas_udf(LongType())
def _overlap(a, b):
    sides = (sorted((_shingles(x), _shingles(y)), key=len) for x, y in zip(a, b, strict=True))
    return pd.Series([int(_inside(x, y).sum()) for x, y in sides], dtype="int64")


def _beside(percent: int):
    """Compares a class with its pivot: the overlap, how many shingles the pivot lacks, and a prefix of those.

    A class similar to this one that shares more with it than the pivot's
    shingles can hold must have a shingle of this prefix in its own.
    """

    @F.pandas_udf("common bigint, rest bigint, beyond array<bigint>")
    def run(pivot: pd.Series, own: pd.Series, n: pd.Series) -> pd.DataFrame:
        common, lacks, beyond = [], [], []
        for p, packed, size in zip(pivot, own, n, strict=True):
            o = _shingles(packed)
            inside = _inside(o, _shingles(p))
            common.append(int(inside.sum()))
            rest, rare = o[~inside], np.frombuffer(packed, np.uint8, len(o), 8 * len(o))[~inside]
            lacks.append(len(rest))
            least = max(1, -(-percent * size // 100) - common[-1])
            beyond.append(rest[np.lexsort((mix(rest, 11), rare))[: max(0, len(rest) - least + 1)]].view(np.int64))
        return pd.DataFrame({"common": common, "rest": lacks, "beyond": beyond})

    return run


def _similar(percent: int, common, n_a, n_b):
    return F.lit(100 + percent) * common >= F.lit(percent) * (n_a + n_b)


def _side(classes: DataFrame, name: str, *columns: str) -> DataFrame:
    return classes.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))


def beside_pivots(classes: DataFrame, percent: int) -> DataFrame:
    """``(pivot, set_id, common, beyond, n, pivot_n, rest, linked)``: each class next to the pivots of its prefix shingles."""
    listed = classes.select("set_id", ((F.col("n") - F.col("shared")) / F.col("n")).alias("own"), F.explode("prefix0").alias("token"))
    pivots = listed.groupBy("token").agg(F.min(F.struct("own", "set_id")).alias("least"), F.count("*").alias("members"))
    pivots = pivots.where("members > 1").select("token", F.col("least.set_id").alias("pivot"))
    pairs = listed.join(pivots, "token").where("set_id != pivot").select("pivot", F.col("set_id").alias("member")).distinct()
    # Both sides take the same columns, so that Spark shuffles the classes once for the two joins.
    near = pairs.join(_side(classes, "pivot", "n", "tokens"), "pivot").join(_side(classes, "member", "n", "tokens"), "member")
    near = near.withColumn("found", _beside(percent)("pivot_tokens", "member_tokens", "member_n"))
    return near.select(
        "pivot", F.col("member").alias("set_id"), "found.*", F.col("member_n").alias("n"), "pivot_n",
        _similar(percent, F.col("found.common"), F.col("pivot_n"), F.col("member_n")).alias("linked"),
    )


def further_pairs(near: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: classes with a common pivot that may be similar though not both are linked to it.

    What two such classes share either has a shingle that the pivot lacks, so
    that they meet in its list, or lies within the pivot's shingles. The second
    is possible only if one of them is smaller than the pivot and both are
    mostly part of it. Texts that have no more than a template in common meet
    in neither way.
    """
    a, b = near.where("not linked").alias("a"), near.alias("b")
    same = F.col("a.pivot") == F.col("b.pivot")
    fits = (F.col("b.linked") | (F.col("a.set_id") != F.col("b.set_id"))) & (
        F.lit(100) * F.least("a.n", "b.n") >= F.lit(percent) * F.greatest("a.n", "b.n")
    )
    within = F.least("a.common", "b.common")
    room = within + F.least("a.rest", "b.rest")
    pair = [F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")]

    part = F.lit(100) * F.col("common") >= F.lit(percent) * F.col("n")
    inner, smaller = a.where(part).alias("a"), b.where(part & (F.col("n") < F.col("pivot_n"))).alias("b")
    inner = inner.join(smaller, same & fits & _similar(percent, within, F.col("a.n"), F.col("b.n"))).select(*pair)

    a, b = (side.withColumn("token", F.explode("beyond")).drop("beyond").alias(name) for side, name in ((a, "a"), (b, "b")))
    met = same & (F.col("a.token") == F.col("b.token"))
    outer = a.join(b, met & fits & _similar(percent, room, F.col("a.n"), F.col("b.n"))).select(*pair)
    return inner.unionByName(outer).distinct()


def similar_links(classes: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: links between classes that connect every pair of similar classes."""
    near = beside_pivots(classes, percent).checkpoint()
    prefixes = [f"prefix{k}" for k in range(ORDERS)]
    further = further_pairs(near, percent)
    for side in "ab":
        further = further.join(_side(classes, side, "n", "tokens", *prefixes), side)
    for p in prefixes:
        further = further.where(F.arrays_overlap(f"a_{p}", f"b_{p}"))
    further = further.where(_similar(percent, _overlap("a_tokens", "b_tokens"), F.col("a_n"), F.col("b_n")))
    return near.where("linked").select(F.col("pivot").alias("src"), F.col("set_id").alias("dst")).unionByName(
        further.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)``: a row for each row of ``docs``.

    Two texts link when ``100 * |intersection| >= percent * |union|`` of their
    distinct ``width``-word shingles; a shorter text is one shingle. The
    component is the smallest ID that links reach. A text that is null or has
    no words has no shingles and is its own component. Repeated rows stay, and
    rows with a null ID get the component of their group, or null when alone.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    state = texts.mapInArrow(_hashed(width, parts), PACKED).repartitionById(parts, F.col("part"))
    state = state.mapInArrow(_shared(parts), PACKED).repartitionById(parts, F.col("part"))
    state = state.mapInArrow(_classes(percent), CLASSES).checkpoint()
    rows = state.where("tokens is null").select("id", "n", "set_id")
    labels = connected_components(similar_links(state.where("tokens is not null"), percent))
    least = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
    least = least.join(labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    least = least.withColumn("component", F.coalesce("component", "set_id"))
    first = least.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = least.join(first, "component").select("set_id", "component_id").checkpoint()
    return rows.join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
