"""How far the sources of each language differ in their words.

Every text is read once: tasks count terms per language and source, and only
those counts are shuffled. A kept term then has one count level in each source.
Indicator columns, one for each (source, level), say which terms have it; their
matrix multiplied by its own transpose gives, for every two sources, how many
terms have each pair of levels. Pricing these joint tables gives the distance
between the sources. The products are taken block by block and are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import checkpoint_root, ship_package

#: Maps each byte of UTF-8 text to itself, A-Z to a-z and every other ASCII character to a space.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: A task hands on its counts after this much text or this many different terms.
FLUSH_BYTES, FLUSH_TERMS = 64 << 20, 400_000
#: Terms in a block, and indicator columns that are multiplied at a time.
BLOCK, TILE = 2048, 2048
#: Up to this many groups, their totals are sent to every task; beyond it, Spark chooses how to join them.
SMALL = 50_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and texts, as partial counts that still need adding up.

    Terms are runs of letters and of characters outside ASCII, with A-Z
    lower-cased. Each group of texts also has a row for the term '', with n 0.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def table(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, held) in groups.items():
            terms = pa.array([b"", *found], pa.binary()).cast(pa.string())
            columns = [pa.array([value] * len(terms), pa.string()) for value in (lang, source)]
            counts = [pa.array([0, *found.values()], pa.int64()), pa.array([0, *(held[t] for t in found)], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, terms, *counts], names)

    def run(batches):
        groups, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                words = text.translate(_LETTERS).split()
                found, held = groups[lang, source]
                found.update(words)
                held.update(set(words))
                size += len(text) + 100
                if size > FLUSH_BYTES or len(found) > FLUSH_TERMS:
                    yield from table(groups)
                    groups.clear()
                    size = 0
        yield from table(groups)

    ship_package(docs.sparkSession)
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(plain("lang").alias("lang"), plain("source").alias("source"), plain("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def _price(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1 on; exact also for counts of more than 64 bits' worth."""
    whole = lambda c: c.cast("decimal(18,0)")
    return F.lit(1) + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * whole(n + 5), whole(total + 5 * terms))


def joint_distances(levels: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """For each two columns the sum over rows of the absolute difference of their prices.

    ``levels`` has a row for each term and a column for each group; in a
    column, the price depends on the level alone.
    """
    rows, groups = levels.shape
    marks, price = [], []
    for g in range(groups):
        _, first, level = np.unique(levels[:, g], return_index=True, return_inverse=True)
        marks.append(level)
        price.append(prices[first, g])
    widths = np.array([len(p) for p in price])
    # Tiles of whole groups; a group has at most as many levels as the block has terms.
    tiles, start = [], 0
    for g in range(1, groups + 1):
        if g == groups or widths[start : g + 1].sum() > TILE:
            tiles.append((start, g))
            start = g

    def indicators(start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = np.r_[0, np.cumsum(widths[start:end])]
        one_hot = np.zeros((rows, edges[-1]), np.float32)
        for g in range(start, end):
            one_hot[np.arange(rows), edges[g - start] + marks[g]] = 1
        return one_hot, np.concatenate(price[start:end]), edges[:-1]

    out = np.zeros((groups, groups), np.int64)
    for i, (a, b) in enumerate(tiles):
        left, p, rises = indicators(a, b)
        for c, d in tiles[i:]:
            right, q, falls = (left, p, rises) if c == a else indicators(c, d)
            # Counts up to the block's size are exact in 32-bit floating point.
            joint = (left.T @ right).astype(np.int64) * np.abs(p[:, None] - q[None, :])
            out[a:b, c:d] = np.add.reduceat(np.add.reduceat(joint, rises, 0), falls, 1)
            out[c:d, a:b] = out[a:b, c:d].T
    return out


def _distances(terms: DataFrame) -> DataFrame:
    """``(lang, i, j, value)`` from rows ``(lang, levels, prices)``: partial sums for groups numbered i < j."""
    names = ["lang", "i", "j", "value"]

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                part = batch.filter(pa.array(langs == lang))
                levels, prices = (part[c].flatten().to_numpy().reshape(len(part), -1) for c in ("levels", "prices"))
                for at in range(0, len(part), BLOCK):
                    sums[lang] = sums.get(lang, 0) + joint_distances(levels[at : at + BLOCK], prices[at : at + BLOCK])
        for lang, total in sums.items():
            i, j = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i), pa.array(j), pa.array(total[i, j])], names)

    return terms.select("lang", "levels", "prices").mapInArrow(run, "lang string, i bigint, j bigint, value bigint")


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from the others.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as ''. A
    language keeps the terms that at least ``min_docs`` of its texts have. A
    term's price in a group is 1 + floor(10**9 * (n + 5) / (N + 5 * V)): n
    occurrences there, N of all kept terms, V kept terms in the language.

    Part ``pair``: each other source of the language, with the sum of the
    price differences over all kept terms (0 if there are none). Part ``term``:
    the ``top`` terms of the source that are priced above the whole language,
    with the difference. Rank 1 is the largest value; equal values rank by item.
    Texts without terms still make their source appear; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counted = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One entry for each source that has the term.
    by_term = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = by_term.where((F.col("term") == "") | (F.col("docs") >= min_docs)).drop("docs").checkpoint()

    real = F.col("term") != ""
    totals = terms.select("lang", real.cast("bigint").alias("real"), F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count_if(real).alias("terms"))
    groups = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups")).join(sizes, "lang").checkpoint()
    if (groups.agg(F.sum(F.size("groups"))).first()[0] or 0) <= SMALL:
        groups = F.broadcast(groups)

    count = lambda g: F.coalesce(F.try_element_at(F.map_from_entries("counts"), g["source"]), F.lit(0).cast("bigint"))
    # The row of the term '' has a level of its own that costs nothing, so each language has a distance for all its sources.
    levels = F.when(real, F.transform("groups", count)).otherwise(F.transform("groups", lambda g: F.lit(-1).cast("bigint")))
    table = terms.join(groups, "lang").withColumn("levels", levels)
    price = F.transform(F.arrays_zip("levels", "groups"), lambda x: _price(x["levels"], x["groups"]["total"], F.col("terms")))
    table = table.withColumn("prices", F.when(real, price).otherwise(F.transform("groups", lambda g: F.lit(0).cast("bigint"))))

    name = lambda i: F.get("groups", F.col(i).cast("int"))["source"]
    sums = _distances(table).groupBy("lang", "i", "j").agg(F.sum("value").alias("value")).join(groups, "lang")
    both = F.array(F.struct(name("i").alias("source"), name("j").alias("item")), F.struct(name("j").alias("source"), name("i").alias("item")))
    pairs = sums.select("lang", F.inline(both), "value")

    add = lambda field: F.aggregate(field, F.lit(0).cast("bigint"), lambda a, x: a + x)
    whole = _price(add("levels"), add(F.transform("groups", lambda g: g["total"])), F.col("terms"))
    entries = F.arrays_zip("groups", "levels", "prices")
    each = table.where(real).select("lang", "term", whole.alias("whole"), F.explode(entries).alias("e")).where("e.levels > 0 and e.prices > whole")
    words = each.select("lang", F.col("e.groups.source").alias("source"), F.col("term").alias("item"), (F.col("e.prices") - F.col("whole")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return pairs.select(*columns("pair")).unionByName(words.select(*columns("term")).where(F.col("rank") <= top))
