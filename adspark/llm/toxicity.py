"""Toxicity scores from the nearest labelled examples.

Terms are words and the first six letters of longer ones. A text's vector holds
the TF-IDF weights of all its terms, raised for those that toxic texts contain
more often than others. Its neighbours are the labelled examples with the
highest cosine, found exactly: a matrix product adds up the most common terms
for many texts at a time, and a block-max inverted index the rarer ones. It
skips blocks of examples that can't hold a near one. Neighbours vote by
similarity, and an isotonic fit of the examples' own votes (each without
itself, and as a copy of itself) turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import checkpoint_root, ship_package

WORD = re.compile(r"[^\W\d_]+")
STEM = 6
#: The most common terms have a dense matrix of weights instead of postings.
COMMON = 256
#: Texts that are compared with the examples at a time.
GROUP = 64
#: Examples in a block of the index, and blocks that are opened before any bound is tested.
BLOCK, FIRST_BLOCKS = 128, 4
#: Rows that are scored and handed on at a time, a multiple of GROUP; a whole batch of long texts takes much memory.
ROWS = 8 * GROUP


def terms(text: str) -> Iterator[tuple[str, int]]:
    """Each term of a text and how often it occurs; a stem ends in ``*``."""
    counts = Counter(WORD.findall(text.lower()))
    stems: Counter = Counter()
    for word, n in counts.items():
        if len(word) > STEM:
            stems[word[:STEM] + "*"] += n
    yield from counts.items()
    yield from stems.items()


def vector(text: str | None, index: dict[str, int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's known terms, rising, and their weights; the vector has length 1."""
    words = WORD.findall((text or "").lower())
    words += [w[:STEM] + "*" for w in words if len(w) > STEM]
    at, counts = np.unique(np.fromiter(map(index.get, words, repeat(-1)), np.int32, len(words)), return_counts=True)
    at, counts = at[at >= 0], counts[at >= 0]
    v = (1 + np.log(counts)) * weights[at]
    return at, (v / np.sqrt(v @ v)).astype(np.float32) if len(at) else np.zeros(0, np.float32)


def alike(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows that puts similar ones together: by the nearest of a few centres, moved three times."""
    centres = vectors[:: max(1, len(vectors) // max(1, len(vectors) // BLOCK))]
    nearest = np.zeros(len(vectors), int)
    for _ in range(3 if len(vectors) > BLOCK else 0):
        nearest = np.argmax(vectors @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return np.argsort(nearest, kind="stable")


def ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``first`` and hold ``n`` each, one range after the other."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


@dataclass
class Examples:
    """Labelled examples in a block-max inverted index; the terms are numbered from the most common on.

    Examples that are alike stand next to each other, in blocks of ``BLOCK``.
    A rarer term's postings in one block are a run. ``bounds`` has each run's
    largest weight, ``blocks`` its block, ``starts`` where it begins, and ``runs``
    each term's first run. They are quickly made from the postings, so they
    aren't sent to tasks.
    """

    index: dict[str, int]
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    held: np.ndarray
    common: np.ndarray
    k: int
    votes: np.ndarray
    rates: np.ndarray
    without: float

    @classmethod
    def build(cls, index: dict[str, int], weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Examples:
        bare = toxic[[not len(at) for at, _ in vectors]] if vectors else toxic
        common = np.zeros((len(vectors), min(COMMON, len(index))), np.float32)
        for row, (at, w) in zip(common, vectors, strict=True):
            split = np.searchsorted(at, COMMON)
            row[at[:split]] = w[:split]
        order = alike(common)
        ids, toxic, common, vectors = ids[order], toxic[order], common[order], [vectors[i] for i in order]
        owner = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(at) for at, _ in vectors])
        at = np.concatenate([np.zeros(0, np.int32), *(a for a, _ in vectors)])
        held = np.concatenate([np.zeros(0, np.float32), *(w for _, w in vectors)])
        rare = at >= COMMON
        owner, at, held = owner[rare], at[rare] - COMMON, held[rare]
        order = np.argsort(at, kind="stable")
        owner = owner.astype(np.uint16 if len(vectors) <= 1 << 16 else np.int32)
        lengths = np.bincount(at, minlength=max(0, len(index) - COMMON)).astype(np.int32)
        nothing = np.array([0.0])
        return cls(index, weights, ids, toxic, lengths, owner[order], held[order], common, k, nothing, nothing, float(bare.sum() + 0.5) / (len(bare) + 10))

    def __post_init__(self):
        term = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        block = self.holders // BLOCK
        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block.astype(np.int32), prepend=-1) != 0))
        self.starts = np.r_[first, len(term)].astype(np.int32)
        self.blocks = block[first]
        self.bounds = np.maximum.reduceat(self.held, first) if len(first) else self.held
        self.runs = np.searchsorted(term[first], np.arange(len(self.lengths) + 1)).astype(np.int32)

    def __reduce__(self):
        return Examples, tuple(getattr(self, f.name) for f in fields(self))

    def _add_rare(self, sums: np.ndarray, runs: np.ndarray, weights: np.ndarray, opened: np.ndarray) -> None:
        """Adds the rarer terms' share to the cosines of the examples in the blocks ``opened``; ``weights`` go with ``runs``."""
        inside = np.isin(self.blocks[runs], opened)
        runs = runs[inside]
        n = self.starts[runs + 1] - self.starts[runs]
        postings = ranges(self.starts[runs], n)
        sums += np.bincount(self.holders[postings], self.held[postings] * np.repeat(weights[inside], n), len(sums))

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]], everywhere: bool = False) -> Iterator[np.ndarray]:
        """For each vector its cosines with the examples; exact for the k nearest, and with ``everywhere`` for all.

        Blocks are opened in two steps: first those with the highest bounds,
        then all whose bound reaches the k-th best cosine found there. Examples
        in other blocks keep the share of the common terms, which is less.
        """
        n = len(self.ids)
        edges = np.arange(0, n, BLOCK)
        blocks = len(edges)
        for first in range(0, len(vectors), GROUP):
            group = vectors[first : first + GROUP]
            often = np.zeros((len(group), self.common.shape[1]), np.float32)
            splits = [int(np.searchsorted(at, COMMON)) for at, _ in group]
            for row, split, (at, weights) in zip(often, splits, group, strict=True):
                row[at[:split]] = weights[:split]
            shares = often @ self.common.T
            tops = np.maximum.reduceat(shares, edges, 1) if n else shares
            for sums, bound, split, (at, weights) in zip(shares.astype(float), tops, splits, group, strict=True):
                at, weights = at[split:] - COMMON, weights[split:]
                if len(at) and blocks:
                    count = self.runs[at + 1] - self.runs[at]
                    runs, weights = ranges(self.runs[at], count), np.repeat(weights, count)
                    bound = bound + np.bincount(self.blocks[runs], weights * self.bounds[runs], blocks)
                    order = np.argsort(-bound)
                    opened = blocks if everywhere else max(FIRST_BLOCKS, -(-2 * self.k // BLOCK))
                    self._add_rare(sums, runs, weights, order[:opened])
                    if opened < blocks:
                        least = np.partition(sums, -self.k)[-self.k]
                        more = order[opened:][bound[order[opened:]] + 1e-5 >= least]
                        if len(more):
                            self._add_rare(sums, runs, weights, more)
                yield sums

    def nearest(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples, and of all that are as near as the last of them."""
        least = np.partition(cosines, -self.k)[-self.k] if len(cosines) > self.k else 0.0
        at = np.flatnonzero((cosines > 0) & (cosines + 1e-6 >= least))
        at = at[np.lexsort((self.ids[at], -cosines[at].round(6)))]
        return at, cosines[at].astype(float)

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float | None:
        """The share of toxic neighbours; the fourth power lets a copy outvote texts that are only a little alike."""
        power = cosines**4
        return float(power @ self.toxic[at] / power.sum()) if len(at) else None

    def own_votes(self, ids: list[int], texts: list[str | None]) -> Iterator[tuple[float | None, float | None]]:
        """For each of the examples: the vote on it without itself, and on a copy of it."""
        for own, cosines in zip(ids, self.cosines([vector(t, self.index, self.weights) for t in texts], True), strict=True):
            copy = self.vote(*self.nearest(cosines))
            same = np.flatnonzero(self.ids == own)
            cosines[same[np.argmax(cosines[same])]] = 0
            yield self.vote(*self.nearest(cosines)), copy

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int], list[float]]]:
        """For each text its calibrated probability, and the three nearest examples with their cosines."""
        for cosines in self.cosines([vector(t, self.index, self.weights) for t in texts]):
            at, near = self.nearest(cosines)
            vote = self.vote(at, near)
            score = self.without if vote is None else float(np.interp(vote, self.votes, self.rates))
            yield score, self.ids[at[:3]].tolist(), near[:3].round(6).tolist()


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function of x nearest to y, as the middle and height of each step; adjacent violators are pooled."""
    order = np.lexsort((y, x))
    steps: list[list[float]] = []
    for a, b in zip(x[order], y[order], strict=True):
        steps.append([a, b, 1])
        while len(steps) > 1 and (steps[-2][1] >= steps[-1][1] or steps[-2][0] == steps[-1][0]):
            (a1, b1, n1), (a2, b2, n2) = steps[-2:]
            steps[-2:] = [[(a1 * n1 + a2 * n2) / (n1 + n2), (b1 * n1 + b2 * n2) / (n1 + n2), n1 + n2]]
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def fit_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int = 5_000, k: int = 15, max_characters: int = 50_000_000
) -> Examples:
    """Fits terms, weights, index and calibration on ``texts`` ``(id, text)`` with ``labels`` ``(id, toxic)``.

    At most ``max_examples`` different texts are used, chosen by a hash of
    their ID, with at most ``max_characters`` characters together and a
    hundredth of that each, so the model fits in memory whatever the number of
    labels and the length of texts. The whole text of each example counts. Copies
    count once, with their smallest ID. Of repeated labels the largest holds;
    rows with a null ID or label are left out.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    labels = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # Only IDs and hashes are shuffled to choose the examples; their texts are read afterwards.
    hashed = texts.select("id", "text", F.xxhash64("text").alias("content"), F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    short = hashed.where(F.col("size") <= max_characters // 100).select("id", "content", "size")
    copies = short.join(labels, "id").groupBy("content").agg(F.min(F.struct("id", "toxic", "size")).alias("first"))
    order = (F.xxhash64("id"), F.col("id"), F.col("content"))
    chosen = copies.select("content", "first.*").orderBy(*order).limit(max_examples)
    # The window sees no more than the rows just limited.
    chosen = chosen.withColumn("total", F.sum("size").over(Window.orderBy(*order))).where(F.col("total") <= max_characters).select("content", "id", "toxic")
    sample = hashed.join(F.broadcast(chosen), ["id", "content"]).dropDuplicates(["id", "content"]).select("id", "text", "toxic").checkpoint()

    def count(batches):
        for batch in batches:
            docs, positive = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = [t for t, _ in terms(text.as_py() or "")]
                docs.update(found)
                if toxic:
                    positive.update(found)
            columns = [list(docs), list(docs.values()), [positive[t] for t in docs]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["term", "docs", "positive"])

    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / max(n, 1)
    counted = sample.mapInArrow(count, "term string, docs bigint, positive bigint").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("positive").alias("positive"))
    found = counted.toArrow().sort_by([("docs", "descending"), ("term", "ascending")])
    docs, positive = (found[c].to_numpy().astype(float) for c in ("docs", "positive"))
    z = (positive - 0.5 - docs * share) / np.sqrt(docs * share * (1 - share) + 1e-9)
    # Terms of a few copied texts say less about others: their link counts by how many toxic examples have them.
    link = np.maximum(z, 0) * positive / (positive + max(3, 0.03 * toxic))
    weights = np.log((n + 1) / docs) * (1 + link**3 / 5)
    index = {t: i for i, t in enumerate(found["term"].to_pylist())}
    shared = spark.sparkContext.broadcast((index, weights))

    def vectors(batches):
        for batch in batches:
            pairs = [vector(text.as_py(), *shared.value) for text in batch["text"]]
            columns = [batch["id"], batch["toxic"], *(pa.array([p[i].tobytes() for p in pairs], pa.binary()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "at", "weights"])

    rows = sample.mapInArrow(vectors, "id bigint, toxic int, at binary, weights binary").toArrow().sort_by([("id", "ascending"), ("at", "ascending")])
    pairs = [(np.frombuffer(a, np.int32), np.frombuffer(w, np.float32)) for a, w in zip(rows["at"].to_pylist(), rows["weights"].to_pylist(), strict=True)]
    model = Examples.build(index, weights, rows["id"].to_numpy(), rows["toxic"].to_numpy().astype(float), pairs, k)
    shared.destroy()
    fitted = spark.sparkContext.broadcast(model)

    def votes(batches):
        for batch in batches:
            own = list(fitted.value.own_votes(batch["id"].to_pylist(), batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], *(pa.array([o[i] for o in own], pa.float64()) for i in (0, 1))], ["toxic", "new", "copy"])

    own = sample.mapInArrow(votes, "toxic int, new double, copy double").toArrow()
    fitted.destroy()
    x = np.concatenate([own[c].to_numpy().astype(float) for c in ("new", "copy")])
    y = np.tile(own["toxic"].to_numpy().astype(float), 2)
    if not np.isnan(x).all():
        model.votes, model.rates = isotonic(x[~np.isnan(x)], y[~np.isnan(x)])
    return model


def score_toxicity(docs: DataFrame, examples: Examples, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (probability of being toxic), ``near_ids`` and ``near_cosines`` (the evidence).

    Only the text is looked at. A text with no word of any example, a null or
    an empty one gets the rate of toxic examples without words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(examples)
    added = "score double, near_ids array<bigint>, near_cosines array<double>"
    kinds = (pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
    names = ["score", "near_ids", "near_cosines"]
    passed = docs.drop("__text", *names)
    schema = passed.selectExpr("*", *(f"cast(null as {c.split(' ', 1)[1]}) {c.split(' ', 1)[0]}" for c in added.split(", "))).schema
    # A text column that is passed on anyway isn't sent twice.
    source = text_col if dict(passed.dtypes).get(text_col) == "string" else "__text"

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                out = list(shared.value.scores(part[source].to_pylist()))
                columns = [pa.array([o[i] for o in out], kind) for i, kind in enumerate(kinds)]
                keep = part.drop_columns(["__text"]) if source == "__text" else part
                yield pa.RecordBatch.from_arrays([*keep.columns, *columns], [*keep.schema.names, *names])

    rows = passed if source == text_col else passed.withColumn("__text", F.col(text_col).cast("string"))
    return rows.mapInArrow(run, schema)
