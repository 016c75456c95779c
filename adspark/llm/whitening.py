"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components come from a block Jacobi-Davidson method. The covariance matrix
is never formed: Spark multiplies the centred vectors by a few directions at a
time, and only such products (dimensions x directions) reach the driver. There,
each direction that isn't exact yet gets a correction equation, solved roughly
by MINRES with more such products, and the corrections widen the subspace in
which the best directions are chosen (Rayleigh-Ritz). Finished ones are locked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import checkpoint_root, ship_package

#: Steps of 1/64 in a component, counted from -1,000,000 on.
SCALE, OFFSET = 64, 1_000_000
#: More directions are sought than asked for, so that none of the largest is missed.
SPARE = 2
INNER_STEPS = 4


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


@dataclass(frozen=True)
class Whitening:
    """``count`` different vectors with sums ``sums`` by dimension; unit ``directions`` as columns, by falling variance."""

    count: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors minus the mean, whose whole part is taken off exactly."""
        return centred(x, self.count, self.sums)


def centred(x: np.ndarray, count: int, sums: tuple[int, ...]) -> np.ndarray:
    whole = np.array([s // count for s in sums], np.int64)
    return (x - whole) - np.array([s % count / count for s in sums])


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with column ``x``: each component as floor(64 * c) + 1,000,000.

    Rows whose vector is null or holds null, NaN or infinite entries are left
    out. So are empty vectors and those of another length than most.
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    vector = F.col(vector_col).cast("array<double>")
    good = vectors.withColumn("x", vector).where(F.forall("x", entry) & (F.size("x") > 0))
    lengths = good.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    fitting = good.where(F.size("x") == (lengths[0] if lengths else 0))
    return fitting.withColumn("x", F.transform("x", lambda c: F.floor(c * SCALE).cast("bigint") + OFFSET))


def _minres(product: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one for each column, that share their products."""
    norm = lambda v: np.linalg.norm(v, axis=0)
    safe = lambda v: np.where(v > 0, v, 1.0)
    x, w, w_old = (np.zeros_like(right) for _ in range(3))
    before, here = np.zeros_like(right), right
    beta, beta_old = norm(right), np.ones(right.shape[1])
    rest, bar, above, cos, sin = beta.copy(), np.zeros_like(beta), np.zeros_like(beta), -np.ones_like(beta), np.zeros_like(beta)
    for step in range(steps):
        v = here / safe(beta)
        after = product(v) - (beta / beta_old * before if step else 0)
        alpha = (v * after).sum(0)
        after -= alpha / safe(beta) * here
        before, here, beta_old, beta = here, after, safe(beta), norm(after)
        # The Lanczos matrix is brought to triangular form by one rotation a step.
        upper, delta, bar_here = above, cos * bar + sin * alpha, sin * bar - cos * alpha
        above, bar = sin * beta, -cos * beta
        gamma = safe(np.hypot(bar_here, beta))
        cos, sin = bar_here / gamma, beta / gamma
        w_old, w = w, (v - upper * w_old - delta * w) / gamma
        x = x + cos * rest * w
        rest = sin * rest
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, k: int, tolerance: float = 2e-13, rounds: int = 200):
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    ``product`` multiplies the matrix by a few columns. A pair is finished once
    its residual is at most ``tolerance`` times the largest eigenvalue.
    """
    want = min(k + SPARE, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(7).normal(size=(size, want)))[0]
    images = product(space)
    for _ in range(rounds):
        # Rayleigh-Ritz: the best directions within the subspace.
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        missing = want - len(values)
        residuals = images - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        top = max(abs(ritz[0]), values.max(initial=0.0))
        exact = np.linalg.norm(residuals, axis=0) <= tolerance * top
        # The whole space has been searched: nothing is left to correct.
        exact |= space.shape[1] + len(values) >= size
        done = int(np.argmin(exact[:missing])) if not exact[:missing].all() else missing
        locked, values = np.hstack([locked, space[:, :done]]), np.r_[values, ritz[:done]]
        if done == missing:
            order = np.argsort(-values, kind="stable")[:k]
            return values[order], locked[:, order]
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        missing -= done
        if space.shape[1] > 6 * want:
            space, images = space[:, : 2 * want], images[:, : 2 * want]
        open_ = np.flatnonzero(~exact[done : done + missing])
        known = np.hstack([locked, space[:, :missing]])
        outside = lambda v, known=known: v - known @ (known.T @ v)
        shifted = lambda v, at=ritz[open_], outside=outside: outside(product(outside(v)) - at * outside(v))
        wider = _minres(shifted, -outside(residuals[:, open_]), INNER_STEPS)
        everything = np.hstack([locked, space])
        for _ in range(2):
            wider = wider / np.maximum(np.linalg.norm(wider, axis=0), 1e-300)
            wider -= everything @ (everything.T @ wider)
        left, strength, _ = np.linalg.svd(wider, full_matrices=False)
        wider = left[:, strength > 1e-10][:, : size - everything.shape[1]]
        if not wider.shape[1]:
            wider = np.random.default_rng(len(values)).normal(size=(size, 1))
        wider -= everything @ (everything.T @ wider)
        wider = np.linalg.qr(wider)[0]
        space, images = np.hstack([space, wider]), np.hstack([images, product(wider)])
    raise ArithmeticError(f"{len(values)} of {want} components are exact after {rounds} rounds")


def fit_whitening(whole: DataFrame, components: int = 16) -> Whitening | None:
    """Fits the leading components of ``x`` from ``whole_vectors``, each different vector counted once.

    Gives None for an empty table. Components without variance are left out, so
    there can be fewer than ``components``.
    """
    spark = whole.sparkSession
    ship_package(spark)
    path = f"{checkpoint_root(spark).rstrip('/')}/whitening-{uuid.uuid4().hex}"
    whole.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"), F.count("*").alias("n"))
    found = sums.orderBy("pos").collect()
    if not found:
        return None
    count, totals, size = found[0].n, tuple(int(r.sum) for r in found), len(found)

    def summed(make: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """Adds up ``make(centred vectors)``, a matrix of ``size`` rows, over all vectors."""

        def run(batches):
            total = np.zeros((size, width))
            for batch in batches:
                total += make(centred(_matrix(batch["x"], size), count, totals))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        parts = fit.mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(size * width)
        out[parts["at"].to_numpy()] = parts["value"].to_numpy()
        return out.reshape(size, width)

    def product(directions: np.ndarray) -> np.ndarray:
        return summed(lambda x: x.T @ (x @ directions), directions.shape[1]) / count

    total = float(summed(lambda x: np.square(x).sum(0)[:, None], 1).sum()) / count
    if total == 0:
        return Whitening(count, totals, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    values, directions = leading_eigenpairs(product, size, components)
    kept = values > 1e-12 * total
    values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Whitening(count, totals, directions, values, total, error)


def whiten(whole: DataFrame, model: Whitening | None, id_col: str = "vec_id") -> DataFrame:
    """One row for each row of ``whole`` and component: its place along the component, in standard deviations.

    ``deviation`` is the sum over dimensions of (count * x - sum) squared, exact;
    it fails rather than wrap around beyond 64 bits. ``explained`` is the
    component's share of the whole variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most.
    """
    fields = {"component": pa.int32(), "n": pa.int64(), "deviation": pa.int64(), "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64()}
    kinds = {pa.int32(): "int", pa.int64(): "bigint", pa.float64(): "double"}
    schema = whole.select(F.col(id_col), *(F.lit(None).cast(kinds[k]).alias(c) for c, k in fields.items())).schema

    def run(batches):
        if model is None or not len(model.variances):
            return
        n, k, size = model.count, len(model.variances), len(model.sums)
        scaled = model.directions / np.sqrt(model.variances)
        for batch in batches:
            x = _matrix(batch["x"], size)
            largest = max((abs(n * int(v) - s) for low_high in (x.min(0), x.max(0)) for v, s in zip(low_high, model.sums, strict=True)), default=0) if len(x) else 0
            exact = np.int64 if size * largest**2 < 1 << 63 else object
            deviation = np.square(x.astype(exact) * n - np.array(model.sums, exact)).sum(1)
            columns = [
                batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))), np.tile(np.arange(1, k + 1), len(x)), np.full(len(x) * k, n), np.repeat(deviation, k),
                (model.centred(x) @ scaled).ravel(), np.tile(model.variances / model.total_variance, len(x)), np.full(len(x) * k, model.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([columns[0], *(pa.array(c, kind) for c, kind in zip(columns[1:], fields.values(), strict=True))], [id_col, *fields])

    return whole.select(F.col(id_col).alias("id"), "x").mapInArrow(run, schema)
