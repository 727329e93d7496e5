"""Whitening of embeddings: uncorrelated components of equal variance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import stored

#: Entries are cut to steps of 1 / STEPS and counted from SHIFT.
STEPS = 64
SHIFT = 1_000_000
_FARTHEST = 2**62
#: A dimension whose variance is explained but for this share has nothing left to add.
ROUNDING = 1e-12
COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, "
           "explained double, identity_error double")


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and whole-number entries ``x`` of every usable row of ``vectors``."""
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.forall("embedding", lambda c: F.abs(c) < math.inf))
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    step = lambda c: F.greatest(F.least(F.floor(STEPS * c.cast("double")), F.lit(_FARTHEST)), F.lit(-_FARTHEST)) + SHIFT
    short = F.size("x") < size
    filled = F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), size - F.size("x")))
    return (usable.select("vec_id", F.transform("embedding", step).alias("x"))
            .withColumn("x", F.when(short, filled).otherwise(F.col("x"))))


@dataclass
class Centre:
    """Exact mean of the fitted vectors: ``low`` + ``rest`` / n in every dimension."""

    n: int
    low: np.ndarray
    rest: np.ndarray

    def distance(self, x: np.ndarray) -> np.ndarray:
        """Entries less the mean; whole numbers cancel before anything is rounded."""
        return (x - self.low) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n * x - sum) ** 2; null where a long cannot hold it."""
        near = x - self.low
        rough = ((self.n * near.astype(float) - self.rest) ** 2).sum(1)
        exact = ((self.n * near - self.rest) ** 2).sum(1)
        fits = rough < 2.0**62
        for i in np.flatnonzero(~fits & (rough < 2.0**64)):
            value = sum((self.n * int(a) - int(r)) ** 2 for a, r in zip(near[i], self.rest))
            fits[i] = value < 2**63
            exact[i] = value if fits[i] else 0
        return pa.array(exact, mask=~fits)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centre(fit: DataFrame) -> Centre:
    sums = (fit.select(F.posexplode("x").alias("place", "x")).groupBy("place")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.count("x").alias("n")).orderBy("place").collect())
    n = sums[0]["n"] if sums else 0
    totals = [int(r["total"]) for r in sums]
    return Centre(n, np.array([t // n for t in totals], np.int64), np.array([t % n for t in totals], np.int64))


def _scatter(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int, width: int) -> np.ndarray:
    """Sum of the outer products of ``values`` (``width`` columns) over all rows of ``fit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = values(_matrix(batch["x"], size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": total.ravel()})

    sums = fit.select("x").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width * width)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(width, width)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T = scatter, one column per independent dimension.

    Each step takes the dimension with the largest variance left.  In the order
    of these steps the rows of the factor form a lower triangle.
    """
    whole = scatter.diagonal().copy()
    left, taken = whole.copy(), np.zeros(len(whole), bool)
    factor = np.zeros_like(scatter)
    for k in range(len(whole)):
        open_ = ~taken & (left > ROUNDING * whole)
        if not open_.any():
            return factor[:, :k]
        pivot = int(np.argmax(np.where(open_, left, -1.0)))
        column = scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column = np.where(taken, 0.0, column / math.sqrt(left[pivot]))
        column[pivot] = math.sqrt(left[pivot])
        factor[:, k] = column
        left -= column**2
        taken[pivot] = True
    return factor


def perpendicular(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are perpendicular.

    The pairs of one step share no column, so a step turns half of all columns
    against the other half; a round of steps meets every pair once.
    """
    rank = factor.shape[1]
    columns = np.hstack([factor, np.zeros((len(factor), rank % 2))])
    seats, half = np.arange(rank + rank % 2), (rank + 1) // 2
    nearly = np.finfo(float).eps * max(len(factor), 4)
    turned = rank > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[:half - 1:-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            leaning = np.abs(ab) > nearly * np.sqrt(aa * bb)
            if leaning.any():
                turned = True
                slope = np.where(leaning, bb - aa, 1.0) / np.where(leaning, 2 * ab, 1.0)
                tangent = np.where(leaning, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope)), 0.0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
    return columns[:, :rank]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``scatter``, largest first, and unit eigenvectors as columns.

    Only directions with any variance are listed; each points to where its
    largest entry is positive.
    """
    columns = perpendicular(pivoted_cholesky(scatter))
    norms = np.sqrt((columns**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    units = columns[:, order] / norms[order]
    if units.shape[1]:
        units = units * np.sign(units[np.abs(units).argmax(0), np.arange(units.shape[1])])
    return norms[order] ** 2, units


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened ``components`` of every usable row of ``vectors`` (vec_id, embedding).

    Vectors that are null or hold null, NaN or infinite entries are left out.
    Entries become whole numbers, floor(64 * c) + 1000000.  The components are
    eigenvectors of the covariance of all distinct vectors, so copies weigh
    nothing; every row, copies and null ids included, gets its values.
    ``deviation`` is the exact squared distance from the mean times n squared,
    null where it exceeds a long.  ``identity_error`` tells how far the
    covariance of the whitened values, measured over all distinct vectors, is
    from the identity.  Shorter vectors are filled with zeros.  Directions
    without variance give no component: equal vectors alone give no rows, and
    neither does an empty table.
    """
    rows = grid_vectors(vectors)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    centre = _centre(fit)
    size = len(centre.low)
    if not size:
        return spark.createDataFrame([], COLUMNS)
    values, units = principal_components(_scatter(fit, centre.distance, size, size))
    explained, kept = values / values.sum(), min(components, len(values))
    if not kept:
        return spark.createDataFrame([], COLUMNS)
    basis = units[:, :kept] / np.sqrt(values[:kept] / centre.n)
    whitened = lambda x: centre.distance(x) @ basis
    error = float(np.abs(_scatter(fit, whitened, size, kept) / centre.n - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            each = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(each), "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), centre.n), "deviation": centre.deviations(x).take(each),
                "whitened": whitened(x).ravel(), "explained": np.tile(explained[:kept], len(x)),
                "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(run, COLUMNS)
