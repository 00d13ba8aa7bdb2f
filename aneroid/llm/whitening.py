"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark aggregates the centred scatter matrix, whose size depends only on the number of dimensions.
Pivoted Cholesky factorises it as ``L @ L.T``. One-sided Jacobi rotations then orthogonalise the
columns of L while preserving that product: their squared norms are the eigenvalues, and their
directions are the components. Unlike running an eigensolver directly on the scatter matrix, this
keeps small eigenvalues accurate when the dimensions differ widely in scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.session import ship_package

_EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60


class Moments(NamedTuple):
    """Vector count, mean and scatter matrix (the sum of outer products of the centred vectors)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model: unit-length ``components`` as rows, by descending population variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_usable(vector: Column) -> Column:
    """Return whether the vector is non-null and non-empty, with no null, NaN or infinite entries."""
    is_finite = F.forall(
        vector, lambda entry: F.abs(entry.cast("double")) < float("inf")
    )
    return F.coalesce(is_finite & (F.array_size(vector) > 0), F.lit(False))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of the valid vectors of the most common length, preferring the longer on ties.

    The first pass computes the mean. The second centres each vector before multiplying. Each task
    emits one partial matrix, keyed by row index so that the final aggregation is also distributed.
    """
    ship_package(df.sparkSession)
    vectors = df.select(F.col(column).cast("array<double>").alias("vector")).where(
        is_usable(F.col("vector"))
    )
    entries = vectors.select(F.size("vector").alias("length"), F.posexplode("vector"))
    means = entries.groupBy("length", "pos").agg(
        F.count("*").alias("n"), F.avg("col").alias("mean")
    )
    by_length = means.groupBy("length", "n").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    )
    if (
        most_common := by_length.orderBy(F.desc("n"), F.desc("length")).first()
    ) is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    dimensions = most_common[0]
    count = most_common[1]
    approx_mean = np.array(most_common[2])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimensions + 1, dimensions))
        for batch in batches:
            centred = _to_matrix(batch["vector"], dimensions) - approx_mean
            sums += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = _to_matrix(partials["sums"].combine_chunks(), dimensions).sum(axis=0)
        return pa.table({"row": partials["row"][:1], "sums": [total]})

    schema = "row BIGINT, sums ARRAY<DOUBLE>"
    partials = vectors.where(F.size("vector") == dimensions).mapInArrow(
        compute_partial_sums, schema
    )
    totals = (
        partials.groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    sums = _to_matrix(totals["sums"].combine_chunks(), dimensions)
    # The mean of the centred vectors is the rounding error from the first pass; correct for it.
    mean_error = sums[-1] / count
    return Moments(
        count,
        approx_mean + mean_error,
        sums[:-1] - count * np.outer(mean_error, mean_error),
    )


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return an n-by-rank factor L with ``scatter = L @ L.T``, triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is within rounding error at its own scale is linearly dependent on earlier pivots and is skipped.
    """
    size, variances = len(scatter), np.diag(scatter)
    factor = np.zeros((size, size))
    residuals = variances.copy()
    tolerance = np.abs(variances) * 64 * size * _EPSILON
    is_remaining = np.ones(size, bool)
    for rank in range(size):
        if not (eligible := is_remaining & (residuals > tolerance)).any():
            return factor[:, :rank]
        pivot = np.argmax(np.where(eligible, residuals, 0))
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_remaining, rank] = column[is_remaining] / np.sqrt(residuals[pivot])
        residuals -= factor[:, rank] ** 2
        is_remaining[pivot] = False
    return factor


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that cover every pair in ``range(count)`` exactly once."""
    indices = np.arange(count + count % 2)
    for _ in indices[1:]:
        first = indices[: len(indices) // 2]
        second = indices[::-1][: len(indices) // 2]
        in_range = np.maximum(first, second) < count
        yield first[in_range], second[in_range]
        indices[1:] = np.roll(indices[1:], 1)


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the factor's columns with one-sided Jacobi rotations, vectorised over disjoint pairs."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        has_rotated = False
        for first, second in _round_robin_pairs(len(columns)):
            p, q = columns[first], columns[second]
            pp, qq, pq = (
                np.einsum("ij,ij->i", x, y) for x, y in ((p, p), (q, q), (p, q))
            )
            if not (
                needs_rotation := np.abs(pq) > tolerance * np.sqrt(pp) * np.sqrt(qq)
            ).any():
                continue
            cotangent = (qq - pp)[needs_rotation, None] / (2 * pq[needs_rotation, None])
            tangent = np.copysign(1, cotangent) / (
                np.abs(cotangent) + np.hypot(1, cotangent)
            )
            cosine = 1 / np.hypot(1, tangent)
            columns[first[needs_rotation]] = cosine * (
                p[needs_rotation] - tangent * q[needs_rotation]
            )
            columns[second[needs_rotation]] = cosine * (
                tangent * p[needs_rotation] + q[needs_rotation]
            )
            has_rotated = True
        if not has_rotated:
            return columns.T
    raise ArithmeticError("the Jacobi rotations did not converge")


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as rows.

    Signs are chosen so each vector's largest-magnitude entry is positive. Equal eigenvalues keep pivot order.
    """
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "the vectors are too large for their variance to be held in a double"
        )
    axes = orthogonalise(pivoted_cholesky(scatter)).T
    norms = np.linalg.norm(axes, axis=1)
    signs = np.where(axes.max(axis=1, initial=0) >= -axes.min(axis=1, initial=0), 1, -1)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (axes * (signs / norms)[:, None])[order]


def fit(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit the top ``n_components`` (all by default) on the valid vectors of the most common length.

    Duplicate rows each count, and other columns are ignored. Zero-variance directions are dropped,
    so rank-deficient input yields fewer components, and a single vector or empty input yields none.
    """
    count, mean, scatter = compute_moments(df, column)
    eigenvalues, axes = principal_axes(scatter)
    variances = eigenvalues / max(count, 1)
    total_variance = np.trace(scatter) / max(count, 1)
    return Whitening(
        count, mean, axes[:n_components], variances[:n_components], total_variance
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace the ``whitened`` array column.

    It is null where the vector is invalid or its length does not match the model's.
    """
    ship_package(df.sparkSession)
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
        end_offsets = (
            np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
            * projection.shape[1]
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), values.ravel(), mask=vectors.is_null()
        )

    vector = F.col(column).cast("array<double>")
    return df.withColumn(
        "whitened",
        project(F.when(is_usable(vector) & (F.size(vector) == len(mean)), vector)),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix."""
    count, _, scatter = compute_moments(whitened, "whitened")
    return float(np.abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0))
