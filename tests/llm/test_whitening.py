"""Tests for embedding whitening against NumPy's eigensolver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aneroid.llm import queries, whitening

EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def _embeddings(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return df.selectExpr(
        "*", "'clash' whitened", "'clash' vector", "'clash' x"
    ).repartition(3)


@given(st.integers(0, 10_000), st.integers(1, 12), st.integers(0, 20))
def test_cholesky_factor_and_principal_axes_reconstruct_scatter_matrix_of_any_rank(
    seed, n_dims, n_points
):
    points = (
        np.random.default_rng(seed).integers(-9, 9, (n_points, n_dims)).astype(float)
    )
    scatter = points.T @ points
    factor, (eigenvalues, axes) = whitening.pivoted_cholesky(
        scatter
    ), whitening.principal_axes(scatter)
    assert factor.shape[1] == np.linalg.matrix_rank(scatter) and np.allclose(
        factor @ factor.T, scatter
    )
    assert np.allclose(eigenvalues, np.linalg.eigvalsh(scatter)[::-1][: len(axes)])
    assert np.allclose(axes @ axes.T, np.eye(len(axes))) and np.allclose(
        axes.T * eigenvalues @ axes, scatter
    )


def test_tiny_eigenvalues_stay_accurate_and_ties_keep_their_order():
    points = np.random.default_rng(1).normal(size=(50, 5))
    scales = 10.0 ** np.array([-12, 6, 0, -6, 12])
    eigenvalues, _ = whitening.principal_axes((points * scales).T @ (points * scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(points.T @ points), rel=1e-12
    )
    assert whitening.principal_axes(4 * np.eye(3))[1].tolist() == np.eye(3).tolist()


def test_whitened_embeddings_query_matches_numpy(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in row.embedding] for row in rows]
    )
    centred = x - x.mean(axis=0)
    eigenvalues, axes = (
        array[..., :-9:-1] for array in np.linalg.eigh(centred.T @ centred / len(x))
    )
    result = queries.whitened_embeddings(spark, sample_dir).orderBy(
        "vec_id", "component"
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    actual = {
        name: column.to_numpy().reshape(len(x), 8)
        for name, column in result.toPandas().items()
    }
    expected = centred @ axes / np.sqrt(eigenvalues)
    assert np.allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-10,
    )
    assert np.allclose(
        actual["explained"], eigenvalues / x.var(axis=0).sum(), rtol=1e-12, atol=0
    )
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == len(x)).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert actual["identity_error"].max() < 1e-12


def test_handles_invalid_vectors_large_offset_and_constant_dimension(spark):
    points = [
        [1e12 + a, 1e12 - b, 7.0] for a, b in [(0, 0), (0, 0), (1, 3), (5, 1), (2, 2)]
    ]
    df = _embeddings(spark, points + EDGE_CASE_VECTORS)
    model = whitening.fit(df)
    assert model.count == 5 and model.explained.sum() == pytest.approx(1)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.subtract(points, 1e12).T, bias=True))[:0:-1]
    )
    whitened = whitening.whiten(df, model)
    assert [
        row.whitened and len(row.whitened)
        for row in whitened.orderBy("vec_id").collect()
    ] == [2] * 5 + [None] * 6
    assert whitening.identity_error(whitened) < 1e-12


@pytest.mark.parametrize("vectors", [[], EDGE_CASE_VECTORS[:5], [[0.1, 0.2]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    _embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
