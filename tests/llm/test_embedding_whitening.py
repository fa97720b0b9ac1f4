"""Whitening against an eigendecomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from newssignal.llm.embedding_whitening import bidiagonalise, whiten

VECTORS = "note string, vec_id long, vector array<double>, component int, n string"


def table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    return spark.createDataFrame([("x", i, v, 7, "y") for i, v in zip(ids, vectors, strict=True)], VECTORS)


def test_bidiagonal_blocks_have_the_singular_values_of_the_rows():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((90, 21)) * np.linspace(1, 9, 21)
    rows[:, 3] = rows[:, 4]
    for block in (1, 4, 30):
        right, small = bidiagonalise(lambda w: rows.T @ (rows @ w), 21, block)
        assert np.allclose(right.T @ right, np.eye(21), atol=1e-12)
        assert np.allclose(np.linalg.svd(small)[1], np.linalg.svd(rows)[1], atol=1e-6)
        for at in range(block, 21, block):
            assert np.abs(small[at:, :at]).max() < 1e-9
            assert np.abs(small[:at, at + block:]).max(initial=0) < 1e-9


def test_equal_singular_values_are_all_found():
    rows = np.vstack([np.eye(6) * 5] * 3)
    right, small = bidiagonalise(lambda w: rows.T @ (rows @ w), 6, 2)
    assert np.allclose(np.linalg.svd(small)[1], np.linalg.svd(rows)[1])


@pytest.mark.parametrize("components", [3, 32])
def test_whitened_coordinates_equal_those_of_the_covariance(spark, components):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((70, 18)) * np.linspace(0.2, 2, 18) + 3).tolist()
    odd = [None, [], [1.0] * 17, [float("nan")] + [0.0] * 17, [float("inf")] + [0.0] * 17, [None] + [0.0] * 17]
    used = [*vectors, vectors[0], vectors[0]]
    got = whiten(table(spark, used + odd, [*range(71), None, *range(100, 106)]), components).toPandas()
    whole = np.floor(64 * np.array(used))
    centred = whole - whole.mean(axis=0)
    values, ways = np.linalg.eigh(centred.T @ centred / len(whole))
    values, ways = values[::-1][:components], ways[:, ::-1][:, :components]
    expected = centred @ ways / np.sqrt(values)
    got["vec_id"] = got["vec_id"].fillna(71)
    white = got.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert white.shape == expected.shape
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    share = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(share, values / centred.var(axis=0).sum())
    apart = len(whole) * whole.astype(int) - whole.astype(int).sum(axis=0)
    assert got.groupby("vec_id")["deviation"].first().tolist() == (apart**2).sum(axis=1).tolist()
    assert got["identity_error"].nunique() == 1
    assert got["identity_error"][0] < 1e-9


def test_vectors_in_a_plane_have_two_components(spark):
    rng = np.random.default_rng(4)
    plane = rng.integers(-9, 9, (40, 2)) @ rng.integers(-5, 5, (2, 10))
    got = whiten(table(spark, plane.astype(float).tolist())).toPandas()
    assert set(got["component"]) == {1, 2}
    assert np.isclose(got.groupby("component")["explained"].first().sum(), 1)
    assert got["identity_error"].max() < 1e-4


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []
