"""Whitening against an eigendecomposition of the whole covariance, and its odd inputs."""

from __future__ import annotations

import numpy as np
import pytest

from hirelens.llm.whitening import singular_vectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def _rows(spark, vectors):
    return spark.createDataFrame([(n, v if v is None else [None if x is None else float(x) for x in v], "clash")
                                  for n, v in enumerate(vectors)], SCHEMA)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    got = whiten(_rows(spark, vectors.tolist()), components=5, scale=64, shift=1000).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1000
    centred = x - x.mean(axis=0)
    e, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(e[::-1][:5] / e.sum(), rel=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {300}
    whole = x.astype(np.int64)
    deviation = np.square(300 * whole - whole.sum(axis=0)).sum(axis=1)
    assert got[got.component == 1].set_index("vec_id").deviation.to_dict() == dict(enumerate(deviation.tolist()))


def test_equal_variances_and_empty_directions():
    """Two equal strengths and a direction without variance: each counts as often as it stands there."""
    x = np.diag([3.0, 3.0, 1.0, 0.0])
    strengths, axes = singular_vectors(lambda p: (np.linalg.norm(x @ p), x.T @ (x @ p)), 4, 4)
    assert strengths == pytest.approx([3, 3, 1])
    assert axes.T @ axes == pytest.approx(np.eye(3))
    assert np.abs(axes[3]).max() < 1e-9


def test_odd_rows(spark):
    assert whiten(_rows(spark, [])).count() == 0
    assert whiten(_rows(spark, [[1, 2], [1, 2]])).count() == 0  # no variance
    mixed = [[1, 0], [0, 1], [0, 1], None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [2], [3e38, 1]]
    got = whiten(_rows(spark, mixed)).toPandas()
    assert sorted(set(got.vec_id)) == [0, 1, 2, 8, 9] and set(got.component) == {1, 2}
    assert got.identity_error.max() < 1e-4
