import math

import numpy as np
import pytest

from skein.llm.whitening import eigenvectors, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


def test_components_are_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(700, 12)) * np.linspace(1, 3, 12) @ rng.normal(size=(12, 12)) + 5).astype(np.float32)
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11]
    rows = whitened_embeddings(_table(spark, [list(map(float, v)) for v in data] + odd)).collect()
    assert len(rows) == 700 * 8 and {r.n for r in rows} == {700}
    x = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    far = 700 * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = far / 700 @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((700, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum(int(d) ** 2 for d in far[r.vec_id])
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((got * white[:, :8]).sum(axis=0))
    assert np.abs(got * signs - white[:, :8]).max() < 1e-8


@pytest.mark.parametrize("gap", [1e-3, 1e-7, 1e-10, 0])
def test_clustered_eigenvalues(gap):
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    axes = axes @ (1.5 * np.eye(30) - 0.5 * axes.T @ axes)  # orthogonal beyond double precision
    values = np.concatenate([[9, 8], 5 + gap * np.arange(8, 0, -1), np.linspace(2, 1, 20)])
    found, vectors = eigenvectors((axes * values) @ axes.T)
    assert np.abs(found - values).max() < 1e-14 * 30
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    if gap:
        assert np.abs(np.abs((vectors * axes).sum(axis=0)) - 1).max() < 1e-14
        assert np.abs(np.abs(vectors.T @ axes) - np.eye(30)).max() < max(1e-14, 1e-18 / gap)


def test_constant_short_and_missing_vectors(spark):
    rows = whitened_embeddings(_table(spark, [[1.0, 2.0]] * 4)).collect()
    assert len(rows) == 8 and {(r.whitened, r.deviation, r.explained) for r in rows} == {(None, 0, 0.0)}
    rows = whitened_embeddings(_table(spark, [[1.0, 0.0], [3.0, 0.0]])).collect()
    assert sorted((r.component, r.whitened and abs(r.whitened)) for r in rows) == [(1, 1.0), (1, 1.0), (2, None), (2, None)]
    assert whitened_embeddings(_table(spark, [None, []])).count() == 0
