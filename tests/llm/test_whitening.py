"""Whitening against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from tally.llm import jobs
from tally.llm.whitening import bidiagonalise, whiten


def dense(rows):
    rows = np.unique(np.asarray(rows, np.int64), axis=0)
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    return rows, values[::-1], axes.T[::-1]


def assert_whitens(got, rows, values, axes, components):
    by_vector = {tuple(r.vector): r.whitened for r in got}
    made = np.array([by_vector[tuple(v)] for v in rows.tolist()])
    want = (rows - rows.mean(axis=0)) @ (axes[:components] / np.sqrt(values[:components, None])).T
    assert np.allclose(made * np.sign((made * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose(got[0].explained, values[:components] / values.sum(), rtol=1e-10)
    assert got[0].identity_error < 1e-9 and got[0]["count"] == len(rows)


def test_equals_dense_decomposition_far_from_zero_with_repeated_rows(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 30).astype(int) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 300, axis=0)])
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, vector array<long>, count string")
    got = whiten(df.repartition(5), components=7).collect()
    assert len(got) == 800
    assert_whitens(got, *dense(x), 7)


@pytest.mark.parametrize("spread", [[9.0, 5, 5, 5, 1, 1, 0], [3.0] * 7, [8.0, 0, 0, 0, 0, 0, 0]])
def test_equal_and_missing_deviations(spread):
    rng = np.random.default_rng(3)
    sides, turns = (np.linalg.qr(rng.standard_normal(s))[0] for s in ((40, 7), (7, 7)))
    x = sides * spread @ turns
    values, axes = bidiagonalise(lambda v: x.T @ (x @ v), 7, 5, float((x ** 2).sum()))
    assert np.allclose(values, spread[:5], atol=1e-6)
    assert np.allclose(axes @ axes.T, np.eye(5)) and np.allclose(np.linalg.norm(x @ axes.T, axis=0), spread[:5], atol=1e-6)


def test_ends_early_once_nothing_can_be_missed():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 200)) * 0.8 ** np.arange(200)
    asked = []
    values, _ = bidiagonalise(lambda v: asked.append(1) or x.T @ (x @ v), 200, 4, float((x ** 2).sum()))
    assert len(asked) < 60 and np.allclose(values, np.linalg.svd(x, compute_uv=False)[:4])


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, None), (3, [None, 1]), (4, []), (None, [3, 2]), (5, [7]), (6, [8]), (7, [1, 2, 3])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((tuple(r.vector), r.vec_id, [round(abs(x), 9) for x in r.whitened]) for r in whiten(df).collect() if r.vec_id)
    assert got == [((1, 2), 1, [1]), ((1, 2), 1, [1]), ((7,), 5, [1]), ((8,), 6, [1])]
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.where("vec_id = 1")).count() == 0


def test_job_on_embeddings(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    x = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) + 1_000_000 for r in table}
    rows, values, axes = dense(list(x.values()))
    got = jobs.whitened_vectors(spark, sf_dir).collect()
    assert len(got) == 16 * len(x)
    sums, n = rows.sum(axis=0), len(rows)
    for r in got:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        want = (x[r.vec_id] - rows.mean(axis=0)) @ axes[r.component - 1] / np.sqrt(values[r.component - 1])
        assert abs(abs(r.whitened) - abs(want)) < 1e-6
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
