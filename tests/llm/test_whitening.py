"""Whitened embeddings against a plain eigendecomposition."""

import numpy as np
import pytest

from ordertide.llm.whitening import orthogonal_columns, triangular_factor, whiten

COLUMNS = "vec_id long, embedding array<float>, deviation string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], COLUMNS)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (12, 5)])
def test_rotated_factor_gives_eigenvalues(size, rank):
    rows = np.random.default_rng(size).normal(size=(40, rank)) @ np.random.default_rng(1).normal(size=(rank, size))
    scatter = rows.T @ rows
    factor = triangular_factor(scatter)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, scatter)
    lengths = (orthogonal_columns(factor) ** 2).sum(axis=0)
    assert np.allclose(np.sort(lengths)[::-1], np.linalg.eigvalsh(scatter)[::-1][:rank])


def test_matches_plain_computation_with_odd_rows(spark):
    x = np.random.default_rng(3).normal(size=(60, 5)) * [4, 3, 2, 1, 0.5]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    rows += [(100 + i, rows[0][1]) for i in range(90)]  # a large group of copies
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5), (204, [1.0]), (205, [])]
    df, learned = whiten(vectors(spark, rows + odd))
    found = {r["vec_id"]: r for r in df.collect()}
    assert sorted(found) == sorted(i for i, _ in rows)

    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (whole - fit.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = np.array([found[i]["whitened"] for i, _ in rows])
    assert np.allclose(np.abs(got), np.abs(want))
    assert [found[i]["deviation"] for i, _ in rows] == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert learned.count == len(fit) and learned.identity_error < 1e-9
    assert np.allclose(learned.explained, values[:0:-1] / values.sum())


def test_equal_vectors_and_empty_tables(spark):
    df, learned = whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [(r["whitened"], r["deviation"]) for r in df.collect()] == [([], 0)] * 2
    df, learned = whiten(vectors(spark, []))
    assert df.count() == 0 and learned.count == 0


def test_deviation_beyond_64_bits_is_null(spark):
    df, _ = whiten(vectors(spark, [(i, [float(i) * 4e6, 0.0]) for i in range(2)] + [(9, [1.0, 1.0])]))
    assert {r["vec_id"]: r["deviation"] is None for r in df.collect()} == {0: False, 1: False, 9: False}
    df, _ = whiten(vectors(spark, [(i, [(-1.0) ** i * 4e6, float(i)]) for i in range(8)]))
    assert all(r["deviation"] is None for r in df.collect())
