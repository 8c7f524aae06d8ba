"""Whitened embeddings against plain numpy, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from epistar.llm import whitening

ROWS = "vec_id long, embedding array<float>, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)], ROWS)


def by_hand(vectors, weigh):
    """(n, covariance, sums) of the grid's distinct vectors."""
    grid = [tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in vectors]
    points = sorted(set(grid))
    w = np.array([grid.count(p) if weigh else 1 for p in points])
    x = np.array(points)
    n, sums = int(w.sum()), w @ x
    y = (x * n - sums) / n
    return n, (y * w[:, None]).T @ y / n, sums


def test_components_are_uncorrelated_and_equal_numpy(spark):
    r = np.random.default_rng(3)
    good = np.round(r.normal(size=(60, 5)) @ r.normal(size=(5, 5)), 3).astype(np.float32)
    good = np.concatenate([good, np.repeat(good[:1], 40, axis=0)]).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [1.0, 2.0]]
    for weigh in (False, True):
        n, v, sums = by_hand(good, weigh)
        got = {r.vec_id: r for r in whitening.whiten_rows(table(spark, good + odd), by_copies=weigh, components=4).collect()}
        assert set(got) == set(range(100))  # copies included, odd rows left out
        size, axes = np.linalg.eigh(v)
        for i, vector in enumerate(good):
            x = np.array([math.floor(64 * c) + 1_000_000 for c in vector])
            assert got[i].n == n and got[i].deviation == int(((x * n - sums) ** 2).sum())
            want = ((x * n - sums) / n) @ axes[:, :0:-1] / np.sqrt(size[:0:-1])
            assert np.allclose(np.abs(want), np.abs(got[i].whitened)) and got[i].identity_error < 1e-9
            assert np.allclose(got[i].explained, size[:0:-1] / size.sum())


def test_flat_and_empty_tables(spark):
    same = whitening.whiten_rows(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 3
    line = whitening.whiten_rows(table(spark, [[float(i), 2.0 * i] for i in range(4)])).collect()
    assert {len(r.whitened) for r in line} == {1}  # two dimensions, variance in one
    assert whitening.whiten_rows(table(spark, [None])).count() == whitening.whiten_rows(table(spark, [None]).limit(0)).count() == 0


def test_distances_beyond_64_bits_are_null(spark):
    found = whitening.whiten_rows(table(spark, [[2.0 ** 24, float(i)] for i in range(3000)] + [[-(2.0 ** 24), 0.0]]))
    assert found.where("deviation IS NULL").count() == 1 and found.where("deviation > 0").count() == 3000
    assert found.agg(F.max("identity_error")).first()[0] < 1e-4
