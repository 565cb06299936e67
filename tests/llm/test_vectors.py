"""Whitening and hard negatives against plain NumPy versions, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carebeam.llm import hard_negatives, whitening

ODD_VECTORS = [(9000, None), (9050, []), (9100, [1, 2, 3])]


def test_factor_and_rotations():
    random = np.random.default_rng(3)
    for width, rank in ((1, 1), (5, 5), (12, 4), (33, 33)):
        half = random.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)[None, :].clip(0, 5)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
        columns = whitening.orthogonal_columns(factor)
        values = (columns ** 2).sum(0)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:len(values)], rtol=1e-9, atol=1e-12 * matrix.max())
        unit = columns / np.sqrt(values)
        assert np.allclose(unit.T @ unit, np.eye(len(values)), atol=1e-9)
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitening_against_numpy(spark):
    random = np.random.default_rng(4)
    x = np.floor(100_000 + random.normal(size=(900, 10)) @ random.normal(size=(10, 10)) * 300).astype(int)
    x[:50] = x[0]  # repeated rows count each
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(i, v, "x") for i, v in ODD_VECTORS]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, places string").repartition(5)
    got = whitening.whiten(table, 4).toPandas()
    assert len(got) == 900 * 4 and set(got.n) == {900}
    values, vectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    off = (x * 900 - x.sum(0)).astype(object)
    for component in range(1, 5):
        own = got[got.component == component].sort_values("vec_id")
        wanted = (x - x.mean(0)) @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0] * wanted[0]), wanted, atol=1e-8)
        assert np.allclose(own.explained, values[-component] / values.sum())
        assert [int(d) for d in own.deviation] == (off ** 2).sum(1).tolist()
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (None, [5, 5])], "vec_id long, x array<long>")
    for rows in (table, table.limit(1), table.limit(0)):
        assert whitening.whiten(rows).count() == 0
    line = spark.createDataFrame([(1, [5, 5]), (2, [6, 7])], "vec_id long, x array<long>")
    assert sorted(round(abs(r["whitened"]), 9) for r in whitening.whiten(line).collect()) == [1, 1]


def test_complete_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [0.0], None, [], [None, 1.0], [nan], [inf, 1.0], [-inf]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, v array<double>")
    assert [r["i"] for r in table.where(whitening.complete(F.col("v"))).orderBy("i").collect()] == [0, 1]


def plain_hard_negatives(ids, labels, x, asks):
    out = set()
    for a in np.flatnonzero(asks):
        score = x @ x[a]
        best = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            fits = [i for i in best if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], r, ids[n], score[p], score[n]) for r, n in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("at_once", [8192, 40])
@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_hard_negatives_against_brute_force(spark, spread, at_once):
    random = np.random.default_rng(5)
    n = 1500
    centres = np.repeat(random.normal(size=(9, 4)) * 40, 5, axis=1)  # level segments, so that summaries tell rows apart
    x = np.floor(centres[random.integers(0, 9, n)] + random.normal(size=(n, 20)) * spread).astype(int)
    labels = np.where(random.random(n) < 0.35, 0, random.integers(0, 6, n))
    x[200:420] = x[200]  # one vector many times over: ties
    labels[7] = 77  # an anchor's label without other rows
    ids = random.permutation(n)
    rows = [(int(i), int(l), v.tolist(), "x") for i, l, v in zip(ids, labels, x)]
    odd = [(i, 0, v, "x") for i, v in ODD_VECTORS] + [(9150, None, x[0].tolist(), "x"), (None, 0, x[0].tolist(), "x")] + rows[:20]
    table = spark.createDataFrame(rows + odd, "vec_id long, label long, x array<long>, score string").repartition(6)
    asks = (ids % 20 == 0) | (ids == ids[7])
    got = hard_negatives.mine_hard_negatives(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == int(ids[7])), anchors_at_once=at_once)
    assert {tuple(r) for r in got.collect()} == plain_hard_negatives(ids, labels, x, asks)


def test_hard_negatives_of_small_tables(spark):
    table = spark.createDataFrame([(1, 0, [1, 2]), (2, 0, [2, 4]), (3, 1, [1, 3]), (4, 1, [-1, 3])], "vec_id long, label long, x array<long>")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 10, 7), (1, 2, 2, 4, 10, 5)]
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("vec_id = 1"), F.lit(True)).count() == 0


def test_summaries_bound_every_score():
    random = np.random.default_rng(6)
    x, y = random.normal(size=(40, 19)), random.normal(size=(50, 19)) + 1
    for segments in (1, 4, 16, 64):
        least, greatest = hard_negatives.Summary.of(x, segments).bounds(hard_negatives.Summary.of(y, segments))
        assert (least <= x @ y.T).all() and (x @ y.T <= greatest).all()
