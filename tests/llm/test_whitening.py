"""Whitening against plain NumPy over all rows, on vectors made up for the tests."""

import numpy as np
import pytest

from marketframe.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    dice = np.random.default_rng(3)
    mixing = dice.normal(size=(6, 6)) * [3, 2, 1, 1, 0.5, 0.2]
    made = (dice.normal(size=(80, 6)) @ mixing).astype(np.float32)
    # Half of the rows hold the same vector, so it is one of the large groups.
    return np.concatenate([made, np.repeat(made[:1], 80, axis=0)])


def test_rows_equal_numpy(spark, vectors):
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], "vec_id long, embedding array<float>, copies string")
    got = whitening.whitened_rows(spark, table, 4).collect()
    x = np.array([np.floor(64 * np.array(v, np.float32).astype(float)) for _, v in rows]).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert len(got) == 4 * n
    found = np.zeros((n, 4))
    place = {i: p for p, (i, _) in enumerate(rows)}
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[place[r.vec_id]] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    found[3] = found[-1]
    signs = np.sign(found[0] * expected[0, :4])
    assert np.allclose(found, expected[:, :4] * signs, atol=1e-8)


def test_copies_weigh_one_if_asked(spark, vectors):
    table = spark.createDataFrame([(v.tolist(),) for v in vectors], "embedding array<float>")
    distinct = whitening.distinct_vectors(table)
    assert whitening.fitted(distinct, weighted=False).n == 80 and whitening.fitted(distinct).n == 160


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_rows(spark, spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_rows(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    with pytest.raises(ValueError, match="entries"):
        whitening.whitened_rows(spark, spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))
