import math

import numpy as np
import pytest

from landfall.llm import eigen, whitening

ROWS = "vec_id long, embedding array<float>, n long, ids string, whitened double"


def vectors(spark, entries):
    return spark.createDataFrame([(i, e, 0, "x", 0.0) for i, e in enumerate(entries)], ROWS).repartition(3)


@pytest.mark.parametrize("dimensions, wanted", [(1, 1), (5, 8), (30, 4), (200, 8)])
def test_eigenpairs_reach_double_precision(dimensions, wanted):
    random = np.random.default_rng(dimensions)
    data = random.normal(size=(dimensions, 3 * dimensions))
    matrix = data @ data.T
    values, found = eigen.largest_eigenpairs(lambda x: matrix @ x, dimensions, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-13)
    assert np.abs(matrix @ found - found * values).max() < 1e-12 * values[0]


def test_whitened_equals_a_dense_decomposition(spark):
    random = np.random.default_rng(1)
    kept = (random.normal(size=(300, 12)) * np.linspace(3, 1, 12)).astype(np.float32)
    kept[7] = kept[8]
    unusable = [None, [], [None, *[1.0] * 11], [math.nan] * 12, [math.inf, *[0.0] * 11]]
    rows = whitening.whiten(vectors(spark, [*kept.tolist(), *unusable]), components=5).toPandas()
    numbers = np.floor(1024 * kept.astype(float)).astype(int) + 100_000
    centred = numbers - numbers.mean(axis=0)
    covariance = centred.T @ centred / len(kept)
    values, basis = (x[..., ::-1][..., :5] for x in np.linalg.eigh(covariance))
    expected = centred @ basis / np.sqrt(values)
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert (rows["n"] == len(kept)).all() and rows["identity_error"].max() < 1e-12
    deviations = ((len(kept) * numbers - numbers.sum(axis=0)) ** 2).sum(axis=1)
    assert (rows.groupby("vec_id")["deviation"].first() == deviations).all()
    assert np.allclose(rows.groupby("component")["explained"].first(), values / np.trace(covariance), rtol=1e-12)


def test_components_without_variance_are_left_out(spark):
    one = whitening.whiten(vectors(spark, [[float(i), 1.0, 2.0] for i in range(9)]))
    assert one.select("component").distinct().count() == 1 and one.count() == 9
    for entries in ([[1.0, 2.0]] * 4, [None], []):
        assert whitening.whiten(vectors(spark, entries)).isEmpty()
    with pytest.raises(Exception, match="differ in length"):
        whitening.whiten(vectors(spark, [[1.0, 2.0], [1.0]]))
