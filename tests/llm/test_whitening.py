"""Whitening against numpy.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import whitening
from starloom.llm.batches import prepare_texts


def whiten(vectors, components: int) -> tuple:
    usable = vectors.where(whitening.usable("vector"))
    n, sums = whitening.dimension_sums(usable)
    return whitening.whiten(usable, [total / n for total in sums], components)


@pytest.mark.parametrize("block_values, components", [(whitening.BLOCK_VALUES, 3), (60, 20)])
def test_whitening_equals_numpy(spark, monkeypatch, block_values, components):
    prepare_texts(spark)
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) + 50
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(-1, v, "odd") for v in (None, [], [None] * 6, [float("nan")] * 6, [float("-inf")] * 6)]
    found, explained, error = whiten(spark.createDataFrame(rows, "id long, vector array<double>, block string"), components)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    kept = min(components, 6)
    expected = (vectors - vectors.mean(0)) @ directions[:, ::-1][:, :kept] / np.sqrt(values[::-1][:kept])
    got = np.array([r.whitened for r in found.orderBy("id").collect()])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(explained, values[::-1][:kept] / values.sum()) and error < 1e-9 and found.columns == ["id", "block", "whitened"]


def test_equal_vectors_and_none(spark):
    prepare_texts(spark)
    equal = spark.createDataFrame([(1, [0.1, 0.2])] * 5, "id long, vector array<double>")
    found, explained, error = whiten(equal, 2)
    assert {tuple(r.whitened) for r in found.collect()} == {(0.0, 0.0)} and error == 0 and not np.any(explained)
    found, explained, error = whiten(equal.where(F.lit(False)), 2)
    assert found.count() == 0 and len(explained) == 0
