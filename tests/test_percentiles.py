"""Exact percentiles against numpy, on values made up for the test."""

import random

import numpy as np
import pytest

from sensorlake.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.01, 0.5, 0.77, 0.99, 1.0]


@pytest.mark.parametrize("bins", [2, 256])
def test_equal_to_sorted_values(spark, bins):
    rng = random.Random(3)
    groups = {"even": [rng.gauss(0, 1) for _ in range(500)], "ties": [float(k % 3) for k in range(100)], "one": [7.5],
              "far": [1e-9, 2e-9, 1e12, -1e12, 0.0], "negative": [-rng.random() * 1e-3 for _ in range(99)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("ties", float("nan")), (None, 1.0), ("none", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", SHARES, bins)
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12)


def test_no_rows(spark):
    assert exact_percentiles(spark.createDataFrame([], "g int, v double"), "g", "v", SHARES) == {}
