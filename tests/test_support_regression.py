import itertools
import random

import numpy as np
import pytest

from strata.ml import support_regression
from strata.plans import heart


def total(rows, weights, intercept, cost, margin):
    x, y = np.array([r[1:-1] for r in rows]), np.array([r[-1] for r in rows])
    off = np.abs(y - intercept - x @ np.array(weights)) - margin
    return 0.5 * ((np.array(weights) * x.std(axis=0)) ** 2).sum() + cost * np.maximum(off, 0).sum()


@pytest.mark.parametrize("cost", [0.01, 10_000])
def test_fit_is_within_one_percent_of_the_best(spark, cost):
    """With one feature, some line through two points moved by the margin is nearly the best if the cost is high."""
    rng = random.Random(1)
    rows = [(i, x := rng.gauss(50, 10), 3 * x + rng.choice([rng.gauss(0, 5), rng.gauss(80, 40)])) for i in range(60)]
    fit = support_regression.fit(spark.createDataFrame(rows, "i int, a double, y double"), ["a"], "y", cost, 0.5)
    found = total(rows, fit.weights, fit.intercept, cost, 0.5)
    assert np.isclose(found, fit.total) and fit.bound <= found <= 1.01 * fit.bound
    lines = []
    for (_, a, u), (_, b, v) in itertools.combinations(rows, 2):
        for s, t in itertools.product((-0.5, 0.5), repeat=2):
            slope = (v + t - u - s) / (b - a)
            lines.append(total(rows, [slope], u + s - slope * a, cost, 0.5))
    grid = [total(rows, [w], b, cost, 0.5) for w in np.linspace(-1, 4, 60) for b in np.linspace(-50, 400, 120)]
    assert fit.bound <= min(lines + grid) * (1 + 1e-9)


def test_odd_tables(spark):
    schema = "i int, a double, b double, y double"
    same = spark.createDataFrame([(i, 1.0, float(i), 7.0) for i in range(5)] + [(9, None, 1.0, 2.0)], schema)
    fit = support_regression.fit(same, ["a", "b"], "y", 10_000, 0.001)
    assert {round(r[0], 2) for r in same.filter("i < 9").select(fit.prediction()).collect()} == {7.0}
    assert support_regression.fit(same.limit(0), ["a", "b"], "y", 1, 0.001) is None


def test_heart_rates(spark, sf01, sf001, tmp_path):
    for folder in (sf01, sf001):
        patients = spark.read.parquet(f"{folder}/heart_patients.parquet")
        found = heart.predicted_rates(patients, f"{tmp_path}/out")
        n = patients.count()
        assert found.count() == -(-33 * n // 100)
        report = spark.read.json(f"{tmp_path}/out").first()
        assert report.total <= 1.01 * report.bound and -1 < report.r2 < 1
