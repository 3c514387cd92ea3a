"""The distributed logistic regression against a plain solver, on made-up rows, and cases without a solution."""

import numpy as np
import pytest

from orderlens.functions.stats import betainc_regularized, t_two_sided
from orderlens.operators.regression import logistic_regression
from orderlens.plans import experience


def plain_fit(x, y):
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        curve = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(curve, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(curve)))


def rows(spark, x, y):
    return spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y, strict=True)], "a double, b double, low int")


def test_coefficients_and_errors(spark):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.exponential(3, 3000), draw.normal(50_000, 20, 3000)])
    y = draw.random(3000) < 1 / (1 + np.exp(2 - 0.4 * x[:, 0] + 0.05 * (x[:, 1] - 50_000)))
    fit, (b, s) = logistic_regression(rows(spark, x, y), "low", ["a", "b"]), plain_fit(x - [0, 50_000], y)
    assert fit.rows == 3000 and fit.terms == ["intercept", "a", "b"]
    assert fit.coefficients[1:] == pytest.approx(b[1:], rel=1e-7) and fit.errors[1:] == pytest.approx(s[1:], rel=1e-6)
    assert fit.coefficients[0] + 50_000 * fit.coefficients[2] == pytest.approx(b[0], rel=1e-6)


@pytest.mark.parametrize("y", [[0, 0, 0, 1, 1, 1], [0, 0, 0, 0, 0, 0]])
def test_separable_labels_have_no_solution(spark, y):
    assert logistic_regression(rows(spark, [(1, 5), (2, 1), (3, 4), (4, 4), (5, 2), (6, 3)], y), "low", ["a", "b"]) is None


def test_dependent_features_and_no_rows_have_no_solution(spark):
    assert logistic_regression(rows(spark, [(i, 2 * i + 1) for i in range(40)], [i % 3 == 0 for i in range(40)]), "low", ["a", "b"]) is None
    assert logistic_regression(rows(spark, [(1, 1), (1, 2)], [0, 1]), "low", ["a", "b"]) is None
    assert logistic_regression(rows(spark, [], []), "low", ["a", "b"]) is None


def test_job_lists_every_term(spark, data_root):
    found = experience.low_score_regression(spark, f"{data_root}/sf0.01").collect()
    assert [r["term"] for r in found] == ["intercept", "late_days", "delivery_days", "item_count", "price_hundreds", "freight_hundreds"]
    assert all(r["ci_low"] < r["odds_ratio"] < r["ci_high"] for r in found)


@pytest.mark.parametrize("t", [0.5, 3.0, 10.0])
def test_t_tail_has_no_break_at_large_samples(t):
    at = 1_000_001
    assert t_two_sided(t, at) == pytest.approx(betainc_regularized(at / 2, 0.5, at / (at + t * t)), rel=1e-7)
