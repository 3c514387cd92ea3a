"""Logistic regression by maximum likelihood, where each step is one aggregate over the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
STEPS, CLOSE, SINGULAR = 60, 1e-10, 1e-12


@dataclass(frozen=True)
class Fit:
    terms: list[str]
    coefficients: np.ndarray
    errors: np.ndarray
    rows: int


def _total(terms: list[Column]) -> Column:
    return sum(terms[1:], terms[0])


def _symmetric(values: list[float], size: int) -> np.ndarray:
    """A matrix from its upper triangle, row by row."""
    found = np.zeros((size, size))
    found[np.triu_indices(size)] = values
    return found + np.triu(found, 1).T


def logistic_regression(rows: DataFrame, label: str, features: list[str]) -> Fit | None:
    """Coefficients and standard errors of ``features`` and an intercept for the 0/1 column ``label``, without penalty.

    None if no finite, unique solution exists: too few or equal rows, features that depend on each other, or labels
    that some combination of features tells apart. Only sums, as many as there are pairs of terms, leave the executors.
    Features are centred and scaled for the fit, which keeps the sums exact enough for columns of any size.
    """
    spread = rows.agg(F.count(F.lit(1)), *[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    n, means, scales = spread[0], np.array(spread[1::2], float), np.array(spread[2::2], float)
    if not n or not (scales > 0).all():
        return None
    size, y = len(features) + 1, F.col(label).cast("double")
    x = [F.lit(1.0), *[(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(features, means, scales, strict=True)]]

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log-likelihood with its slope and curvature."""
        scored = rows.select(y.alias("_y"), *[c.alias(f"_x{i}") for i, c in enumerate(x)])
        own = [F.col(f"_x{i}") for i in range(size)]
        scored = scored.withColumn("_eta", _total([c * float(b) for c, b in zip(own, at, strict=True)])).withColumn("_p", 1 / (1 + F.exp(-F.col("_eta"))))
        eta, miss, weight = F.col("_eta"), F.col("_y") - F.col("_p"), F.col("_p") * (1 - F.col("_p"))
        likelihood = F.col("_y") * eta - F.greatest(eta, F.lit(0.0)) - F.log1p(F.exp(-F.abs(eta)))
        pairs = [own[i] * own[j] * weight for i in range(size) for j in range(i, size)]
        found = scored.agg(F.sum(likelihood), *[F.sum(c * miss) for c in own], *[F.sum(p) for p in pairs]).first()
        return found[0], np.array(found[1 : size + 1]), _symmetric(found[size + 1 :], size)

    at = np.zeros(size)
    likelihood, slope, curve = sums(at)
    first = np.linalg.eigvalsh(curve)[-1]
    for _ in range(STEPS):
        # With labels that can be told apart the likelihood has no peak: it flattens as coefficients grow.
        if np.linalg.eigvalsh(curve)[0] <= SINGULAR * first:
            return None
        step = np.linalg.solve(curve, slope)
        found = sums(at + step)
        while found[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            found = sums(at + step)
        at, (likelihood, slope, curve) = at + step, found
        if np.abs(step).max() < CLOSE * max(1.0, np.abs(at).max()):
            back = np.diag([1.0, *(1 / scales)])
            back[0, 1:] = -means / scales
            return Fit([INTERCEPT, *features], back @ at, np.sqrt(np.diag(back @ np.linalg.inv(curve) @ back.T)), n)
    return None
