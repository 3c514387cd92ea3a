"""Tail probabilities for the statistical tests.

The tests reduce their input to a few counts inside Spark; only the final one-row results need a
tail probability. Spark has no error function or incomplete beta, so these small numeric helpers run
as Arrow-batched pandas UDFs over that one row.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z_95 = 1.959964  # two-sided 95% normal quantile


def normal_two_sided(z: float | None) -> float | None:
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_1df_sf(x: float | None) -> float | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"incomplete beta function of {a}, {b} and {x} did not converge")


def betainc_regularized(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    if df > 1e6:
        # The fraction needs ever more terms. Here t turns into a normal value by Wallace's formula, which is the closer
        # the more degrees of freedom there are.
        return normal_two_sided((8 * df + 1) / (8 * df + 3) * math.sqrt(df * math.log1p(t * t / df)))
    x = df / (df + t * t)
    return betainc_regularized(df / 2.0, 0.5, x)


def _normal_series(z: pd.Series) -> pd.Series:
    return z.map(lambda v: normal_two_sided(None if pd.isna(v) else float(v))).astype("float64")


def _chi2_series(x: pd.Series) -> pd.Series:
    return x.map(lambda v: chi2_1df_sf(None if pd.isna(v) else float(v))).astype("float64")


def _t_series(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


# The UDFs are created on use (not at import) so that executors can import this module without a
# Spark session.
def normal_p(z: Column) -> Column:
    return F.pandas_udf(_normal_series, T.DoubleType())(z.cast("double"))


def chi2_1df_p(x: Column) -> Column:
    return F.pandas_udf(_chi2_series, T.DoubleType())(x.cast("double"))


def t_p(t: Column, df: Column) -> Column:
    return F.pandas_udf(_t_series, T.DoubleType())(t.cast("double"), df.cast("double"))
