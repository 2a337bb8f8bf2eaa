"""Student's t distribution for tests and prediction intervals.

Spark SQL has no t distribution, so the tail probability and the quantile are
computed with numpy inside vectorised pandas UDFs. They run on aggregated rows
(one per test or per series), never per data row.

The tail probability uses the regularised incomplete beta function,
``P(|T| > t) = I_{df/(df+t^2)}(df/2, 1/2)``, evaluated by its continued
fraction (modified Lentz method). The quantile inverts the distribution
function by bisection.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# The UDFs below travel to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function ``I_x(a, b)``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability ``P(|T| >= |t|)`` of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def cdf(t: float, df: float) -> float:
    """Distribution function of Student's t."""
    p = two_sided_p(t, df) / 2.0
    return 1.0 - p if t > 0 else p


def quantile(prob: float, df: float) -> float:
    """The ``prob`` quantile of Student's t with ``df`` degrees of freedom."""
    if df is None or math.isnan(df) or df <= 0 or not 0.0 < prob < 1.0:
        return float("nan")
    if prob == 0.5:
        return 0.0
    upper = prob > 0.5
    target = prob if upper else 1.0 - prob
    lo, hi = 0.0, 1.0
    while cdf(hi, df) < target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if cdf(mid, df) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = (lo + hi) / 2.0
    return q if upper else -q


def _nullable(values: pd.Series) -> pd.Series:
    return values.where(~values.isna(), None)


@F.pandas_udf(DoubleType())
def _two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(t, df)]
    return _nullable(pd.Series(out, dtype="float64"))


@F.pandas_udf(DoubleType())
def _quantile_udf(prob: pd.Series, df: pd.Series) -> pd.Series:
    cache: dict[tuple[float, float], float] = {}
    out = []
    for p, d in zip(prob, df):
        if pd.isna(p) or pd.isna(d):
            out.append(np.nan)
            continue
        key = (float(p), float(d))
        if key not in cache:
            cache[key] = quantile(*key)
        out.append(cache[key])
    return _nullable(pd.Series(out, dtype="float64"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Column of two-sided p-values; null where ``t`` or ``df`` is null or invalid."""
    p = _two_sided_p_udf(t.cast("double"), df.cast("double"))
    return F.when(~F.isnan(p), p)


def t_quantile(prob: Column, df: Column) -> Column:
    """Column of Student's t quantiles; null where the inputs are null or invalid."""
    q = _quantile_udf(prob.cast("double"), df.cast("double"))
    return F.when(~F.isnan(q), q)
