"""Trend forecasts with prediction intervals for every wait series.

Straight line: each province and procedure median-wait series is fitted by
least squares from grouped sums (one aggregation over all series at once);
the Student's t quantile for each series' degrees of freedom is evaluated
on the fitted table (one row per series), and future years are generated
with ``sequence``.

Piecewise line: slope changes at candidate years with a Laplace prior, one
small numpy fit per series inside ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.student_t import quantile, t_quantile
from wardline.operators.stats import least_squares

# The per-series fit runs on executors; it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON_YEARS = 3
INTERVAL = 0.95
MIN_YEARS = 3
MEDIAN = "50th Percentile"
LEVELS = ["Provincial", "National"]


def trend_forecast(wait_times: DataFrame, horizon: int = HORIZON_YEARS, interval: float = INTERVAL) -> DataFrame:
    """Fitted line, actual yearly means and ``horizon`` future years with prediction intervals."""
    points = wait_times.where(
        (F.col("metric") == MEDIAN)
        & F.col("reporting_level").isin(*LEVELS)
        & F.col("indicator_result").isNotNull()
        & F.col("province").isNotNull()
        & F.col("indicator").isNotNull()
    ).select("province", F.col("indicator").alias("procedure"), "data_year", "indicator_result")
    keys = ["province", "procedure"]
    fit = least_squares(points, keys, "data_year", "indicator_result").where(F.col("distinct_x") >= MIN_YEARS)
    last = points.groupBy(*keys).agg(F.max("data_year").alias("_last"))
    fit = fit.join(last, keys)
    dof = F.col("n") - 2
    fit = fit.withColumn("_s", F.sqrt(F.col("sse") / dof)).withColumn(
        "_q", t_quantile(F.lit(0.5 + interval / 2), dof.cast("double"))
    )
    actual = points.groupBy(*keys, F.col("data_year").alias("year")).agg(F.avg("indicator_result").alias("actual"))
    future = fit.select(*keys, F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("year")).withColumn(
        "actual", F.lit(None).cast("double")
    )
    years = actual.join(fit.select(*keys), keys, "left_semi").unionByName(future)
    rows = years.join(fit, keys)
    x = F.col("year").cast("double")
    yhat = F.col("intercept") + F.col("slope") * x
    spread = F.col("_q") * F.col("_s") * F.sqrt(
        1 + 1 / F.col("n") + (x - F.col("mean_x")) * (x - F.col("mean_x")) / F.col("sxx")
    )
    return rows.select(
        "province",
        "procedure",
        F.col("year").cast("int"),
        "actual",
        yhat.alias("yhat"),
        (yhat - spread).alias("yhat_lower"),
        (yhat + spread).alias("yhat_upper"),
        (F.col("year") > F.col("_last")).alias("is_forecast"),
    )


# ------------------------------------------------ piecewise-linear trends

CHANGEPOINT_PRIOR = 0.3
CHANGEPOINT_RANGE = 0.8


def fit_piecewise(years: np.ndarray, values: np.ndarray, prior_scale: float = CHANGEPOINT_PRIOR) -> dict:
    """Piecewise-linear trend with L1-penalised slope changes (the MAP fit under a Laplace prior).

    Time is scaled to [0, 1] over the history and values by their largest
    magnitude. Candidate changepoints sit at the distinct years inside the
    first 80% of the history. The slope changes carry an L1 penalty
    ``sigma^2 / prior_scale`` (sigma from a straight-line fit), solved by
    coordinate descent; the base slope and offset are not penalised.
    Returns the coefficients needed to evaluate the trend at any year.
    """
    t0, span = float(years.min()), float(max(years.max() - years.min(), 1.0))
    t = (years - t0) / span
    scale = float(np.max(np.abs(values))) or 1.0
    y = values / scale
    distinct = np.unique(t)
    cps = distinct[(distinct > 0) & (distinct <= CHANGEPOINT_RANGE)]
    base = np.column_stack([np.ones_like(t), t])
    hinge = np.column_stack([np.maximum(t - c, 0.0) for c in cps]) if len(cps) else np.zeros((len(t), 0))
    line, *_ = np.linalg.lstsq(base, y, rcond=None)
    beta = np.concatenate([line, np.zeros(hinge.shape[1])])
    design = np.column_stack([base, hinge])
    norms = np.sum(design ** 2, axis=0)
    # Noise from second differences of the yearly means: they cancel every
    # linear piece, and their median ignores the few years around a kink
    # (for independent noise a second difference has variance 6 sigma^2).
    by_year = pd.Series(y).groupby(t).mean()
    second = np.diff(by_year.to_numpy(), 2)
    if len(second) >= 3:
        sigma2 = (float(np.median(np.abs(second))) / 0.6745) ** 2 / 6.0
    else:
        sigma2 = float(np.sum((y - base @ line) ** 2)) / max(len(t) - 2, 1)
    lam = max(sigma2, 1e-12) / prior_scale
    for _ in range(1000):
        previous = beta.copy()
        for j in range(design.shape[1]):
            if norms[j] == 0:
                continue
            residual = y - design @ beta + design[:, j] * beta[j]
            rho = float(design[:, j] @ residual)
            if j < 2:
                beta[j] = rho / norms[j]
            else:
                beta[j] = np.sign(rho) * max(abs(rho) - lam, 0.0) / norms[j]
        if np.max(np.abs(beta - previous)) < 1e-12:
            break
    fitted = design @ beta
    used = 2 + int(np.count_nonzero(beta[2:]))
    resid_dof = max(len(t) - used, 1)
    sd = float(np.sqrt(np.sum((y - fitted) ** 2) / resid_dof)) * scale
    return {"t0": t0, "span": span, "scale": scale, "cps": cps, "beta": beta, "sd": sd, "dof": resid_dof}


def evaluate_piecewise(fit: dict, years: np.ndarray) -> np.ndarray:
    """The fitted trend at ``years`` (future years continue the last slope)."""
    t = (years - fit["t0"]) / fit["span"]
    beta = fit["beta"]
    trend = beta[0] + beta[1] * t
    for c, d in zip(fit["cps"], beta[2:]):
        trend = trend + d * np.maximum(t - c, 0.0)
    return trend * fit["scale"]


PIECEWISE_SCHEMA = (
    "province string, procedure string, year int, actual double, yhat double, yhat_lower double, "
    "yhat_upper double, is_forecast boolean, changepoints int"
)


def changepoint_forecast(
    wait_times: DataFrame,
    horizon: int = HORIZON_YEARS,
    interval: float = INTERVAL,
    prior_scale: float = CHANGEPOINT_PRIOR,
) -> DataFrame:
    """Piecewise-linear trend and ``horizon``-year forecast for every median-wait series.

    Each series (province and procedure, at least three distinct years) is
    one group of ``applyInPandas``: a handful of yearly points, fitted with
    numpy. Bounds are ``yhat -/+ q * sd`` with the Student's t quantile for
    the residual degrees of freedom.
    """
    points = wait_times.where(
        (F.col("metric") == MEDIAN)
        & F.col("reporting_level").isin(*LEVELS)
        & F.col("indicator_result").isNotNull()
        & F.col("province").isNotNull()
        & F.col("indicator").isNotNull()
    ).select("province", F.col("indicator").alias("procedure"), F.col("data_year").alias("year"),
             F.col("indicator_result").alias("y"))
    prob = 0.5 + interval / 2

    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        years = pdf["year"].to_numpy(dtype=float)
        if len(np.unique(years)) < MIN_YEARS:
            return pd.DataFrame(columns=PIECEWISE_SCHEMA_COLUMNS)
        fit = fit_piecewise(years, pdf["y"].to_numpy(dtype=float), prior_scale)
        actual = pdf.groupby("year")["y"].mean()
        last = int(years.max())
        out_years = np.array(sorted(actual.index.tolist()) + list(range(last + 1, last + horizon + 1)), dtype=float)
        yhat = evaluate_piecewise(fit, out_years)
        q = quantile(prob, float(fit["dof"]))
        return pd.DataFrame({
            "province": pdf["province"].iloc[0],
            "procedure": pdf["procedure"].iloc[0],
            "year": out_years.astype("int32"),
            "actual": [float(actual.get(int(yr))) if int(yr) in actual.index else None for yr in out_years],
            "yhat": yhat,
            "yhat_lower": yhat - q * fit["sd"],
            "yhat_upper": yhat + q * fit["sd"],
            "is_forecast": out_years > last,
            "changepoints": int(np.count_nonzero(fit["beta"][2:])),
        })

    return points.groupBy("province", "procedure").applyInPandas(fit_series, PIECEWISE_SCHEMA)


PIECEWISE_SCHEMA_COLUMNS = [c.split()[0] for c in PIECEWISE_SCHEMA.split(", ")]
