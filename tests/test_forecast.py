"""Trend forecasts against numpy fits and a planted change of slope."""

from __future__ import annotations

import numpy as np

from wardline.functions.student_t import quantile
from wardline.plans import forecast

SCHEMA = ("province string, indicator string, metric string, reporting_level string, data_year int, "
          "indicator_result double")


def _rows(province, values, years, level="Provincial"):
    return [(province, "Hip Replacement", "50th Percentile", level, int(y), float(v)) for y, v in zip(years, values)]


def test_straight_line_matches_numpy(spark):
    years = np.arange(2008, 2025)
    rng = np.random.default_rng(4)
    values = 80 + 2.5 * (years - 2008) + rng.normal(0, 3, len(years))
    # A made-up province series plus a repeated year and a Regional row that is ignored.
    rows = _rows("A", values, years) + _rows("A", [values[3]], [years[3]]) + _rows("A", [500.0], [2010], "Regional")
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.year: r for r in forecast.trend_forecast(df).collect()}
    x = np.concatenate([years, [years[3]]]).astype(float)
    y = np.concatenate([values, [values[3]]])
    b, a = np.polyfit(x, y, 1)
    s = np.sqrt(np.sum((y - (a + b * x)) ** 2) / (len(x) - 2))
    q = quantile(0.975, len(x) - 2)
    sxx = np.sum((x - x.mean()) ** 2)
    for yr in (2008, 2024, 2027):
        yhat = a + b * yr
        half = q * s * np.sqrt(1 + 1 / len(x) + (yr - x.mean()) ** 2 / sxx)
        assert abs(got[yr].yhat - yhat) < 1e-8 and abs(got[yr].yhat_upper - (yhat + half)) < 1e-8
    assert got[2027].is_forecast and got[2027].actual is None and not got[2024].is_forecast
    assert len(got) == 17 + 3


def test_changepoint_forecast_recovers_a_planted_break(spark):
    years = np.arange(2008, 2025)
    rng = np.random.default_rng(1)
    truth = np.where(years <= 2019, 80 + 3 * (years - 2008), 113 - 6 * (years - 2019))
    values = truth + rng.normal(0, 1, len(years))
    df = spark.createDataFrame(_rows("B", values, years) + _rows("C", [1.0, 2.0], [2010, 2011]), SCHEMA)
    got = {r.year: r for r in forecast.changepoint_forecast(df).collect() if r.province == "B"}
    assert len(got) == 20
    assert abs(got[2019].yhat - 113) < 2 and abs(got[2027].yhat - 65) < 3
    assert all(r.yhat_lower < r.yhat < r.yhat_upper for r in got.values())
    assert got[2026].is_forecast and got[2026].actual is None
