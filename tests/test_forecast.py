"""Forecasts recover planted signals and agree with NumPy least squares."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from berthline.operators.forecast import (
    design_columns, gram_matrix, predict_linear, seasonal_trend_forecast, solve_ridge,
)


def month(i):
    return dt.date(2018 + i // 12, i % 12 + 1, 1)


def test_planted_trend_and_season_are_recovered(spark):
    season = [5, -3, 2, 0, 1, -4, 6, 2, -1, -2, -3, -3]
    rows = [("S", month(i), 100.0 + 2.5 * i + season[i % 12]) for i in range(36)]
    rows += [("T", month(i), 10.0 + 1.0 * i) for i in range(5)]
    df = spark.createDataFrame(rows, "s string, month date, y double")
    fc = {(r.s, r.month): r for r in seasonal_trend_forecast(df, ["s"], 3).collect()}
    for i in range(36, 39):
        r = fc[("S", month(i))]
        assert r.actual is None and abs(r.yhat - (100.0 + 2.5 * i + season[i % 12])) < 1e-6
        assert abs(r.upper - r.yhat) < 1e-6  # perfect fit, zero spread
    assert abs(fc[("T", month(6))].yhat - 16.0) < 1e-9  # short series use the straight line


def test_single_point_series_gives_no_rows(spark):
    df = spark.createDataFrame([("S", month(0), 5.0)], "s string, month date, y double")
    assert seasonal_trend_forecast(df, ["s"], 7).count() == 0


def test_ridge_with_no_penalty_matches_lstsq(spark):
    rng = np.random.default_rng(7)
    n = 40
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.1, size=n)
    rows = [("P", month(i), float(y[i]), float(x1[i]), float(x2[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "p string, month date, y double, a double, b double").withColumn("tr", F.lit(True))
    design, names = design_columns(df, ["a", "b"], ["p"], train_flag="tr", harmonics=1)
    coefs = solve_ridge(gram_matrix(design, ["p"], names), ["p"], names, ridge=0.0)
    pred = predict_linear(design, coefs, ["p"], names).orderBy("month").toPandas()
    X = np.array(pred[[f"x_{c}" for c in names]].to_numpy(), dtype=float)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(pred["yhat"].to_numpy(), X @ beta, atol=1e-6)
