"""Forecasting many series at once.

Two model tiers, both fitted for every series key in one plan:

* **Seasonal trend** (native SQL aggregates). With ``t`` the month index and
  ``t_m``, ``y_m`` the means within each calendar month, the common slope is
  ``b = sum((t - t_m)(y - y_m)) / sum((t - t_m)^2)`` and the fit is
  ``y_m + b (t - t_m)``: the least-squares fit of month-of-year levels plus
  one trend. Short series (fewer than ``min_seasonal`` points) and calendar
  months never seen use the least-squares line on ``t``.
* **Ridge regression with drivers**. The design matrix (intercept, trend,
  yearly harmonics and standardised drivers) is reduced per key to its Gram
  matrix ``X'X`` and ``X'y`` by a Spark aggregate; each small system is
  solved in ``applyInPandas`` with one group per key, holding only
  ``p * (p + 1)`` numbers. Drivers may be far more than a series has months.
  They enter as scores, at most one per month, on which the ridge regression
  predicts the same (:func:`driver_scores`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthline.functions import clip_lower, month_from_index, months_since_epoch

Z80 = 1.2816  # two-sided 80% normal interval
EPS = 2.220446049250313e-16  # float64 machine epsilon, the MAPE floor


def with_time_index(df: DataFrame, month: str = "month") -> DataFrame:
    return df.withColumn("t", months_since_epoch(month)).withColumn("m", F.month(month))


def fit_seasonal_trend(train: DataFrame, keys, y: str = "y", min_seasonal: int = 24):
    """Fit per key. ``train`` holds ``keys, t, m, y``. Returns ``(params,
    season)``: per key ``n, slope, intercept, b, k`` and per (key, calendar
    month) ``ym, tm``."""
    keys = list(keys)
    stats = train.groupBy(*keys).agg(
        F.count(y).alias("n"), F.regr_slope(y, "t").alias("slope"),
        F.regr_intercept(y, "t").alias("intercept"), F.count_distinct("m").alias("n_months"))
    season = train.groupBy(*keys, "m").agg(F.avg(y).alias("ym"), F.avg("t").alias("tm"))
    dev = (train.join(season, keys + ["m"])
           .groupBy(*keys).agg(F.sum((F.col("t") - F.col("tm")) * (F.col(y) - F.col("ym"))).alias("sxy"),
                               F.sum(F.pow(F.col("t") - F.col("tm"), 2)).alias("sxx")))
    seasonal = F.col("n") >= min_seasonal
    params = (stats.join(dev, keys)
              .withColumn("seasonal", seasonal)
              .withColumn("b", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0)))
              .withColumn("k", F.when(seasonal, F.col("n_months") + 1).otherwise(F.lit(2)))
              .drop("sxy", "sxx", "n_months"))
    return params, season


def predict_seasonal_trend(points: DataFrame, params: DataFrame, season: DataFrame, keys) -> DataFrame:
    """Add ``yhat`` to ``points`` (``keys, t, m``)."""
    keys = list(keys)
    p = points.join(params, keys).join(season, keys + ["m"], "left")
    line = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = F.col("ym") + F.col("b") * (F.col("t") - F.col("tm"))
    yhat = F.when(F.col("seasonal") & F.col("ym").isNotNull(), seasonal).otherwise(line)
    return p.withColumn("yhat", yhat).drop("ym", "tm")


def seasonal_trend_forecast(history: DataFrame, keys, horizon: int, y: str = "y",
                            month: str = "month", min_points: int = 2, width_z: float = Z80) -> DataFrame:
    """Fit, bounds and ``horizon`` months ahead for every series.

    ``history`` holds ``keys, month, y`` (one row per month used for the
    fit). Series with fewer than ``min_points`` months give no rows. Output:
    ``keys, month, actual, yhat, lower, upper``; ``actual`` is null ahead and
    bounds are ``yhat -/+ z * sigma`` with
    ``sigma = sqrt(SSE / max(n - k, 1))``, not clipped."""
    keys = list(keys)
    h = with_time_index(history.select(*keys, month, F.col(y).alias("y")), month)
    params, season = fit_seasonal_trend(h, keys)
    params = params.where(F.col("n") >= min_points)
    fitted = predict_seasonal_trend(h, params, season, keys)
    sse = fitted.groupBy(*keys).agg(F.sum(F.pow(F.col("y") - F.col("yhat"), 2)).alias("sse"),
                                    F.max("t").alias("t_last"))
    params = (params.join(sse, keys)
              .withColumn("sigma", F.sqrt(F.col("sse") / F.greatest(F.col("n") - F.col("k"), F.lit(1)))))
    ahead = (params.select(*keys, F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t"))
             .withColumn(month, month_from_index("t")).withColumn("m", F.month(month))
             .withColumn("y", F.lit(None).cast("double")))
    ahead = predict_seasonal_trend(ahead, params.drop("sse", "t_last"), season, keys)
    fitted = fitted.join(params.select(*keys, "sigma"), keys)
    cols = keys + [month, F.col("y").alias("actual"), "yhat",
                   (F.col("yhat") - width_z * F.col("sigma")).alias("lower"),
                   (F.col("yhat") + width_z * F.col("sigma")).alias("upper")]
    return fitted.select(*cols).unionByName(ahead.select(*cols))


def error_metrics(df: DataFrame, keys, actual: str = "y", predicted: str = "yhat") -> DataFrame:
    """MAPE (fraction, each |y| floored at machine epsilon), RMSE and WAPE
    (null when the actuals sum to 0) per key."""
    e = F.col(actual) - F.col(predicted)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("test_rows"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(actual)), F.lit(EPS))).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.try_divide(F.sum(F.abs(e)), F.when(F.sum(F.abs(F.col(actual))) != 0,
                                             F.sum(F.abs(F.col(actual))))).alias("wape"))


def backtest_seasonal_trend(folds: DataFrame, keys, y: str = "volume", month: str = "month") -> DataFrame:
    """Fit on each fold's train rows, score its test rows. ``folds`` holds
    ``keys, fold, month, y, role``."""
    fk = list(keys) + ["fold"]
    f = with_time_index(folds.withColumnRenamed(y, "y"), month)
    params, season = fit_seasonal_trend(f.where(F.col("role") == "train"), fk)
    scored = predict_seasonal_trend(f.where(F.col("role") == "test"), params, season, fk)
    return error_metrics(scored, fk)


# ---------------------------------------------------------------- ridge tier

def standardise_drivers(drivers: DataFrame, keys) -> DataFrame:
    """``keys, driver, z``: each driver's ``values`` (one per month of the
    series, in order) less their mean over the first ``train`` months, in
    deviations there. 0 where a value is missing or the driver never moves."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def standardised(values: pd.Series, train: pd.Series) -> pd.Series:
        def one(v, n):
            v = np.asarray(v, dtype=float)
            known = v[:n][~np.isnan(v[:n])]
            if not len(known) or known.min() == known.max():
                return np.zeros(len(v))
            z = (v - known.mean()) / known.std()
            return np.where(np.isnan(z), 0.0, z)
        return pd.Series([one(v, n) for v, n in zip(values, train)])

    return drivers.select(*keys, "driver", standardised("values", "train").alias("z"))


def driver_scores(standard: DataFrame, keys, blocks: int = 16) -> DataFrame:
    """A few scores per month in place of any number of drivers.

    With ``Z`` the months by drivers matrix of one series and ``ZZ' = U S U'``,
    the scores ``U sqrt(S)`` have the same products between months as ``Z``. So
    a ridge regression on them predicts the same, and there are at most as many
    as months. ``ZZ'`` is summed over blocks of drivers, so no task holds all.
    Returns ``keys, position, drivers`` (the scores) and ``back``, by which
    :func:`driver_coefficients` gets from scores to drivers."""
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in standard.schema.fields if f.name in keys)

    def products(pdf: pd.DataFrame) -> pd.DataFrame:
        z = np.stack(pdf["z"].to_list())
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, "products": (z.T @ z).ravel()}])

    def scores(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(pdf["products"].to_list(), axis=0)
        n = math.isqrt(len(total))
        size, axes = np.linalg.eigh(total.reshape(n, n))
        kept = size > max(size.max(), 0.0) * 1e-12
        s = axes[:, kept] * np.sqrt(size[kept])
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] * n for k in keys}, "position": np.arange(1, n + 1),
                             "drivers": list(s), "back": list(s / size[kept])})

    summed = standard.withColumn("block", F.pmod(F.hash("driver"), F.lit(blocks))).groupBy(*keys, "block").applyInPandas(
        products, f"{key_schema}, products array<double>")
    return summed.groupBy(*keys).applyInPandas(
        scores, f"{key_schema}, position int, drivers array<double>, back array<double>")


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def driver_coefficients(standard: DataFrame, scores: DataFrame, coefs: DataFrame, keys, names) -> DataFrame:
    """``keys, driver, coef``: the drivers' own standardised coefficients in a
    model whose last design column is their scores."""
    keys, own = list(keys), len(names) - 1
    of_scores = F.slice("coef", F.lit(own + 1), F.size("coef") - own)
    months = scores.join(coefs, keys).select(*keys, F.struct("position", _dot("back", of_scores).alias("w")).alias("m"))
    months = months.groupBy(*keys).agg(F.array_sort(F.collect_list("m")).alias("m"))
    return standard.join(months, keys).select(*keys, "driver", _dot("z", F.col("m.w")).alias("coef"))


def design_columns(df: DataFrame, regressors, keys, train_flag: str | None = None,
                   harmonics: int = 2) -> tuple[DataFrame, list[str]]:
    """Add the design matrix as columns ``x_..``: intercept, trend (years),
    ``harmonics`` yearly sine/cosine pairs and each regressor standardised
    with its training mean and deviation per key. A regressor that is an array
    holds scores, which enter as they are."""
    keys = list(keys)
    df = with_time_index(df)
    names = ["intercept", "trend"]
    cols = {"x_intercept": F.lit(1.0), "x_trend": (F.col("t") - F.lit(600)) / 12.0}
    for h in range(1, harmonics + 1):
        ang = F.lit(2 * math.pi * h) * F.col("m") / 12
        cols[f"x_sin{h}"], cols[f"x_cos{h}"] = F.sin(ang), F.cos(ang)
        names += [f"sin{h}", f"cos{h}"]
    single = [r for r in regressors if not isinstance(df.schema[r].dataType, T.ArrayType)]
    df = df.withColumns(cols | {f"x_{r}": F.col(r) for r in regressors if r not in single})
    if single:
        src = df.where(F.col(train_flag)) if train_flag else df
        stats = src.groupBy(*keys).agg(*[F.avg(r).alias(f"_mu_{r}") for r in single],
                                       *[F.stddev_pop(r).alias(f"_sd_{r}") for r in single])
        df = df.join(stats, keys, "left")
        df = df.withColumns({
            f"x_{r}": F.coalesce(F.try_divide(F.col(r) - F.col(f"_mu_{r}"),
                                              F.when(F.col(f"_sd_{r}") > 0, F.col(f"_sd_{r}"))), F.lit(0.0))
            for r in single})
        df = df.drop(*[f"_mu_{r}" for r in single], *[f"_sd_{r}" for r in single])
    return df, names + list(regressors)


def _design_row(design: DataFrame, names):
    """The design columns ``names`` as one array."""
    return F.concat(*[F.col(f"x_{n}") if isinstance(design.schema[f"x_{n}"].dataType, T.ArrayType)
                      else F.array(f"x_{n}") for n in names])


def gram_matrix(design: DataFrame, keys, names, y: str = "y") -> DataFrame:
    """Per key: every entry of ``X'X`` (i, j) and ``X'y`` (i, -1), summed by
    Spark. Each input row fans out to ``p * (p + 1)`` partial products that
    the map-side combine folds immediately."""
    keys = list(keys)
    left = design.select(*keys, _design_row(design, names).alias("x"), F.col(y).alias("y")).select(
        *keys, F.posexplode("x").alias("i", "xi"), F.concat(F.array("y"), "x").alias("yx"))
    pairs = left.select(*keys, "i", "xi", F.posexplode("yx").alias("j", "xj"))
    return (pairs.withColumn("j", F.col("j") - 1)
            .groupBy(*keys, "i", "j").agg(F.sum(F.col("xi") * F.col("xj")).alias("v")))


def solve_ridge(gram: DataFrame, keys, names, ridge: float = 1.0) -> DataFrame:
    """Solve ``(X'X + ridge * I') beta = X'y`` per key (the intercept is not
    penalised). One small group per key, solved with NumPy."""
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gram.schema.fields
                           if f.name in keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j, v = (pdf[c].to_numpy() for c in ("i", "j", "v"))
        p = int(i.max()) + 1
        a, b = np.zeros((p, p)), np.zeros(p)
        a[i[j >= 0], j[j >= 0]] = v[j >= 0]
        b[i[j < 0]] = v[j < 0]
        penalty = np.eye(p) * ridge
        penalty[0, 0] = 0.0
        beta = np.linalg.lstsq(a + penalty, b, rcond=None)[0]
        row = {k: pdf[k].iloc[0] for k in keys}
        row["coef"] = [float(x) for x in beta]
        return pd.DataFrame([row])

    return gram.groupBy(*keys).applyInPandas(solve, f"{key_schema}, coef array<double>")


def predict_linear(design: DataFrame, coefs: DataFrame, keys, names) -> DataFrame:
    """``yhat = x . coef`` as a native array expression."""
    d = design.withColumn("_x", _design_row(design, names)).join(coefs, list(keys))
    return d.withColumn("yhat", _dot("_x", "coef")).drop("_x")


def top_drivers(coefs: DataFrame, keys, k: int = 5) -> DataFrame:
    """The ``k`` drivers with the largest absolute standardised coefficient per
    key, with their share of the drivers' absolute total. ``coefs`` holds
    ``keys, driver, coef``."""
    keys = list(keys)
    total = Window.partitionBy(*keys)
    rank = Window.partitionBy(*keys).orderBy(F.abs("coef").desc(), F.col("driver"))
    return (coefs.withColumn("weight", F.try_divide(F.abs("coef"), F.sum(F.abs("coef")).over(total)))
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k))


def best_model(metrics: DataFrame, keys, model: str = "model", score: str = "mape") -> DataFrame:
    """The model with the lowest score per key (ties by model name)."""
    keys = list(keys)
    return metrics.groupBy(*keys).agg(
        F.min_by(F.struct(score, model), F.struct(score, model)).alias("_b")).select(
        *keys, F.col(f"_b.{model}").alias("best_model"), F.col(f"_b.{score}").alias(f"best_{score}"))


def floor_at_zero(c):
    return clip_lower(c, 0.0)
