"""Calendars, fills, features, splits and folds on hand-made series."""

import datetime as dt

from pyspark.sql import functions as F

from berthline.operators import timeseries as T
from berthline.operators.forecast import error_metrics
from berthline.plans.series import feature_matrix, seasonal_profile_of
from berthline.sources.feeds import scan_quote_series


def month(i):
    return dt.date(2020 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def series_1_to_14(spark):
    return spark.createDataFrame([("X", month(i), float(i)) for i in range(1, 15)], "k string, month date, volume double")


def test_resample_sum_fills_gaps_and_keeps_totals(spark):
    rows = [("A", dt.date(2021, 1, 10), 10.0), ("A", dt.date(2021, 1, 20), 5.0), ("A", dt.date(2021, 3, 5), 20.0),
            ("A", dt.date(2021, 4, 1), 7.0), ("B", dt.date(2021, 2, 1), 1.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    out = T.resample_sum(df, ["k"], "d", "v", count_as="n").orderBy("k", "month").collect()
    assert [(r.k, r.month, r.v, r.n) for r in out] == [
        ("A", dt.date(2021, 1, 1), 15.0, 2), ("A", dt.date(2021, 2, 1), 0.0, 0), ("A", dt.date(2021, 3, 1), 20.0, 1),
        ("A", dt.date(2021, 4, 1), 7.0, 1), ("B", dt.date(2021, 2, 1), 1.0, 1)]
    assert sum(r.v for r in out) == sum(r[2] for r in rows)


def test_fills_forward_then_backward(spark):
    df = spark.createDataFrame([("A", month(i), v) for i, v in enumerate([None, 4.0, None, 6.0, None], 1)],
                               "k string, month date, x double")
    f = T.backward_fill(T.forward_fill(df, ["k"], "month", ["x"]), ["k"], "month", ["x"])
    assert [r.x for r in f.orderBy("month").collect()] == [4.0, 4.0, 4.0, 6.0, 6.0]
    again = T.backward_fill(T.forward_fill(f, ["k"], "month", ["x"]), ["k"], "month", ["x"])
    assert [r.x for r in again.orderBy("month").collect()] == [4.0, 4.0, 4.0, 6.0, 6.0]


def test_lags_and_rolling_means_never_see_later_rows(spark):
    df = series_1_to_14(spark)
    f = T.rolling_mean_features(T.lag_features(df, ["k"], "month", ["volume"]), ["k"], "month", ["volume"])
    rows = f.orderBy("month").collect()
    r13 = rows[12]
    assert (r13.volume_lag_12, r13.volume_lag_2, r13.volume_lag_1) == (1.0, 11.0, 12.0)
    assert (r13.volume_mean_12, r13.volume_mean_6, r13.volume_mean_3) == (6.5, 9.5, 11.0)
    assert rows[11].volume_mean_12 is None  # only 11 earlier rows
    # changing a later value leaves earlier features unchanged
    changed = df.withColumn("volume", F.when(F.col("month") == month(14), 1e9).otherwise(F.col("volume")))
    g = T.rolling_mean_features(T.lag_features(changed, ["k"], "month", ["volume"]), ["k"], "month", ["volume"])
    assert g.orderBy("month").collect()[12] == r13


def test_seasonal_profile_median_and_high_season(spark):
    df = series_1_to_14(spark)
    prof = {r.month_num: r for r in seasonal_profile_of(df, ["k"]).collect()}
    assert prof[1].median == 7.5
    assert sorted(m for m, r in prof.items() if r.high_season) == [2, 8, 9, 10, 11, 12]


def test_feature_matrix_drops_rows_with_gaps(spark):
    df = series_1_to_14(spark).withColumnRenamed("k", "product").withColumns(
        {"fx": F.lit(1.0), "freight": F.lit(2.0), "oni": F.lit(0.5)})
    f = feature_matrix(df, ["product"]).orderBy("month").collect()
    assert len(f) == 2 and f[0].volume == 13.0 and f[0].volume_lag_12 == 1.0


def test_chronological_split_and_folds(spark):
    df = series_1_to_14(spark)
    parts = [r.part for r in T.chronological_split(df, ["k"], "month", 0.8).orderBy("month").collect()]
    assert parts.count("train") == 11 and parts[:11] == ["train"] * 11
    folds = T.expanding_folds(df, ["k"], "month", 5).where(F.col("role") == "test")
    starts = sorted(r.s for r in folds.groupBy("fold").agg(F.min("position").alias("s")).collect())
    assert [s - 1 for s in starts] == [4, 6, 8, 10, 12]
    assert all(r.c == 2 for r in folds.groupBy("fold").count().withColumnRenamed("count", "c").collect())


def test_error_metrics(spark):
    df = spark.createDataFrame([("a", 100.0, 110.0), ("a", 200.0, 180.0)], "k string, y double, yhat double")
    m = error_metrics(df, ["k"]).first()
    assert abs(m.mape - 0.1) < 1e-12 and abs(m.rmse - 15.811388300841896) < 1e-9 and abs(m.wape - 30 / 300) < 1e-12


def test_resample_sum_reads_its_rows_once(spark):
    df = T.resample_sum(series_1_to_14(spark), ["k"], "month", "volume")
    assert df._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1


def test_quotes_are_dealt_out_before_they_are_grouped(spark):
    quotes = spark.createDataFrame([("S", 2.0, "2024-01-01 18:00:00-03:00"), ("S", 1.0, "2024-01-01 09:00:00-03:00")],
                                   "series string, close double, quoted_at string")
    daily = scan_quote_series(quotes)
    tree = daily._jdf.queryExecution().executedPlan().toString()
    assert tree.count("Exchange") == 1 and "Aggregate" not in tree.split("Exchange")[1]
    assert [tuple(r) for r in daily.collect()] == [("S", dt.date(2024, 1, 1), 1.0)]
