"""Bends are found where they were planted, and bounds hold as often as they say."""

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from berthline.operators.trends import PENALTY, best_stretches, past_errors, trend_stretches


def squared_error(a):
    t = np.arange(len(a))
    return ((a - np.polyval(np.polyfit(t, a, 1), t)) ** 2).sum()


def test_stretches_are_the_cheapest_of_all_splits():
    rng = np.random.default_rng(5)
    for bend in (0, 15, 22):
        a = np.where(np.arange(40) < bend, 10.0, 10.0 + 4.0 * (np.arange(40) - bend)) + rng.normal(0, 3, 40)
        price = PENALTY * np.log(40) * np.mean(np.diff(a, 2) ** 2) / 6
        cuts = [(0, *c, 40) for k in range(3) for c in combinations(range(1, 40), k)]
        costs = {c: sum(squared_error(a[i:j]) + price for i, j in zip(c, c[1:])) for c in cuts if min(np.diff(c)) >= 12}
        assert tuple(first for first, *_ in best_stretches(a)) == min(costs, key=costs.get)[:-1]
    assert len(best_stretches(np.zeros(60))) == len(best_stretches(np.arange(60.0))) == 1


def monthly(spark, values):
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(max(map(len, values.values())))]
    return spark.createDataFrame([(k, m, float(v)) for k, ys in values.items() for m, v in zip(months, ys)], "name string, month date, y double")


def test_a_planted_bend_is_found_within_a_month(spark):
    t = np.arange(72)
    season = 50 * np.sin(t * np.pi / 6)
    noise = np.random.default_rng(2).normal(0, 5, 72)
    got = trend_stretches(monthly(spark, {"bent": 500 + season + noise + np.where(t < 36, 0, 20.0 * (t - 36)), "short": range(23)}), ["name"]).collect()
    got.sort(key=lambda r: r.stretch)
    assert [r.name for r in got] == ["bent", "bent"] and got[0].first_month == dt.date(2018, 1, 1) and got[1].last_month == dt.date(2023, 12, 1)
    assert abs((got[1].first_month - dt.date(2021, 1, 1)).days) <= 31 and got[1].slope - got[0].slope > 15


def test_bounds_from_past_errors_hold(spark):
    rng = np.random.default_rng(4)
    series = {f"s{i}": 100 + 10 * np.sin(np.arange(84) * np.pi / 6) + rng.normal(0, 5, 84) for i in range(100)}
    errors = past_errors(monthly(spark, series), ["name"])
    earlier = errors.where("month < '2023-01-01'").groupBy("name", "step").agg(F.percentile("error", F.lit(0.1)).alias("low"), F.percentile("error", F.lit(0.9)).alias("high"))
    held = errors.where("month >= '2023-01-01'").join(earlier, ["name", "step"]).agg(F.avg(F.col("error").between(F.col("low"), F.col("high")).cast("int"))).first()[0]
    assert 0.75 <= held <= 0.85
