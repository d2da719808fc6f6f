"""Trends that bend, and how far forecasts were off before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions import month_from_index
from berthline.operators.forecast import fit_seasonal_trend, with_time_index

SHORTEST_STRETCH = 12
PENALTY = 3.0


def without_season(series: DataFrame, keys, min_months: int = 24) -> DataFrame:
    """``keys, t, a``: monthly values less what is usual for their calendar
    month, with the common trend kept. Shorter series are left out."""
    rows = with_time_index(series)
    params, season = fit_seasonal_trend(rows, keys, min_seasonal=min_months)
    return (rows.join(season, [*keys, "m"]).join(params.where(F.col("n") >= min_months).select(*keys, "b"), list(keys))
            .select(*keys, "t", (F.col("y") - F.col("ym") + F.col("b") * F.col("tm")).alias("a")))


def best_stretches(a: np.ndarray, shortest: int = SHORTEST_STRETCH, penalty: float = PENALTY) -> list[tuple[int, int, float, float]]:
    """Split a series into stretches, each with its own line, at the least total
    of squared errors and a price per stretch: ``(first, last, slope, level)``.

    Running sums give the squared error of any stretch at once. The price grows
    with the series' own noise, taken from how far each month is from the line
    between its neighbours. Of equal totals the fewest stretches win."""
    n, t = len(a), np.arange(len(a)) - (len(a) - 1) / 2
    y = a - a.mean()
    price = penalty * np.log(n) * np.mean((y[:-2] - 2 * y[1:-1] + y[2:]) ** 2) / 6
    sums = np.vstack([np.zeros(5), np.cumsum(np.stack([t, y, t * t, t * y, y * y], axis=1), axis=0)])

    def line(first: np.ndarray, end: int):
        count = end - first
        st, sy, stt, sty, syy = (sums[end] - sums[first]).T
        slope = (sty - st * sy / count) / (stt - st * st / count)
        return np.maximum(syy - sy * sy / count - slope * (sty - st * sy / count), 0), slope, sy / count - slope * st / count

    equal = 1e-9 * (y @ y)
    best, pieces, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(0, end - shortest + 1)
        total = best[first] + line(first, end)[0] + price
        close = first[total <= total.min() + equal]
        begin[end] = close[pieces[close].argmin()]
        best[end], pieces[end] = total[begin[end]], pieces[begin[end]] + 1
    found, end = [], n
    while end:
        first = int(begin[end])
        _, (slope,), (base,) = line(np.array([first]), end)
        found.append((first, end - 1, float(slope), float(base + slope * t[end - 1] + a.mean())))
        end = first
    return found[::-1]


def trend_stretches(series: DataFrame, keys) -> DataFrame:
    """The stretches of each gap-free monthly series (``keys, month, y``). A
    group holds one series, one number per month."""
    keys = list(keys)
    rows = without_season(series, keys)
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("t")
        start, head = int(group["t"].iloc[0]), [group[k].iloc[0] for k in keys]
        return pd.DataFrame([(*head, i, start + first, start + last, slope, level)
                             for i, (first, last, slope, level) in enumerate(best_stretches(group["a"].to_numpy()), 1)])
    found = rows.groupBy(*keys).applyInPandas(split, f"{schema}, stretch int, first_t long, last_t long, slope double, level double")
    return found.select(*keys, "stretch", month_from_index("first_t").alias("first_month"), month_from_index("last_t").alias("last_month"),
                        "slope", "level")


def past_errors(series: DataFrame, keys, horizon: int = 6, first_origin: int = 24) -> DataFrame:
    """``keys, step, month, error`` of the seasonal-trend forecast made at every month
    from the ``first_origin``-th on, for up to ``horizon`` (at most 12) months.

    Nothing is fitted again and again. The common slope after each month comes
    from running sums, to which a month adds what it changes in its own
    calendar month. The calendar month's means that a forecast used are those
    of the same month a year before it."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("t")
    rows = with_time_index(series).withColumn("position", F.row_number().over(order))
    rows = rows.withColumn("x", F.col("position").cast("double"))
    so_far = Window.partitionBy(*keys, "m").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, x, y = F.count("y").over(so_far), F.sum("x").over(so_far), F.sum("y").over(so_far)
    rows = rows.withColumns({"ym": y / n, "xm": x / n, "sxy": F.sum(F.col("x") * F.col("y")).over(so_far) - x * y / n,
                             "sxx": F.sum(F.col("x") * F.col("x")).over(so_far) - x * x / n})
    before = Window.partitionBy(*keys, "m").orderBy("t")
    change = lambda c: F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0.0))
    rows = rows.withColumns({"dxy": change("sxy"), "dxx": change("sxx")})
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("b", F.coalesce(F.try_divide(F.sum("dxy").over(running), F.sum("dxx").over(running)), F.lit(0.0)))
    known = lambda c: F.lag(c, 12).over(order)
    made = [F.when(F.col("position") - step >= first_origin, F.struct(
        F.lit(step).alias("step"), (F.col("y") - known("ym") - F.lag("b", step).over(order) * (F.col("x") - known("xm"))).alias("error")))
        for step in range(1, horizon + 1)]
    return (rows.select(*keys, "month", F.array(*made).alias("made")).select(*keys, "month", F.explode("made").alias("e"))
            .where("e IS NOT NULL").select(*keys, "e.step", "month", "e.error"))
