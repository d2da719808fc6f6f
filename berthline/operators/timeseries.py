"""Calendars, resampling, fills, lags, rolling means, splits and folds.

Every window is partitioned by the series keys and ordered by the period, so
series are processed in parallel and no window runs over all rows. Offsets
count rows, so inputs are first made gap-free with :func:`resample_sum` or
:func:`complete_calendar`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions import month_start

_UNIT = {"day": "1 day", "week": "1 week", "month": "1 month", "quarter": "3 months",
         "year": "1 year"}


def period_start(c, freq: str = "month") -> Column:
    """Label a date by the first day of its period (day, week, month, quarter, year)."""
    d = F.to_date(c if isinstance(c, Column) else F.col(c))
    if freq == "day":
        return d
    if freq == "week":  # Monday of the week, without going through a zoned timestamp
        return F.date_sub(d, F.weekday(d))
    return F.trunc(d, freq)


def complete_calendar(df: DataFrame, keys, period: str = "period", freq: str = "month") -> DataFrame:
    """Every period from each series' first to its last period, as
    ``keys + [period]``. ``sequence`` runs per series, inside one task."""
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    step = F.expr(f"INTERVAL {_UNIT[freq]}")
    return bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias(period))


def resample_sum(df: DataFrame, keys, date: str, value: str, freq: str = "month",
                 period: str = "month", count_as: str | None = None) -> DataFrame:
    """Sum per period from each series' first to last period; empty periods
    are 0 (and count 0 when ``count_as`` names a row-count column). Each sum
    brings the empty periods up to the next one, so ``df`` is read once."""
    keys = list(keys)
    aggs = [F.sum(value).alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    sums = df.groupBy(*keys, period_start(date, freq).alias("_from")).agg(*aggs).where(F.col("_from").isNotNull())
    fill = {value: 0.0}
    if count_as:
        fill[count_as] = 0
    until = F.coalesce(F.lead("_from").over(series_window(keys, "_from")), "_from")
    periods = F.sequence("_from", "_until", F.expr(f"INTERVAL {_UNIT[freq]}"))
    rows = sums.withColumn("_until", until).withColumn(period, F.explode(periods))
    own = F.col(period) == F.col("_from")
    return (rows.where(own | (F.col(period) < F.col("_until")))
            .select(*keys, period, *[F.when(own, F.col(c)).alias(c) for c in fill]).na.fill(fill))


def monthly_sum_sparse(df: DataFrame, keys, date: str, value: str, period: str = "month") -> DataFrame:
    """Monthly sums; months with no rows are absent."""
    return df.groupBy(*keys, month_start(date).alias(period)).agg(F.sum(value).alias(value))


def resample_mean(df: DataFrame, keys, date: str, cols, freq: str = "month", period: str = "month",
                  count_as: str | None = None) -> DataFrame:
    """Means per period over non-null values on a gap-free calendar from the
    first to the last period holding a value; empty periods are null."""
    keys, cols = list(keys), list(cols)
    have = F.lit(False)
    for c in cols:
        have = have | F.col(c).isNotNull()
    aggs = [F.avg(c).alias(c) for c in cols]
    if count_as:
        aggs.append(F.count(cols[0]).alias(count_as))
    means = df.where(have).groupBy(*keys, period_start(date, freq).alias(period)).agg(*aggs)
    cal = complete_calendar(means, keys, period, freq)
    out = cal.join(means, on=keys + [period], how="left")
    return out.na.fill({count_as: 0}) if count_as else out


def series_window(keys, order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill(df: DataFrame, keys, order: str, cols) -> DataFrame:
    """Carry the last non-null value forward, without limit."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, keys, order: str, cols) -> DataFrame:
    """Fill from the next non-null value. Runs as a forward fill in descending
    order, which avoids an unbounded-following frame."""
    w = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def lag_features(df: DataFrame, keys, order: str, cols, lags=(1, 2, 12)) -> DataFrame:
    """``{col}_lag_{n}``: the value ``n`` rows earlier in the series."""
    w = series_window(keys, order)
    return df.withColumns({f"{c}_lag_{n}": F.lag(c, n).over(w) for c in cols for n in lags})


def rolling_mean_features(df: DataFrame, keys, order: str, cols, windows=(3, 6, 12),
                          name: str = "{col}_mean_{n}") -> DataFrame:
    """Mean of the ``n`` rows before the current one (never the current or a
    later row); null unless all ``n`` values are present."""
    out = {}
    for n in windows:
        f = series_window(keys, order).rowsBetween(-n, -1)
        for c in cols:
            out[name.format(col=c, n=n)] = F.when(F.count(c).over(f) == n, F.avg(c).over(f))
    return df.withColumns(out)


def positions(df: DataFrame, keys, order: str) -> DataFrame:
    """1-based ``position`` and series length ``n_rows``."""
    w = series_window(keys, order)
    return (df.withColumn("position", F.row_number().over(w))
            .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def chronological_split(df: DataFrame, keys, order: str, train_fraction: float = 0.8) -> DataFrame:
    """Positions 1..floor(n * fraction) are 'train', the rest 'test' (the
    fraction is a double, as in floating-point multiplication)."""
    p = positions(df, keys, order)
    cut = F.floor(F.col("n_rows").cast("double") * F.lit(float(train_fraction)))
    return p.withColumn("part", F.when(F.col("position") <= cut, "train").otherwise("test"))


def expanding_folds(df: DataFrame, keys, order: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds: with ``size = n div (k + 1)``, fold i tests the
    ``size`` rows from 0-based position ``n - (k - i) * size`` and trains on
    every earlier row. Series with ``n <= k`` get no folds. Each row appears
    at most once per fold, so the output is at most ``k`` times the input."""
    k = n_splits
    p = positions(df, keys, order).where(F.col("n_rows") > k)
    size = F.floor(F.col("n_rows") / (k + 1)).cast("int")
    p = p.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("n_rows") - (F.lit(k) - F.col("fold")) * size  # 0-based
    pos0 = F.col("position") - 1
    role = F.when(pos0 < start, "train").when(pos0 < start + size, "test")
    return p.withColumn("role", role).where(F.col("role").isNotNull())


def horizon_index(df: DataFrame, keys, order: str) -> DataFrame:
    """Number forecast rows from 1 per series."""
    return df.withColumn("step", F.row_number().over(series_window(keys, order)))


def tail_rows(df: DataFrame, keys, order: str, n: int = 1) -> DataFrame:
    """The last ``n`` rows of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def series_coverage(df: DataFrame, keys, period: str = "month", min_periods: int = 2) -> DataFrame:
    """Distinct periods, first and last period and whether a series can be fitted."""
    return (df.groupBy(*keys).agg(F.count_distinct(period).alias("months"),
                                  F.min(period).alias("first_month"), F.max(period).alias("last_month"))
            .withColumn("can_fit", F.col("months") >= min_periods))
