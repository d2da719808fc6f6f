"""Feed series and monthly panels: rates, quotes, climate index, rainfall,
gap-free ledger series, driver alignment, features, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berthline.functions import calendar_features, cyclical_month, month_start
from berthline.operators.conform import dated_ledger
from berthline.operators.timeseries import (
    backward_fill, chronological_split as split_series, complete_calendar, expanding_folds,
    forward_fill, lag_features, positions, resample_mean, resample_sum, rolling_mean_features,
    series_coverage as coverage,
)
from berthline.session import new_run_dir
from berthline.sources.feeds import (
    climate_index, daily_sum, rain_readings, require_rows, scan_json_series, scan_quote_series,
    usable_json_arrays,
)
from berthline.sources.sinks import write_csv
from berthline.sources.tables import read_table

FREIGHT_SERIES = "FREIGHT-00000"
FX_SERIES = "10000"


def exchange_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed daily rate per series code and date from the feed responses;
    fails when no response is usable or a date is not dd/MM/yyyy."""
    payloads = read_table(spark, base_dir, "rate_payloads")
    require_rows(usable_json_arrays(payloads), "exchange-rate response")
    return scan_json_series(payloads)


def freight_quote_series(spark: SparkSession, base_dir: str, start: str = "2020-01-01") -> DataFrame:
    """One local-day close per quote series from ``start`` on."""
    return scan_quote_series(read_table(spark, base_dir, "quote_ticks"), start)


def climate_index_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The climate index text as a monthly anomaly series."""
    return climate_index(read_table(spark, base_dir, "climate_lines"))


def port_rainfall_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rainfall totals per station from chunked hourly responses."""
    responses = read_table(spark, base_dir, "rain_responses")
    require_rows(usable_json_arrays(responses), "rainfall response")
    return daily_sum(rain_readings(responses))


def _block_index(d, start):
    """Index of the one-month block (counted from ``start``) holding date ``d``."""
    guess = F.floor(F.months_between(d, start)).cast("int")
    return (F.when(F.add_months(start, guess + 1) <= d, guess + 1)
            .when(F.add_months(start, guess) > d, guess - 1).otherwise(guess))


def rain_missing_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the monthly request blocks still lacking a usable response.

    A usable response is matched to its block by the block's index (an
    equi-join), never by comparing it with every block of the station."""
    from berthline.functions import date_chunks
    responses = read_table(spark, base_dir, "rain_responses")
    span = responses.groupBy("station").agg(F.min("requested_from").alias("start"),
                                           F.max("requested_to").alias("end"))
    blocks = (span.select("station", "start", F.posexplode(date_chunks("start", "end")).alias("i", "b"))
              .select("station", "i", "b.block_from", "b.block_to"))
    covered = (usable_json_arrays(responses).join(span, "station")
               .where(F.col("requested_from").between(F.col("start"), F.col("end")))
               .select("station", _block_index(F.col("requested_from"), F.col("start")).alias("i"))
               .distinct())
    return blocks.join(covered, ["station", "i"], "left_anti").select("station", "block_from", "block_to")


def rainfall_monthly_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rainfall per station on a gap-free calendar (0 when empty)."""
    readings = rain_readings(read_table(spark, base_dir, "rain_responses")).where(F.col("day").isNotNull())
    out = resample_sum(readings, ["station"], "day", "rain", count_as="readings")
    return out.select("station", "month", F.col("rain").alias("rain_mm"),
                      F.col("readings").cast("long"))


def ledger_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free monthly volume per (port, product), empty months as 0."""
    led = dated_ledger(read_table(spark, base_dir, "ledger_entries"))
    out = resample_sum(led, ["port", "product"], "period_date", "volume", count_as="rows")
    return out.select("port", "product", "month", "volume", F.col("rows").cast("long"))


def driver_monthly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean close per quote series on a complete calendar."""
    daily = scan_quote_series(read_table(spark, base_dir, "quote_ticks"), start=None)
    out = resample_mean(daily, ["series"], "quote_day", ["close"], count_as="days")
    return out.select("series", "month", F.col("close").alias("mean_close"), F.col("days").cast("long"))


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much monthly history each (port, product) series has."""
    led = dated_ledger(read_table(spark, base_dir, "ledger_entries"))
    return coverage(led, ["port", "product"], "month")


def monthly_drivers(spark: SparkSession, base_dir: str, freight_series: str = FREIGHT_SERIES,
                    fx_series: str = FX_SERIES) -> DataFrame:
    """Monthly freight, exchange-rate and climate drivers, one row per month
    that has any of them. The table is bounded by the calendar, not by the
    data volume."""
    freight = (scan_quote_series(read_table(spark, base_dir, "quote_ticks"), start=None)
               .where(F.col("series") == freight_series)
               .groupBy(month_start("quote_day").alias("month")).agg(F.avg("close").alias("freight")))
    payloads = read_table(spark, base_dir, "rate_payloads")
    fx = (scan_json_series(payloads).where(F.col("series_code") == fx_series)
          .groupBy(month_start("rate_date").alias("month")).agg(F.avg("rate").alias("fx")))
    oni = climate_index(read_table(spark, base_dir, "climate_lines")).select("month", F.col("anom").alias("oni"))
    return freight.join(fx, "month", "full").join(oni, "month", "full")


def driver_panel(spark: SparkSession, base_dir: str, keys=("product",), fill_backward: bool = True) -> DataFrame:
    """Monthly volume per series aligned with the drivers on the ledger's
    calendar; driver gaps filled forward, then backward."""
    keys = list(keys)
    led = dated_ledger(read_table(spark, base_dir, "ledger_entries"), key_columns=keys)
    vol = resample_sum(led, keys, "period_date", "volume")
    panel = vol.join(monthly_drivers(spark, base_dir), "month", "left")
    drivers = ["freight", "fx", "oni"]
    panel = forward_fill(panel, keys, "month", drivers)
    if fill_backward:
        panel = backward_fill(panel, keys, "month", drivers)
    return panel.select(*keys, "month", "volume", *drivers)


def driver_panel_alignment(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The aligned (product, month) panel, also written as a headed CSV."""
    panel = driver_panel(spark, base_dir)
    write_csv(panel, f"{output_dir or new_run_dir(spark, 'driver_panel')}/panel_csv")
    return panel


def seasonal_profile_of(series: DataFrame, keys, value: str = "volume") -> DataFrame:
    """Mean per calendar month, the interpolated median of those means and
    the high-season flag (mean at or above the median)."""
    keys = list(keys)
    means = series.groupBy(*keys, F.month("month").alias("month_num")).agg(F.avg(value).alias("month_mean"))
    med = means.groupBy(*keys).agg(F.median("month_mean").alias("median"))
    return (means.join(med, keys)
            .withColumn("high_season", F.col("month_mean") >= F.col("median")))


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: monthly means by calendar month, their median, high season."""
    led = dated_ledger(read_table(spark, base_dir, "ledger_entries"), key_columns=["product"])
    series = resample_sum(led, ["product"], "period_date", "volume")
    return seasonal_profile_of(series, ["product"]).select(
        "product", F.col("month_num").cast("int"), "month_mean", "median", "high_season")


FEATURE_BASE = ["volume", "fx", "freight", "oni"]


def feature_matrix(panel: DataFrame, keys, target: str = "volume", drivers=("fx", "freight", "oni"),
                   lags=(1, 2, 12), windows=(3, 6, 12)) -> DataFrame:
    """Lags, rolling means of earlier rows, calendar terms and the
    high-season flag; rows with any null drop."""
    keys = list(keys)
    cols = [target] + list(drivers)
    f = lag_features(panel, keys, "month", cols, lags)
    f = rolling_mean_features(f, keys, "month", cols, windows)
    f = f.withColumns(calendar_features("month")).withColumns(cyclical_month("month"))
    prof = seasonal_profile_of(panel, keys, target).select(*keys, "month_num", "high_season")
    f = (f.join(prof, keys + ["month_num"], "left")
         .withColumn("high_season", F.col("high_season").cast("int")))
    return f.na.drop(how="any")


def ledger_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready features of each product's aligned monthly panel."""
    f = feature_matrix(driver_panel(spark, base_dir), ["product"])
    cols = (["product", "month"] + FEATURE_BASE
            + [f"{c}_lag_{n}" for c in FEATURE_BASE for n in (1, 2, 12)]
            + [f"{c}_mean_{n}" for c in FEATURE_BASE for n in (3, 6, 12)]
            + ["year", "month_num", "quarter", "month_sin", "month_cos", "high_season"])
    return f.select(*cols)


def port_product_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free monthly volume per normalised (port, product) with positions."""
    led = dated_ledger(read_table(spark, base_dir, "ledger_entries"))
    return resample_sum(led, ["port", "product"], "period_date", "volume")


def chronological_split(spark: SparkSession, base_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Earlier 'train' and later 'test' part of each (port, product) series."""
    s = split_series(port_product_series(spark, base_dir), ["port", "product"], "month", train_fraction)
    return s.select("port", "product", "month", F.col("position").cast("int"), "volume", "part")


def expanding_window_folds(spark: SparkSession, base_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window cross-validation folds of each (port, product) series."""
    f = expanding_folds(port_product_series(spark, base_dir), ["port", "product"], "month", n_splits)
    return f.select("port", "product", F.col("fold").cast("int"), "month", "role")




# ------------------------------------------------------------ reference SQL
from berthline.plans.sql_parts import LEDGER, PLAIN, key

_QUOTES = """
q AS (SELECT DISTINCT series, close, try_strptime(substr(trim(quoted_at), 1, 19), '%Y-%m-%d %H:%M:%S') AS local_at
      FROM quote_ticks),
daily AS (SELECT series, CAST(local_at AS DATE) AS quote_day, arg_min(close, local_at) AS close
          FROM (SELECT *, row_number() OVER (PARTITION BY series, CAST(local_at AS DATE) ORDER BY local_at) AS rn
                FROM q WHERE local_at IS NOT NULL) WHERE rn = 1 GROUP BY ALL)"""

FREIGHT_QUOTE_SERIES_SQL = f"""WITH {_QUOTES}
SELECT series, quote_day, close FROM daily WHERE quote_day >= DATE '2020-01-01'
"""

DRIVER_MONTHLY_MEANS_SQL = f"""WITH {_QUOTES},
m AS (SELECT series, CAST(date_trunc('month', quote_day) AS DATE) AS month, avg(close) AS mean_close,
        count(close) AS days FROM daily WHERE close IS NOT NULL GROUP BY ALL),
b AS (SELECT series, min(month) AS lo, max(month) AS hi FROM m GROUP BY series),
cal AS (SELECT series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.series, cal.month, m.mean_close, COALESCE(m.days, 0) AS days
FROM cal LEFT JOIN m USING (series, month)
"""

CLIMATE_INDEX_SERIES_SQL = """
WITH f AS (SELECT line_no, string_split_regex(trim(line, ' \t'), '\\s+') AS a FROM climate_lines),
d AS (SELECT line_no, a[1] AS season, TRY_CAST(a[2] AS INTEGER) AS yr, TRY_CAST(a[3] AS DOUBLE) AS total,
        TRY_CAST(a[4] AS DOUBLE) AS anom
      FROM f WHERE len(a) = 4 AND regexp_full_match(a[2], '[0-9]+')
        AND regexp_full_match(a[3], '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(a[4], '[+-]?[0-9]+(\\.[0-9]+)?')),
s AS (SELECT * FROM (VALUES ('DJF', 1), ('JFM', 2), ('FMA', 3), ('MAM', 4), ('AMJ', 5), ('MJJ', 6), ('JJA', 7),
        ('JAS', 8), ('ASO', 9), ('SON', 10), ('OND', 11), ('NDJ', 12)) AS t(code, m))
SELECT make_date(yr, m, 1) AS month, season, total, anom
FROM d JOIN s ON s.code = upper(d.season)
QUALIFY row_number() OVER (PARTITION BY make_date(yr, m, 1) ORDER BY line_no) = 1
"""

_SERIES = f"""WITH {LEDGER},
lk AS (SELECT {key("port")} AS port, {key("product")} AS product, month, vol FROM ledger_v
       WHERE period_date IS NOT NULL AND {key("port")} IS NOT NULL AND {key("product")} IS NOT NULL),
sums AS (SELECT port, product, month, sum(vol) AS volume, count(*) AS rows FROM lk GROUP BY ALL),
b AS (SELECT port, product, min(month) AS lo, max(month) AS hi FROM sums GROUP BY ALL),
cal AS (SELECT port, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
series AS (SELECT cal.port, cal.product, cal.month, COALESCE(s.volume, 0.0) AS volume, COALESCE(s.rows, 0) AS rows,
             row_number() OVER (PARTITION BY cal.port, cal.product ORDER BY cal.month) AS position,
             count(*) OVER (PARTITION BY cal.port, cal.product) AS n
           FROM cal LEFT JOIN sums s USING (port, product, month))"""

LEDGER_MONTHLY_SERIES_SQL = _SERIES + """
SELECT port, product, month, volume, rows FROM series
"""

SERIES_COVERAGE_SQL = _SERIES + """
SELECT port, product, count(DISTINCT month) AS months, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) >= 2 AS can_fit FROM lk GROUP BY ALL
"""

CHRONOLOGICAL_SPLIT_SQL = _SERIES + """
SELECT port, product, month, CAST(position AS INTEGER) AS position, volume,
  CASE WHEN position <= floor(CAST(n AS DOUBLE) * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS part
FROM series
"""

EXPANDING_WINDOW_FOLDS_SQL = _SERIES + """,
f AS (SELECT s.*, fold, n // 6 AS size FROM series s, range(0, 5) t(fold) WHERE n > 5)
SELECT port, product, CAST(fold AS INTEGER) AS fold, month,
  CASE WHEN position - 1 < n - (5 - fold) * size THEN 'train' ELSE 'test' END AS role
FROM f WHERE position - 1 < n - (5 - fold) * size + size
"""

SEASONAL_PROFILE_SQL = f"""WITH {LEDGER},
lk AS (SELECT {key("product")} AS product, month, vol FROM ledger_v
       WHERE period_date IS NOT NULL AND {key("product")} IS NOT NULL),
sums AS (SELECT product, month, sum(vol) AS volume FROM lk GROUP BY ALL),
b AS (SELECT product, min(month) AS lo, max(month) AS hi FROM sums GROUP BY ALL),
cal AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
s AS (SELECT cal.product, cal.month, COALESCE(sums.volume, 0.0) AS volume FROM cal LEFT JOIN sums USING (product, month)),
mm AS (SELECT product, CAST(month(month) AS INTEGER) AS month_num, avg(volume) AS month_mean FROM s GROUP BY ALL),
med AS (SELECT product, quantile_cont(month_mean, 0.5) AS median FROM mm GROUP BY product)
SELECT product, month_num, month_mean, median, month_mean >= median AS high_season FROM mm JOIN med USING (product)
"""

_RATES = f"""
usable AS (SELECT * FROM rate_payloads WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
           AND json_array_length(body) > 0),
el AS (SELECT series_code, unnest(from_json(body, '[{{"data": "VARCHAR", "valor": "VARCHAR"}}]')) AS e FROM usable),
rates AS (SELECT series_code, CAST(strptime(e.data, '%d/%m/%Y') AS DATE) AS rate_date,
            max(CASE WHEN regexp_full_match(trim(e.valor), {PLAIN}) THEN CAST(trim(e.valor) AS DOUBLE) END) AS rate
          FROM el GROUP BY ALL)"""

EXCHANGE_RATE_SERIES_SQL = f"""WITH {_RATES}
SELECT series_code, rate_date, rate FROM rates
"""

_RAIN = f"""
usable AS (SELECT * FROM rain_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
           AND json_array_length(body) > 0),
el AS (SELECT station, unnest(from_json(body, '[{{"DT_MEDICAO": "VARCHAR", "HR_MEDICAO": "VARCHAR", "CHUVA": "VARCHAR"}}]'))
         AS e FROM usable),
r AS (SELECT station, CAST(try_strptime(trim(e.DT_MEDICAO), '%Y-%m-%d') AS DATE) AS day,
        COALESCE(CASE WHEN regexp_full_match(trim(e.CHUVA), {PLAIN}) THEN CAST(trim(e.CHUVA) AS DOUBLE) END, 0.0) AS rain
      FROM el)"""

PORT_RAINFALL_DAILY_SQL = f"""WITH {_RAIN}
SELECT station, day, sum(rain) AS rain_mm, count(*) AS readings FROM r WHERE day IS NOT NULL GROUP BY ALL
"""

RAINFALL_MONTHLY_BY_STATION_SQL = f"""WITH {_RAIN},
m AS (SELECT station, CAST(date_trunc('month', day) AS DATE) AS month, sum(rain) AS rain_mm, count(*) AS readings
      FROM r WHERE day IS NOT NULL GROUP BY ALL),
b AS (SELECT station, min(month) AS lo, max(month) AS hi FROM m GROUP BY station),
cal AS (SELECT station, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.station, cal.month, COALESCE(m.rain_mm, 0.0) AS rain_mm, COALESCE(m.readings, 0) AS readings
FROM cal LEFT JOIN m USING (station, month)
"""

RAIN_MISSING_BLOCKS_SQL = """
WITH span AS (SELECT station, min(requested_from) AS s, max(requested_to) AS e FROM rain_responses GROUP BY station),
blocks AS (SELECT station, CAST(s + to_months(i) AS DATE) AS block_from,
             CAST(least(s + to_months(i + 1) - INTERVAL 1 DAY, e) AS DATE) AS block_to
           FROM span, range(0, 1200) t(i) WHERE s + to_months(i) <= e),
usable AS (SELECT * FROM rain_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
           AND json_array_length(body) > 0)
SELECT b.station, b.block_from, b.block_to FROM blocks b
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.station = b.station
                  AND u.requested_from BETWEEN b.block_from AND b.block_to)
"""

_PANEL = f"""WITH {LEDGER},
lk AS (SELECT {key("product")} AS product, month, vol FROM ledger_v
       WHERE period_date IS NOT NULL AND {key("product")} IS NOT NULL),
sums AS (SELECT product, month, sum(vol) AS volume FROM lk GROUP BY ALL),
b AS (SELECT product, min(month) AS lo, max(month) AS hi FROM sums GROUP BY ALL),
cal AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
vol AS (SELECT cal.product, cal.month, COALESCE(sums.volume, 0.0) AS volume FROM cal LEFT JOIN sums USING (product, month)),
q AS (SELECT DISTINCT series, close, try_strptime(substr(trim(quoted_at), 1, 19), '%Y-%m-%d %H:%M:%S') AS local_at
      FROM quote_ticks WHERE series = 'FREIGHT-00000'),
qd AS (SELECT CAST(local_at AS DATE) AS d, close FROM q WHERE local_at IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY CAST(local_at AS DATE) ORDER BY local_at) = 1),
freight AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, avg(close) AS freight FROM qd GROUP BY 1),
usable AS (SELECT * FROM rate_payloads WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
           AND json_array_length(body) > 0 AND series_code = '10000'),
el AS (SELECT unnest(from_json(body, '[{{"data": "VARCHAR", "valor": "VARCHAR"}}]')) AS e FROM usable),
rates AS (SELECT CAST(strptime(e.data, '%d/%m/%Y') AS DATE) AS d,
            max(CASE WHEN regexp_full_match(trim(e.valor), {PLAIN}) THEN CAST(trim(e.valor) AS DOUBLE) END) AS rate
          FROM el GROUP BY 1),
fx AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, avg(rate) AS fx FROM rates GROUP BY 1),
oni AS (SELECT month, anom AS oni FROM ({CLIMATE_INDEX_SERIES_SQL}) c),
raw AS (SELECT v.product, v.month, v.volume, f.freight, x.fx, o.oni
        FROM vol v LEFT JOIN freight f USING (month) LEFT JOIN fx x USING (month) LEFT JOIN oni o USING (month)),
ff AS (SELECT product, month, volume,
         last_value(freight IGNORE NULLS) OVER w AS freight, last_value(fx IGNORE NULLS) OVER w AS fx,
         last_value(oni IGNORE NULLS) OVER w AS oni
       FROM raw WINDOW w AS (PARTITION BY product ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
panel AS (SELECT product, month, volume,
         first_value(freight IGNORE NULLS) OVER w AS freight, first_value(fx IGNORE NULLS) OVER w AS fx,
         first_value(oni IGNORE NULLS) OVER w AS oni
       FROM ff WINDOW w AS (PARTITION BY product ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""

DRIVER_PANEL_ALIGNMENT_SQL = _PANEL + """
SELECT product, month, volume, freight, fx, oni FROM panel
"""


def _feature_sql() -> str:
    lags, means = [], []
    for c in ("volume", "fx", "freight", "oni"):
        for n in (1, 2, 12):
            lags.append(f"lag({c}, {n}) OVER w AS {c}_lag_{n}")
        for n in (3, 6, 12):
            means.append(f"CASE WHEN count({c}) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
                         f"THEN avg({c}) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS {c}_mean_{n}")
    cols = ", ".join(["product", "month"] + FEATURE_BASE + [f"{c}_lag_{n}" for c in FEATURE_BASE for n in (1, 2, 12)]
                     + [f"{c}_mean_{n}" for c in FEATURE_BASE for n in (3, 6, 12)]
                     + ["year", "month_num", "quarter", "month_sin", "month_cos", "high_season"])
    return _PANEL + f""",
mm AS (SELECT product, month(month) AS mn, avg(volume) AS mean_v FROM panel GROUP BY ALL),
med AS (SELECT product, quantile_cont(mean_v, 0.5) AS median FROM mm GROUP BY product),
f AS (SELECT p.*, {", ".join(lags)}, {", ".join(means)},
        CAST(year(p.month) AS INTEGER) AS year, CAST(month(p.month) AS INTEGER) AS month_num,
        CAST(quarter(p.month) AS INTEGER) AS quarter, sin(2 * pi() * month(p.month) / 12) AS month_sin,
        cos(2 * pi() * month(p.month) / 12) AS month_cos,
        CASE WHEN mm.mean_v >= med.median THEN 1 ELSE 0 END AS high_season
      FROM panel p JOIN mm ON mm.product = p.product AND mm.mn = month(p.month) JOIN med ON med.product = p.product
      WINDOW w AS (PARTITION BY p.product ORDER BY p.month))
SELECT {cols} FROM f WHERE COLUMNS(*) IS NOT NULL
"""


LEDGER_FEATURE_MATRIX_SQL = _feature_sql()
