"""Market and weather feeds landed as raw responses or text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthline.functions.text import strip_spaces

from berthline.functions import local_wall_clock, plain_decimal, season_to_month


def usable_json_arrays(responses: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Responses whose status is 200 and whose body is a JSON array with at
    least one element. ``json_array_length`` is null for invalid or truncated
    JSON and for a lone object, which ``from_json`` would otherwise wrap in an
    array."""
    return responses.where((F.col(status) == 200) & (F.json_array_length(body) > 0))


def explode_json_array(responses: DataFrame, element_schema: str, body: str = "body",
                       keep=()) -> DataFrame:
    """One row per array element, with the response columns in ``keep``."""
    arr = F.from_json(F.col(body), f"array<{element_schema}>")
    return responses.select(*keep, F.explode(arr).alias("e")).select(*keep, "e.*")


def require_rows(df: DataFrame, what: str) -> None:
    """Fail the run when ``df`` is empty (one row is enough to know)."""
    if not df.take(1):
        raise ValueError(f"no usable {what}")


def strict_dmy(c: Column, what: str = "date") -> Column:
    """``dd/MM/yyyy`` or an error naming the offending value."""
    parsed = F.try_to_date(c, "dd/MM/yyyy")
    return F.when(parsed.isNull() & c.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"not a dd/MM/yyyy {what}: "), c))
                  ).otherwise(parsed)


def scan_json_series(payloads: DataFrame, date_field: str = "data", value_field: str = "valor",
                     key: str = "series_code") -> DataFrame:
    """Typed ``(key, rate_date, rate)`` rows from usable payloads; overlapping
    windows repeat a date with the same value, so each date counts once."""
    usable = usable_json_arrays(payloads)
    rows = explode_json_array(usable, f"struct<{date_field}:string,{value_field}:string>", keep=[key])
    typed = rows.select(key, strict_dmy(F.col(date_field), "rate date").alias("rate_date"),
                        plain_decimal(value_field).alias("rate"))
    return typed.groupBy(key, "rate_date").agg(F.max("rate").alias("rate"))


def scan_quote_series(quotes: DataFrame, start: str | None = "2020-01-01") -> DataFrame:
    """One close per series and local day: the day's earliest local quote.
    The zone offset is dropped, never applied, so evening quotes keep their
    local day. Quotes are dealt out by series and day first: most days have
    one quote, so summing up each file before that would only fill memory."""
    local = quotes.withColumn("_local", local_wall_clock("quoted_at"))
    daily = (local.where(F.col("_local").isNotNull())
             .select("series", F.to_date("_local").alias("quote_day"), "close", "_local")
             .repartition("series", "quote_day").groupBy("series", "quote_day")
             .agg(F.min_by("close", "_local").alias("close")))
    if start:
        daily = daily.where(F.col("quote_day") >= F.lit(start).cast("date"))
    return daily


def scan_whitespace_table(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split trimmed lines on runs of white space into a ``fields`` array."""
    return lines.withColumn("fields", F.split(strip_spaces(F.regexp_replace(line, r"\s+", " ")), " "))


def climate_index(lines: DataFrame) -> DataFrame:
    """``SEAS YR TOTAL ANOM`` lines as a monthly series keyed by each
    season's middle month; other lines are skipped and a repeated month
    keeps its first line."""
    t = scan_whitespace_table(lines)
    f = F.col("fields")
    data = (t.where((F.size(f) == 4) & f[1].rlike(r"^[0-9]+$") & f[2].rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
                    & f[3].rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
            .select("line_no", f[0].alias("season"), f[1].try_cast("int").alias("yr"),
                    f[2].try_cast("double").alias("total"), f[3].try_cast("double").alias("anom"))
            .withColumn("m", season_to_month("season"))
            .where(F.col("m").isNotNull())
            .withColumn("month", F.make_date("yr", "m", F.lit(1))))
    best = data.groupBy("month").agg(F.min_by(F.struct("season", "total", "anom"), "line_no").alias("r"))
    return best.select("month", "r.season", "r.total", "r.anom")


RAIN_ELEMENT = "struct<DT_MEDICAO:string,HR_MEDICAO:string,CHUVA:string>"


def rain_readings(responses: DataFrame) -> DataFrame:
    """Hourly readings of usable rainfall responses: ``station, day, rain``
    with a missing or non-numeric reading as 0."""
    rows = explode_json_array(usable_json_arrays(responses), RAIN_ELEMENT, keep=["station"])
    return rows.select("station", F.try_to_date(strip_spaces("DT_MEDICAO"), "yyyy-MM-dd").alias("day"),
                       F.coalesce(plain_decimal("CHUVA"), F.lit(0.0)).alias("rain"))


def daily_sum(readings: DataFrame, keys=("station",), day: str = "day", value: str = "rain") -> DataFrame:
    """Daily totals and reading counts per station."""
    return (readings.where(F.col(day).isNotNull()).groupBy(*keys, day)
            .agg(F.sum(value).alias("rain_mm"), F.count(F.lit(1)).alias("readings")))


def scan_csv(spark, path: str, schema) -> DataFrame:
    """A headed CSV (prices, history, forecasts) read with an explicit schema."""
    return spark.read.option("header", True).schema(schema).csv(path)
