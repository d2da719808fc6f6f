"""Date parsing and calendar helpers, all zone-free (DATE and TIMESTAMP_NTZ)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthline.functions.text import col_of, strip_spaces

__all__ = [
    "ISO_DATETIME", "parse_iso_datetime", "parse_iso_date",
    "parse_mixed_datetime", "ETB_FORMATS", "parse_period_code",
    "SEASON_MIDDLE_MONTH", "season_to_month", "season_to_date", "local_wall_clock",
    "week_thursday", "previous_month", "month_start", "month_label",
    "calendar_features", "cyclical_month", "months_since_epoch", "month_from_index",
    "date_chunks",
]

ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_iso_datetime(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, null when invalid (e.g. Feb 31).
    The shape is checked first, then Spark's own string cast (no formatter,
    no exception path) reads it."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _slash_date(t: Column, month_first: bool) -> Column:
    parts = F.split(t, "/")
    a, b, y = (parts[i].try_cast("int") for i in range(3))
    m, d = (a, b) if month_first else (b, a)
    zero = F.lit(0)
    return F.when(t.rlike(_SLASH_DATE), F.try_make_timestamp_ntz(y, m, d, zero, zero, zero))


def parse_iso_date(c) -> Column:
    """Trimmed ``yyyy-MM-dd``, optionally followed by `` HH:mm:ss``, as a DATE."""
    t = strip_spaces(c)
    return F.coalesce(F.when(t.rlike(_ISO_DATE), t.try_cast("date")), F.to_date(parse_iso_datetime(t)))


# Shape of the text each pattern can parse; checking it first keeps the
# parser from failing (which is costly) on text of another shape.
_SHAPES = {
    "yyyy-MM-dd": _ISO_DATE,
    "M/d/yyyy": _SLASH_DATE,
    "d/M/yyyy": _SLASH_DATE,
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyy-MM": r"^[0-9]{4}-[0-9]{2}$",
}


def try_date(t: Column, fmt: str) -> Column:
    """``try_to_date`` on text already trimmed, skipped when the shape cannot match."""
    shape = _SHAPES.get(fmt)
    parsed = F.try_to_date(t, fmt)
    return F.when(t.rlike(shape), parsed) if shape else parsed


# Line-up ETB formats in the order they are tried: ISO date-time, ISO date,
# month first, then day first (one- or two-digit day and month).
ETB_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")


def parse_mixed_datetime(c, formats=ETB_FORMATS) -> Column:
    """The first valid format of ``formats`` for each trimmed value, as
    TIMESTAMP_NTZ; junk such as ``TBC`` or ``31/02/2026`` becomes null."""
    t = strip_spaces(c)
    fast = {
        "yyyy-MM-dd HH:mm:ss": lambda: parse_iso_datetime(t),
        "yyyy-MM-dd": lambda: F.when(t.rlike(_ISO_DATE), t.try_cast("date")).cast("timestamp_ntz"),
        "M/d/yyyy": lambda: _slash_date(t, month_first=True),
        "d/M/yyyy": lambda: _slash_date(t, month_first=False),
    }
    return F.coalesce(*[fast[f]() if f in fast else try_date(t, f).cast("timestamp_ntz") for f in formats])


def parse_period_code(c) -> Column:
    """A period code like ``1960M01`` (first day of the month), or a plain
    ``yyyy-MM-dd`` date; anything else is null."""
    t = strip_spaces(c)
    return F.coalesce(try_date(F.replace(t, F.lit("M"), F.lit("-")), "yyyy-MM"), parse_iso_date(t))


# Three-month climate seasons and the month in their middle.
SEASON_MIDDLE_MONTH = {
    "DJF": 1, "JFM": 2, "FMA": 3, "MAM": 4, "AMJ": 5, "MJJ": 6,
    "JJA": 7, "JAS": 8, "ASO": 9, "SON": 10, "OND": 11, "NDJ": 12,
}


def season_to_month(season) -> Column:
    pairs = []
    for k, v in SEASON_MIDDLE_MONTH.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.upper(strip_spaces(season)))


def season_to_date(season, year) -> Column:
    """First day of the season's middle month in ``year``; unknown codes give null."""
    return F.make_date(col_of(year), season_to_month(season), F.lit(1))


def local_wall_clock(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss±hh:mm`` read as its local wall-clock time: the
    offset is dropped, never applied, so the day never shifts."""
    return parse_iso_datetime(F.substring(strip_spaces(c), 1, 19))


def week_thursday(c) -> Column:
    """Thursday of the Monday-to-Sunday week; Friday to Sunday go back."""
    d = F.to_date(col_of(c))
    return F.date_add(d, 3 - F.weekday(d))


def month_start(c) -> Column:
    return F.trunc(F.to_date(col_of(c)), "month")


def previous_month(c) -> Column:
    """First day of the month before, across a year end."""
    return F.add_months(month_start(c), -1)


def month_label(c) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def months_since_epoch(c) -> Column:
    """Whole months since 1970-01: a gap-free integer index for monthly series."""
    d = F.to_date(col_of(c))
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def month_from_index(c) -> Column:
    return F.add_months(F.lit("1970-01-01").cast("date"), col_of(c).cast("int"))


def calendar_features(c) -> dict[str, Column]:
    d = F.to_date(col_of(c))
    return {"year": F.year(d), "month_num": F.month(d), "quarter": F.quarter(d)}


def cyclical_month(c) -> dict[str, Column]:
    m = F.month(F.to_date(col_of(c)))
    angle = F.lit(2 * math.pi) * m / 12
    return {"month_sin": F.sin(angle), "month_cos": F.cos(angle)}


def date_chunks(start, end, months: int = 1) -> Column:
    """Inclusive blocks of ``months`` months from ``start``, each counted from
    the start (start + i months to the day before start + i + 1 months), the
    last one cut at ``end`` so the final day is always covered. An array of
    ``struct(block_from, block_to)``; empty when ``start`` is after ``end``."""
    start, end = F.to_date(col_of(start)), F.to_date(col_of(end))
    upper = F.greatest(F.floor(F.months_between(end, start) / months).cast("int") + 1, F.lit(0))
    idx = F.sequence(F.lit(0), F.coalesce(upper, F.lit(0)))
    blocks = F.transform(idx, lambda i: F.struct(
        F.add_months(start, i * months).alias("block_from"),
        F.least(F.date_sub(F.add_months(start, (i + 1) * months), 1), end).alias("block_to")))
    return F.filter(blocks, lambda b: b["block_from"] <= end)
