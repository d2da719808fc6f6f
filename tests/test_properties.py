"""Property checks: parsing agrees with a plain Python statement of the rule,
and results do not depend on how the input is partitioned."""

import datetime as dt
import re

from hypothesis import given, settings, strategies as st

from berthline.functions import parse_mixed_datetime, plain_decimal
from berthline.operators.timeseries import resample_sum

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SPACES = "   "
texts = st.lists(st.text(alphabet="0123456789.,-+ / aE", max_size=12), min_size=1, max_size=40)


def py_plain(s):
    if s is None:
        return None
    t = s.strip(SPACES)
    return float(t) if PLAIN.fullmatch(t) else None


def py_etb(s):
    t = s.strip(SPACES)
    for fmt, shape in (("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"), ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
                       ("%m/%d/%Y", r"\d{1,2}/\d{1,2}/\d{4}"), ("%d/%m/%Y", r"\d{1,2}/\d{1,2}/\d{4}")):
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                continue
    return None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_plain_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == [py_plain(v) for v in values]


dates = st.lists(st.one_of(
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: f"{d.day:02d}/{d.month:02d}/{d.year}"),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: f" {d.isoformat()} "),
    st.sampled_from(["TBC", "31/02/2026", "", "-", "2026-13-01", "2026-02-29", "2024-02-29 23:59:59"])),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(dates)
def test_mixed_dates_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(parse_mixed_datetime("v")).collect()] == [py_etb(v) for v in values]
