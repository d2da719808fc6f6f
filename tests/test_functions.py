"""Column helpers on small hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from berthline import functions as B


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_decimal_rejects_junk(spark):
    got = one(spark, B.plain_decimal, ["12.5", "...", "", "1,5", " 7 ", "-3", "1d", "NaN", None, "+2.0"])
    assert got == [12.5, None, None, None, 7.0, -3.0, None, None, None, 2.0]


def test_brazilian_numbers(spark):
    assert one(spark, B.parse_br_number, ["1.000,50", "1.234", "961,82", "", None]) == [1000.5, 1234.0, 961.82, None, None]


def test_mixed_dates_first_valid_format(spark):
    got = one(spark, B.parse_mixed_datetime, ["5/6/2026", "13/05/2026", "TBC", "31/02/2026", "2026-05-06 10:11:12",
                                              " 2026-05-06 ", "A CONFIRMAR", "-", None])
    assert got == [dt.datetime(2026, 5, 6), dt.datetime(2026, 5, 13), None, None, dt.datetime(2026, 5, 6, 10, 11, 12),
                   dt.datetime(2026, 5, 6), None, None, None]


def test_iso_date_with_optional_time(spark):
    got = one(spark, B.parse_iso_date, ["2024-08-16 00:00:00", "2024-08-16", "0000-00-00", "31/02/2025", "n/d"])
    assert got == [dt.date(2024, 8, 16), dt.date(2024, 8, 16), None, None, None]


def test_period_codes(spark):
    assert one(spark, B.parse_period_code, ["1960M01", "1975M08", "2001-02-03", "junk"]) == [
        dt.date(1960, 1, 1), dt.date(1975, 8, 1), dt.date(2001, 2, 3), None]


def test_season_middle_month(spark):
    df = spark.createDataFrame([("DJF", 2024), ("NDJ", 2024), ("XYZ", 2024)], "s string, y int")
    got = [r[0] for r in df.select(B.season_to_date("s", "y")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 12, 1), None]


def test_local_wall_clock_keeps_the_local_day(spark):
    got = one(spark, B.local_wall_clock, ["2026-05-31 23:00:00-04:00", "2025-03-19 19:00:00-03:00"])
    assert got == [dt.datetime(2026, 5, 31, 23), dt.datetime(2025, 3, 19, 19)]


def test_week_thursday(spark):
    got = one(spark, B.week_thursday, [dt.date(2026, 6, 8), dt.date(2026, 6, 14), dt.date(2026, 6, 11)], "date")
    assert got == [dt.date(2026, 6, 11)] * 3


def test_previous_month_across_year_end(spark):
    assert one(spark, B.previous_month, [dt.date(2026, 1, 8), dt.date(2026, 3, 31)], "date") == [
        dt.date(2025, 12, 1), dt.date(2026, 2, 1)]


def test_half_even_rounding(spark):
    assert one(spark, lambda c: B.round_half_even(c, 2), [0.125, 0.135, -0.0], "double") == [0.12, 0.14, 0.0]


def test_date_chunks_cover_the_last_day(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 1), dt.date(2026, 8, 1)), (dt.date(2026, 1, 31), dt.date(2026, 4, 15)),
                                (dt.date(2026, 5, 2), dt.date(2026, 5, 1))], "s date, e date")
    got = [[(b["block_from"], b["block_to"]) for b in r[0]] for r in df.select(B.date_chunks("s", "e")).collect()]
    assert got[0] == [(dt.date(2026, 6, 1), dt.date(2026, 6, 30)), (dt.date(2026, 7, 1), dt.date(2026, 7, 31)),
                      (dt.date(2026, 8, 1), dt.date(2026, 8, 1))]
    # blocks are counted from the start date, so they do not drift after February
    assert [b[0] for b in got[1]] == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    assert got[2] == []


def test_text_cleaning(spark):
    assert one(spark, B.normalize_whitespace, ["STAR  MA\xa00", None, " a\nb "]) == ["STAR MA 0", "", "a b"]
    assert one(spark, B.flatten_newlines, ["202\r\nLESTE", "SSP\nGRANEL", None]) == ["202 / LESTE", "SSP / GRANEL", ""]
    assert one(spark, B.clean_key, [" mop ", "UREA\xa0", "", None]) == ["MOP", "UREA", None, None]
    assert one(spark, B.safe_name, ["LINE UP – SEMANA 41/2026 ", "Granéis_x-1"]) == ["LINE UP  SEMANA 412026", "Granéis_x-1"]


@pytest.mark.parametrize("base,href,expected", [
    ("https://h.test/a/b/c.html", "https://x.test/y.pdf", "https://x.test/y.pdf"),
    ("https://h.test/a/b/c.html", "//files.test/d.pdf", "https://files.test/d.pdf"),
    ("https://h.test/a/b/c.html", "/docs/d.pdf", "https://h.test/docs/d.pdf"),
    ("https://h.test/a/b/c.html", "docs/d.pdf", "https://h.test/a/b/docs/d.pdf"),
    ("https://h.test/a/b/c.html", "../d.pdf", "https://h.test/a/d.pdf"),
    ("https://h.test/a/b/c.html", "./d.pdf", "https://h.test/a/b/d.pdf"),
    ("https://h.test/a/b/c.html?q=1", "?r=2", "https://h.test/a/b/c.html?r=2"),
    ("https://h.test", "d.pdf", "https://h.test/d.pdf"),
])
def test_resolve_url(spark, base, href, expected):
    df = spark.createDataFrame([(base, href)], "b string, h string")
    assert df.select(B.resolve_url("b", "h")).first()[0] == expected


def test_windows_1252_decoding(spark):
    raw = "Mudança – fundeio “prioridade”".encode("cp1252")
    df = spark.createDataFrame([(bytearray(raw), "windows-1252"), (bytearray("Relatórios".encode()), "utf-8")],
                               "b binary, c string")
    assert [r[0] for r in df.select(B.decode_text("b", "c")).collect()] == ["Mudança – fundeio “prioridade”", "Relatórios"]


def test_format_metrics(spark):
    assert one(spark, lambda c: B.format_thousands(c), [1234567.891], "double") == ["1.234.567,89"]
    assert one(spark, lambda c: B.format_percent(c), [0.1234], "double") == ["12.34%"]


def test_urls_resolve_any_number_of_parent_steps(spark):
    base = "https://h.test/" + "a/" * 25 + "page.html?q=../x"
    cases = {"../" * 20 + "x.pdf": "https://h.test/a/a/a/a/a/x.pdf", "../" * 40 + "x.pdf": "https://h.test/x.pdf",
             "/a/./b/../c/..": "https://h.test/a/", "/x?y=/a/../b": "https://h.test/x?y=/a/../b", "/": "https://h.test/"}
    df = spark.createDataFrame(list(cases.items()), "href string, want string").withColumn("base", F.lit(base))
    for r in df.select("want", B.resolve_url("base", "href").alias("got")).collect():
        assert r.got == r.want == urljoin(base, next(h for h, w in cases.items() if w == r.want))


def test_exact_amounts_keep_large_and_fine_values_and_refuse_what_does_not_fit(spark):
    df = spark.createDataFrame([("1000000000000000000",), ("0.0000004",), ("n/d",)], "t string")
    assert [r.v for r in df.select(B.exact_decimal("t").alias("v")).collect()] == [Decimal(10) ** 18, Decimal("4E-7"), None]
    with pytest.raises(Exception, match="amount too large"):
        spark.createDataFrame([("9" * 30,)], "t string").select(B.exact_decimal("t")).collect()
