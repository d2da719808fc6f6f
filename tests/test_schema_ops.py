"""Schema helpers and the document decoder on small made-up inputs."""

import os

import pytest

from berthline.operators.schema import (
    conform_columns, dedupe_columns, detect_date_column, drop_empty, filter_category, rename_by_position,
    select_numeric_columns, union_sources,
)
from berthline.sources.feeds import scan_csv


def test_conform_and_detect(spark):
    df = rename_by_position(spark.createDataFrame([("2020-01-01", 1.0, 2.0, "x")], "a string, b double, c double, d string"),
                            [" Data ", "Urea ", "Potassium chloride **", "note"])
    assert detect_date_column(df) == " Data "
    out, missing = conform_columns(df, {"Data": "month", "Urea": "urea", "DAP": "dap"})
    assert out.columns == ["month", "urea"] and missing == ["DAP"]
    assert select_numeric_columns(df, exclude=["Urea "]) == ["Potassium chloride **"]
    with pytest.raises(ValueError):
        detect_date_column(spark.createDataFrame([(1,)], "x int"))


def test_dedupe_and_drop_empty(spark):
    df = rename_by_position(spark.createDataFrame([(1, 2, None), (None, None, None)], "a int, b int, c int"),
                            ["x", "x ", "y"])
    assert dedupe_columns(df).columns == ["x", "y"]
    assert drop_empty(dedupe_columns(df)).collect() == [(1,)]


def test_filter_category_and_union(spark):
    df = spark.createDataFrame([("mop",), ("UREA",), (None,), (" MOP",)], "p string")
    assert [r.p for r in filter_category(df, "p", ["MOP"]).collect()] == ["mop"]
    u = union_sources({"A": spark.createDataFrame([(1,)], "x int"), "B": spark.createDataFrame([(2,)], "y int")})
    assert sorted((r.source, r.x, r.y) for r in u.collect()) == [("A", 1, None), ("B", None, 2)]


def test_scan_csv(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    with open(path, "w") as f:
        f.write("month,price\n2020-01-01,1.5\n")
    assert scan_csv(spark, path, "month date, price double").first().price == 1.5
