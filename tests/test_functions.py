"""Literal cases for the Column cleaners."""


import pytest
from pyspark.sql import functions as F

from meterwatch.functions import (
    canonical_category,
    fix_pair,
    is_standard_category,
    normalize_id,
    normalize_month,
    parse_coordinate,
    parse_coordinates,
)
from meterwatch.functions.categories import category_member
from meterwatch.functions.months import month_from_period_name, month_label, months_back


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_normalize_id(spark):
    raw = ["171002615379.0", "1.71002615379E+11", " 510000012345 ", "5.10000012345E+11",
           None, "", "abc", "1.5E+0", "510000012345.000", "12.50"]
    out = one_column(spark, raw, normalize_id)
    assert out == ["171002615379", "171002615379", "510000012345", "510000012345",
                   "", "", "abc", "1.5E+0", "510000012345", "12.50"]
    # normalising twice changes nothing
    assert one_column(spark, out, normalize_id) == out


def test_normalize_month(spark):
    raw = ["202606", "2026-06", "2026/06", "202606.0", "", None, "202613", "2026", "202600"]
    assert one_column(spark, raw, normalize_month) == [
        "202606", "202606", "202606", "202606", None, None, None, None, None]


def test_month_helpers(spark):
    assert months_back("202603", 5) == "202510"
    assert months_back("202601", 1) == "202512"
    names = ["64_ANEV_20250101-20250110_B000.xlsx", "64_annev_20260221-20260228_B1_REVISI.xlsx", "x.xlsx"]
    assert one_column(spark, names, month_from_period_name) == ["202501", "202602", None]
    assert one_column(spark, ["202507", "2025"], month_label) == ["Juli 2025", "2025"]


def test_canonical_category(spark):
    raw = [" overvoltage by instant", "OVER  VOLTAGE BY INSTANT", "time difference-instant",
           "Voltage Dip - Instant", "REVERSAL BY INSTANT, OVER VOLTAGE BY INSTANT", None, "", "other"]
    out = one_column(spark, raw, canonical_category)
    assert out == ["OVER VOLTAGE BY INSTANT", "OVER VOLTAGE BY INSTANT", "TIME DIFFERENCE - INSTANT",
                   "VOLTAGE DIP - INSTANT", "REVERSAL BY INSTANT, OVER VOLTAGE BY INSTANT", None, "", "OTHER"]
    flags = one_column(spark, out, is_standard_category)
    assert flags == [True, True, True, True, False, False, False, False]
    members = one_column(spark, ["a, over voltage by instant", None],
                         lambda c: category_member(c, "OVER VOLTAGE BY INSTANT"))
    assert members == [True, False]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("-5.424.332.222", -5.424332222),
        ("1.051.931.322.222", 105.1931322222),
        ("-54107922222", -5.4107922222),
        ("1049934522222", 104.9934522222),
        ("105.26'105.11111", 105.2610511111),
        ("-5,4243", -5.4243),
        ("-5.4243", -5.4243),
        ("0.5", None),
        ("0", None),
        ("N/A", None),
        ("null", None),
        ("-", None),
        ("", None),
        (None, None),
        ("1234567890", None),
        ("abc", None),
    ],
)
def test_parse_coordinate(spark, text, expected):
    out = one_column(spark, [text], parse_coordinate)[0]
    if expected is None:
        assert out is None
    else:
        assert out == pytest.approx(expected, abs=1e-12)


def test_fix_pair(spark):
    df = spark.createDataFrame(
        [(105.3523432, -5.3452819), (-5.3, 105.2), (0.5, 200.0), (None, 105.0)], "x double, y double")
    lat, lon = fix_pair(F.col("x"), F.col("y"))
    rows = df.select(lat.alias("lat"), lon.alias("lon")).collect()
    assert [tuple(r) for r in rows] == [(-5.3452819, 105.3523432), (-5.3, 105.2), (None, None), (None, None)]


def test_coordinate_parsing_is_short_enough_to_be_compiled(spark):
    df = parse_coordinates(spark.range(1).selectExpr("string(id) AS x", "string(id) AS y"), {"a": "x", "b": "y"})
    code = df._jdf.queryExecution().debug().codegenToSeq()
    assert code.size() and all(code.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(code.size()))  # the JVM's limit
