"""Schema-level helpers, month resolution, date parsing and paging."""

import datetime as dt

from pyspark.sql import functions as F

from meterwatch.functions.months import month_scope, parse_timestamp, resolve_row_month
from meterwatch.operators.paging import maps_link, page_bounds, paginate, total_pages
from meterwatch.sources.columns import (
    alias_period_columns,
    dedup_composite,
    map_coordinate_columns,
    map_hierarchy_columns,
    numeric_features,
    pick_column,
    standard_names,
    union_by_name,
)


def test_resolve_row_month_cases(spark):
    d = spark.createDataFrame(
        [(202606, "202606", "202605", "202606", dt.date(2026, 6, 15), None)],
        "thbl_int int, thbl string, lo string, hi string, day date, blank string",
    )
    r = d.select(
        resolve_row_month(None, F.col("thbl_int"), None).alias("a"),
        resolve_row_month(None, F.col("thbl"), None).alias("b"),
        resolve_row_month(F.col("day"), F.col("lo"), F.col("hi")).alias("c"),
        resolve_row_month(None, None, None).alias("d"),
        resolve_row_month(F.col("day"), F.col("lo"), None).alias("e"),
    ).collect()[0]
    assert (r.a, r.b, r.c, r.d, r.e) == ("202606", "202606", "202606", "", "202605")


def test_month_scope_and_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 3), "202601"), (None, "2026-01"), (None, None)], "d timestamp_ntz, m string"
    )
    assert [r[0] for r in df.select(month_scope("d", "m")).collect()] == ["202602", "202601", ""]
    texts = spark.createDataFrame([("45000",), ("2026-03-01 10:00:00",), ("15/03/2026",), ("junk",), (None,)], "t string")
    out = [r[0] for r in texts.select(parse_timestamp("t")).collect()]
    assert out == [dt.datetime(2023, 3, 15), dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 15), None, None]


def test_header_and_alias_helpers(spark):
    assert standard_names([" Id pel ", "", "NAMA", "nama", "Nama.", "--"]) == [
        "ID_PEL", "UNNAMED_2", "NAMA", "NAMA_1", "NAMA_2", "UNNAMED_6"]
    df = spark.createDataFrame([("1", "2", "3", "4", "5")], "thbl_rek string, `Thbl` string, UNIT_UID string, UNIT_UP3 string, LAT string")
    aliased = alias_period_columns(df)
    assert aliased.columns[:2] == ["THBLREK", "THBL"]
    assert map_hierarchy_columns(df).columns[2:4] == ["UNITUPI", "UNITAP"]
    coords = map_coordinate_columns(df).select("KOORDINAT_X", "KOORDINAT_Y").collect()[0]
    assert coords.KOORDINAT_X == "5" and coords.KOORDINAT_Y is None


def test_union_dedup_and_features(spark):
    a = spark.createDataFrame([("1", 1.0)], "IDPEL string, RPTAG double")
    b = spark.createDataFrame([("2", "x")], "IDPEL string, KETERANGAN string")
    u = union_by_name([a, b])
    assert u.columns == ["IDPEL", "RPTAG", "KETERANGAN"] and u.count() == 2
    rows = [("1", None, "f2", 1), ("1", "", "f1", 5), ("2", None, "f1", 1)]
    df = spark.createDataFrame(rows, "IDPEL string, SUSPECT_NAME string, SOURCE_FILE string, ROW_NO long")
    kept = {(r.IDPEL, r.SOURCE_FILE) for r in dedup_composite(df).collect()}
    assert kept == {("1", "f1"), ("2", "f1")}
    f = spark.createDataFrame([(1, 2.0, "a", 3, 4.0)], "ID_X int, VOLTAGE double, NAME string, POWER int, LATITUDE double")
    assert numeric_features(f) == ["VOLTAGE", "POWER"]
    assert pick_column(f, ["voltage", "x"]) == "VOLTAGE" and pick_column(f, ["nope"]) is None


def test_paging(spark):
    assert page_bounds(0, 1000) == (0, 500) and page_bounds(3, 10) == (20, 10)
    assert total_pages(0, 10) == 1 and total_pages(21, 10) == 3
    df = spark.range(0, 95).withColumn("k", F.col("id") % 7)
    page = [r.id for r in paginate(df, [F.col("k"), F.col("id")], 2, 10).collect()]
    want = sorted(range(95), key=lambda i: (i % 7, i))[10:20]
    assert page == want
    link = spark.createDataFrame([(-5.1, 105.2, "Jl X", "1"), (None, None, "Jl Y", "2")], "a double, b double, c string, d string")
    out = [r[0] for r in link.select(maps_link("a", "b", "c", "d")).collect()]
    assert out[0].endswith("q=-5.1,105.2") and "Jl+Y+2" in out[1]
