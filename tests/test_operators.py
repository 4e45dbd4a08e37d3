"""Row selection, nearest snapshot month and latest-inspection semantics."""

import datetime as dt

from pyspark.sql import functions as F

from meterwatch.operators.dedup import first_per_key, last_per_key
from meterwatch.operators.nearest import nearest_month_map
from meterwatch.plans.inspections import latest_inspection_values


def test_first_and_last_per_key_follow_file_order(spark):
    rows = [("k1", "f2", 1, "b"), ("k1", "f1", 9, "a"), ("k1", "f1", 9, "a"), ("k2", "f3", 2, "c"), (None, "f1", 1, "n1"), (None, "f0", 5, "n0")]
    df = spark.createDataFrame(rows, "k string, SOURCE_FILE string, ROW_NO long, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["SOURCE_FILE", "ROW_NO"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["SOURCE_FILE", "ROW_NO"]).collect()}
    assert first == {"k1": "a", "k2": "c", None: "n0"}
    assert last == {"k1": "b", "k2": "c", None: "n1"}


def test_nearest_month_map_matches_brute_force(spark):
    months = ["202501", "202503", "202506", "202512", "202601", "202604", "202609", "202407"]
    snaps = ["202502", "202505", "202508", "202511", "202602", "202605"]
    m = spark.createDataFrame([(x,) for x in months], "MONTH string")
    s = spark.createDataFrame([(x,) for x in snaps], "MONTH string")
    got = {r.MONTH: r.SNAPSHOT for r in nearest_month_map(m, s).collect()}
    want = {x: min(snaps, key=lambda y: (abs(int(y) - int(x)), y)) for x in months}
    assert got == want


def test_latest_values_skip_missing_fields(spark):
    t = dt.datetime
    # made-up inspections of one customer: the latest row lacks STATUS_KWH
    rows = [
        ("P1", "520000000001.0", t(2026, 1, 5), "normal", "", "P I", "F1", 1),
        ("P2", " 520000000001 ", t(2026, 2, 5), None, "DIPERIKSA", "", "F1", 2),
        ("P3", "520000000001", None, "RUSAK", None, None, "F0", 3),
        ("P4", "", t(2026, 3, 1), "NORMAL", None, None, "F1", 4),
    ]
    schema = "ID_P2TL string, IDPEL string, WAKTU_PERIKSA timestamp_ntz, STATUS_KWH string, UPDATE_STATUS string, DLPD string, SOURCE_FILE string, ROW_NO long"
    df = spark.createDataFrame(rows, schema)
    for c in ("REGU", "NAMA_PETUGAS", "TINDAKLANJUT_PEMERIKSAAN"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = latest_inspection_values(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.IDPEL == "520000000001"
    assert r.STATUS_KWH == "NORMAL"
    assert r.UPDATE_STATUS == "DIPERIKSA"
    assert r.DLPD == "P I"
    assert r.LAST_TIME == t(2026, 2, 5)


def test_id_sets_and_month_coordinates(spark):
    from meterwatch.operators.sets import coverage, id_intersection
    from meterwatch.plans.facts import attach_month_coordinates

    a = spark.createDataFrame([("1",), ("2",), ("2",), ("3",)], "IDPEL string")
    b = spark.createDataFrame([("2",), ("3",), ("4",)], "LOCATION_CODE string")
    assert sorted(r.ID for r in id_intersection(a, b, "IDPEL", "LOCATION_CODE").collect()) == ["2", "3"]
    c = coverage(a, b, "IDPEL", "LOCATION_CODE").collect()[0]
    assert (c.MATCHED, c.UNMATCHED) == (2, 1)
    facts = spark.createDataFrame([("1", "202501"), ("1", "202502"), ("2", "")], "IDPEL string, MONTH string")
    master = spark.createDataFrame([("202501", "1", -5.0, 105.0)], "MONTH string, IDPEL string, LATITUDE double, LONGITUDE double")
    out = {(r.IDPEL, r.MONTH): r.LATITUDE for r in attach_month_coordinates(facts, master).collect()}
    assert out == {("1", "202501"): -5.0, ("1", "202502"): None, ("2", ""): None}


def test_hot_key_copies_collapse_before_the_shuffle(spark):
    """A third of the rows are copies of one key: the result is still one row
    per key, and the plan limits each key to one row per task before the
    exchange, so the hot key never reaches a reducer in bulk."""
    hot = spark.range(0, 3000).select(F.lit("hot").alias("k"), F.lit("f0").alias("SOURCE_FILE"), F.lit(1).cast("long").alias("ROW_NO"))
    cold = spark.range(0, 6000).select(F.col("id").cast("string").alias("k"), F.lit("f1").alias("SOURCE_FILE"), F.col("id").alias("ROW_NO"))
    df = hot.unionByName(cold).repartition(6)
    out = first_per_key(df, ["k"], ["SOURCE_FILE", "ROW_NO"])
    assert out.count() == 6001
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_counts_pre_aggregate_before_shuffling(spark):
    """Distinct locations per category: both exchanges carry partial
    aggregates (one row per category and location, then per category and
    task), so raw readings of a hot location never cross the network."""
    from meterwatch.plans.suspect import by_classification

    rows = [("202603", "hot", "A")] * 500 + [("202603", str(i), "B") for i in range(200)]
    df = spark.createDataFrame(rows, "MONTH string, LOCATION_CODE string, CATEGORY string")
    out = by_classification(df, "202603")
    assert sorted(map(tuple, out.collect())) == [("A", 1), ("B", 200)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") >= 2
    assert "partial_count(distinct" in plan
