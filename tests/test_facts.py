"""Fact rules on small made-up landed rows, including odd ones."""

import datetime as dt


from meterwatch.plans.facts import (
    build_location_master,
    build_suspect_detail,
    ingest_billing_postpaid,
    ingest_meter_readings,
    nearest_snapshots,
)
from meterwatch.sources.schemas import BILLING_POSTPAID, LOCATION_SOURCES, METER_READINGS

T = dt.datetime(2026, 3, 2, 10, 0)
F1 = "64_ANEV_20260301-20260310_B000.xlsx"
F1R = "64_ANEV_20260301-20260310_B000_REVISI.xlsx"
F2 = "64_ANNEV_20260401-20260410_B000.xlsx"


def reading(code, when, label, file, row, v1=220.0):
    values = {f.name: None for f in METER_READINGS.fields}
    values.update(LOCATION_CODE=code, READ_DATE=when, SUSPECT_NAME=label, SOURCE_FILE=file, ROW_NO=row,
                  VOLTAGE_L1=v1, TARIFF=" r1 ", UNITAP="64110")
    return tuple(values[f.name] for f in METER_READINGS.fields)


def test_readings_fact_rules(spark):
    # made-up readings; ids, labels and files shaped like the real exports
    rows = [
        reading("510000000001.0", T, "OVER VOLTAGE BY INSTANT", F1, 5),
        reading(" 510000000001 ", T, " over voltage by instant", F1, 6),
        reading("510000000001.0", T, "OVER VOLTAGE BY INSTANT", F1, 5),
        reading("510000000001", T, "OVER VOLTAGE BY INSTANT", F1R, 2, v1=199.0),
        reading("510000000001", None, None, F1, 7),
        reading("510000000001", None, None, F1, 8),
        reading("5.10000000002E+11", T, "REVERSAL BY INSTANT", F1, 9),
        reading("  ", T, "REVERSAL BY INSTANT", F1, 10),
        reading("510000000003", T, "REVERSAL BY INSTANT", "other_report.xlsx", 1),
        reading("510000000003", T, "UNDER VOLTAGE BY INSTANT", F2, 3),
    ]
    raw = spark.createDataFrame(rows, METER_READINGS)
    fact = {(r.SOURCE_FILE, r.ROW_NO): r for r in ingest_meter_readings(raw).collect()}
    assert set(fact) == {(F1, 5), (F1, 6), (F1, 7), (F1, 9), (F2, 3)}
    assert fact[(F1, 5)].LOCATION_CODE == "510000000001" and fact[(F1, 5)].VOLTAGE_L1 == 220.0
    assert fact[(F1, 6)].SUSPECT_NAME == "over voltage by instant"
    assert fact[(F1, 6)].CATEGORY == "OVER VOLTAGE BY INSTANT"
    assert fact[(F1, 7)].CATEGORY is None and fact[(F1, 7)].SUSPECT_NAME == ""
    assert fact[(F1, 9)].LOCATION_CODE == "510000000002"
    assert fact[(F2, 3)].MONTH == "202604" and fact[(F1, 5)].MONTH == "202603"
    assert fact[(F1, 5)].TARIFF == "R1"

    detail = {(r.SOURCE_FILE, r.ROW_NO): r for r in build_suspect_detail(raw).collect()}
    # one key per (code, time, category): the resend is the last row and replaces the original
    assert (F1R, 2) in detail and (F1, 5) not in detail and (F1, 6) not in detail
    assert detail[(F1R, 2)].VOLTAGE_L1 == 199.0


def test_postpaid_fact_rules(spark):
    def bill(idpel, thblrek, file, row, unitap=" 64110 ", dlpd=" 35 "):
        v = {f.name: None for f in BILLING_POSTPAID.fields}
        v.update(IDPEL=idpel, THBLREK=thblrek, SOURCE_FILE=file, ROW_NO=row, UNITAP=unitap, DLPD=dlpd, TARIF="r1")
        return tuple(v[f.name] for f in BILLING_POSTPAID.fields)

    def loc(idpel, x, y, file, row):
        v = {f.name: None for f in LOCATION_SOURCES.fields}
        v.update(IDPEL=idpel, KOORDINAT_X=x, KOORDINAT_Y=y, SOURCE_FILE=file, ROW_NO=row)
        return tuple(v[f.name] for f in LOCATION_SOURCES.fields)

    # made-up billing rows and coordinate files
    billing = spark.createDataFrame([
        bill("520000000001", "2026-03", "DLPD_PASCABAYAR_202603_B000.xlsx", 3),
        bill("520000000001.0", "202603.0", "DLPD_PASCABAYAR_202603_B000.xlsx", 2, dlpd="NORMAL"),
        bill("520000000001", "202512", "DLPD_PASCABAYAR_202512_B000.xlsx", 1),
        bill("520000000002", "", "DLPD_PASCABAYAR_202603_B000.xlsx", 4),
        bill(None, "202603", "DLPD_PASCABAYAR_202603_B000.xlsx", 5),
    ], BILLING_POSTPAID)
    locations = spark.createDataFrame([
        loc("520000000001", "105.2", "-5.3", "TO_PASCABAYAR_202601_B000.xlsx", 1),
        loc("520000000001", "-5,45", "105,25", "TO_PASCABAYAR_202511_B000.xlsx", 1),
        loc("520000000001", "N/A", "105.1", "DIL_SALDO_MASK_202511_B000.xlsx", 1),
    ], LOCATION_SOURCES)
    master = build_location_master(locations)
    fact = {(r.IDPEL, r.MONTH): r for r in ingest_billing_postpaid(billing, master).collect()}
    assert set(fact) == {("520000000001", "202603"), ("520000000001", "202512")}
    march = fact[("520000000001", "202603")]
    assert march.ROW_NO == 2 and march.DLPD == "NORMAL" and march.UNITUPI == "64" and march.TARIF == "R1"
    # 202603 is nearest to the 202601 snapshot (its swapped pair is fixed); 202512 is nearest to 202511
    # by YYYYMM number (1 against 89), where the valid pair of the more trusted file wins
    assert (march.LATITUDE, march.LONGITUDE) == (-5.3, 105.2)
    dec = fact[("520000000001", "202512")]
    assert (dec.LATITUDE, dec.LONGITUDE) == (-5.45, 105.25)


def test_only_the_snapshots_nearest_to_the_months_are_kept(spark):
    master = spark.createDataFrame([("202501", "1"), ("202504", "1"), ("202508", "2")], "MONTH string, IDPEL string")
    months = spark.createDataFrame([("202503",), ("202505",), (None,)], "MONTH string")
    assert [r.MONTH for r in nearest_snapshots(master, months).collect()] == ["202504"]
    assert nearest_snapshots(master, months.where("MONTH IS NULL")).collect() == []
