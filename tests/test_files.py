"""Landed-file header detection, standardisation and classification."""


from meterwatch.plans.files import (
    classify_files_by_header,
    classify_files_by_rules,
    file_months,
    group_files,
    standardize_headers,
    validate_required_columns,
)
from meterwatch.vocab import PREPAID_REQUIRED

SCHEMA = "FILE_ID long, FILE_NAME string, SHEET_NAME string, LANDED_AT timestamp, BYTE_SIZE long, LEAD_ROWS array<string>"


def landed(spark, rows):
    """Landed-file catalogue rows; every file name and sheet row here is made up for the test."""
    return spark.createDataFrame([(i, n, "Sheet1", None, 1, lead) for i, (n, lead) in enumerate(rows)], SCHEMA)


def test_standardize_headers_makes_names_unique(spark):
    df = landed(spark, [("x.xlsx", ["TITLE\t\t", " idpel \tNama\t\tnama.\tNAMA\t unit  up \t--"])])
    out = standardize_headers(df).collect()
    assert out[0].HEADER == ["IDPEL", "NAMA", "UNNAMED_3", "NAMA_1", "NAMA_2", "UNIT_UP", "UNNAMED_7"]


def test_header_row_and_overlap(spark):
    prepaid_header = "\t".join(PREPAID_REQUIRED[:25])
    rows = [
        ("DLPD_PRABAYAR_202601_B000.xlsx", ["REPORT", "", prepaid_header, "1\t2"]),
        ("notes.xlsx", ["nothing here"] * 20),
        ("late.xlsx", ["t"] * 15 + ["IDPEL\tTHBL"]),
    ]
    out = {r.FILE_NAME: r for r in classify_files_by_header(landed(spark, rows)).collect()}
    assert out["DLPD_PRABAYAR_202601_B000.xlsx"].HEADER_ROW == 3
    assert out["DLPD_PRABAYAR_202601_B000.xlsx"].SOURCE == "dlpd_prabayar"
    assert abs(out["DLPD_PRABAYAR_202601_B000.xlsx"].OVERLAP - 25 / 29) < 1e-12
    assert out["notes.xlsx"].HEADER_ROW is None and out["notes.xlsx"].OVERLAP is None
    assert out["late.xlsx"].HEADER_ROW is None


def test_rules_then_header_signatures(spark):
    rows = [
        ("TO_PRABAYAR_202501_B000.xlsx", ["IDPEL"]),
        ("DLPD-Pasca Bayar 202502.xlsx", ["x"]),
        ("dlpd tidak beli token 202502.xlsx", ["x"]),
        ("KOORDINAT PELANGGAN 202501 B000.xlsx", ["IDPEL\tLATITUDE\tLONGITUDE"]),
        ("64_ANNEV_20250101-20250110_B000.xlsx", ["READ_DATE\tLOCATION_CODE\tSUSPECT NAME"]),
        ("other.xlsx", ["IDPEL\tNAMA"]),
        ("~$lock.xlsx", []),
    ]
    out = {r.FILE_NAME: r.DATASET for r in classify_files_by_rules(landed(spark, rows)).collect()}
    assert out == {
        "TO_PRABAYAR_202501_B000.xlsx": "CUSTOMER_LOCATION",
        "DLPD-Pasca Bayar 202502.xlsx": "DLPD_PASCABAYAR",
        "dlpd tidak beli token 202502.xlsx": "DLPD_PRABAYAR",
        "KOORDINAT PELANGGAN 202501 B000.xlsx": "CUSTOMER_LOCATION",
        "64_ANNEV_20250101-20250110_B000.xlsx": "ANEV",
        "other.xlsx": "PENGECEKAN",
        "~$lock.xlsx": "UNKNOWN",
    }


def test_validation_report(spark):
    rows = [
        ("TO_PASCABAYAR_202501.xlsx", ["IDPEL\tLATITUDE\tLONGITUDE"]),
        ("DIL_SALDO_MASK_202501.xlsx", ["IDPEL\tKOORDINAT_X"]),
        ("DLPD_PASCABAYAR_202501.xlsx", ["IDPEL\tTHBLREK"]),
        ("junk.xlsx", ["a\tb"]),
    ]
    out = {r.FILE_NAME: (r.MISSING, r.STATUS) for r in validate_required_columns(landed(spark, rows)).collect()}
    assert out["TO_PASCABAYAR_202501.xlsx"] == ([], "PASSED")
    assert out["DIL_SALDO_MASK_202501.xlsx"] == (["KOORDINAT_Y"], "FAILED")
    assert out["DLPD_PASCABAYAR_202501.xlsx"] == (["DLPD"], "FAILED")
    assert out["junk.xlsx"] == ([], "UNCLASSIFIED")


def test_file_months_and_groups(spark):
    rows = [
        ("64_ANEV_20250111-20250120_B000.xlsx", ["LOCATION_CODE\tREAD_DATE\tSUSPECT_NAME"]),
        ("64_ANEV_20250101-20250110_B000.xlsx", ["LOCATION_CODE\tREAD_DATE\tSUSPECT_NAME"]),
        ("64_ANEV_20250101-20250110_B000_REVISI.xlsx", ["LOCATION_CODE\tREAD_DATE\tSUSPECT_NAME"]),
        ("DLPD_PASCABAYAR_2025-03-15.xlsx", ["x"]),
        ("PENGECEKAN_P2TL_UPDATE_B000.xlsx", ["IDPEL\tNAMA"]),
        ("report_20251399.xlsx", ["x"]),
    ]
    df = landed(spark, rows)
    months = {r.FILE_NAME: (r.MONTH, r.PERIOD_START) for r in file_months(df).collect()}
    assert months["64_ANEV_20250111-20250120_B000.xlsx"] == ("202501", "20250111")
    assert months["DLPD_PASCABAYAR_2025-03-15.xlsx"] == ("202503", None)
    assert months["PENGECEKAN_P2TL_UPDATE_B000.xlsx"] == (None, None)
    groups = {(r.DATASET, r.MONTH): r.FILES for r in group_files(df).collect()}
    assert groups[("ANEV", "202501")] == [
        "64_ANEV_20250101-20250110_B000.xlsx",
        "64_ANEV_20250101-20250110_B000_REVISI.xlsx",
        "64_ANEV_20250111-20250120_B000.xlsx",
    ]
    assert ("PENGECEKAN", None) not in groups
