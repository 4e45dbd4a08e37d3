"""Declared schemas of the landed source tables.

Reading with a declared schema keeps a job from depending on schema inference,
and lets a streaming reader start before any file arrives.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

METER_READINGS = _schema(
    ("READ_DATE", TS), ("LOCATION_CODE", S), ("LOCATION_NAME", S), ("UNITUPI", S),
    ("UNITAP", S), ("UNITUP", S), ("TARIFF", S), ("POWER", I), ("SUSPECT_NAME", S),
    ("VOLTAGE_L1", D), ("VOLTAGE_L2", D), ("VOLTAGE_L3", D),
    ("CURRENT_L1", D), ("CURRENT_L2", D), ("CURRENT_L3", D), ("CURRENT_N", D),
    ("POWER_FACTOR_TOTAL", D), ("ACTIVE_POWER_L1", D), ("ACTIVE_POWER_L2", D),
    ("ACTIVE_POWER_L3", D), ("SOURCE_FILE", S), ("ROW_NO", L),
)

BILLING_POSTPAID = _schema(
    ("THBLREK", S), ("IDPEL", S), ("NAMA", S), ("ALAMAT", S), ("UNITAP", S), ("UNITUP", S),
    ("TARIF", S), ("DAYA", L), ("RPTAG", D), ("PEMKWH", D), ("JAMNYALA", D), ("DLPD", S),
    ("DLPD_LM", S), ("DLPD_FKM", S), ("DLPD_KVARH", S), ("DLPD_3BLN", S),
    ("DLPD_TGLBACA", TS), ("SOURCE_FILE", S), ("ROW_NO", L),
)

BILLING_PREPAID = _schema(
    ("IDPEL", S), ("THBL", S), ("UNITUPI", S), ("UNITAP", S), ("UNITUP", S), ("DAYA", L),
    ("TARIF", S), ("KRITERIA", S), ("NAMA", S), ("ALAMAT", S), ("KOORDINAT_X", S),
    ("KOORDINAT_Y", S), ("MEREK_METER", S), ("BELI_TOKEN_AKHIR", TS), ("JML_P2TL", I),
    ("DLPD", S), ("KETERANGAN", S), ("STATUS_PERIKSA", S), ("SOURCE_FILE", S), ("ROW_NO", L),
)

FIELD_INSPECTIONS = _schema(
    ("ID_P2TL", S), ("IDPEL", S), ("NAMA", S), ("TARIF", S), ("DAYA", L), ("LATITUDE", S),
    ("LONGITUDE", S), ("WAKTU_PERIKSA", TS), ("BULAN", S), ("UNIT_ULP", S), ("UNIT_UP3", S),
    ("UNIT_UID", S), ("DLPD", S), ("REGU", S), ("STATUS_KWH", S), ("UPDATE_STATUS", S),
    ("NAMA_PETUGAS", S), ("CATATAN", S), ("TINDAKLANJUT_PEMERIKSAAN", S), ("KWH_TS", D),
    ("RUPIAH_TS", D), ("SOURCE_FILE", S), ("ROW_NO", L),
)

LOCATION_SOURCES = _schema(
    ("IDPEL", S), ("UNITUPI", S), ("UNITAP", S), ("UNITUP", S), ("KOORDINAT_X", S),
    ("KOORDINAT_Y", S), ("LATITUDE", S), ("LONGITUDE", S), ("SOURCE_FILE", S), ("ROW_NO", L),
)

LANDED_FILES = _schema(
    ("FILE_ID", L), ("FILE_NAME", S), ("SHEET_NAME", S), ("LANDED_AT", TimestampType()),
    ("BYTE_SIZE", L), ("LEAD_ROWS", ArrayType(S)),
)

LANDED = {
    "meter_readings": METER_READINGS,
    "billing_postpaid": BILLING_POSTPAID,
    "billing_prepaid": BILLING_PREPAID,
    "field_inspections": FIELD_INSPECTIONS,
    "location_sources": LOCATION_SOURCES,
    "landed_files": LANDED_FILES,
}
