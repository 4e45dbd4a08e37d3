WITH d AS (
    SELECT 'suspect_anev' AS DATASET, count(*) AS ROW_COUNT, count(*) > 0 AS AVAILABLE,
           count(DISTINCT CASE WHEN trim(MONTH) <> '' THEN MONTH END) AS N_MONTHS, ['MONTH', 'LOCATION_CODE', 'READ_DATE', 'LOCATION_NAME', 'UNITUPI', 'UNITAP', 'UNITUP', 'TARIFF', 'POWER', 'SUSPECT_NAME', 'CATEGORY', 'VOLTAGE_L1', 'VOLTAGE_L2', 'VOLTAGE_L3', 'CURRENT_L1', 'CURRENT_L2', 'CURRENT_L3', 'CURRENT_N', 'POWER_FACTOR_TOTAL', 'ACTIVE_POWER_L1', 'ACTIVE_POWER_L2', 'ACTIVE_POWER_L3', 'SOURCE_FILE', 'ROW_NO'] AS COLUMNS FROM readings
    UNION ALL
    SELECT 'dlpd_pascabayar' AS DATASET, count(*) AS ROW_COUNT, count(*) > 0 AS AVAILABLE,
           count(DISTINCT CASE WHEN trim(MONTH) <> '' THEN MONTH END) AS N_MONTHS, ['MONTH', 'IDPEL', 'NAMA', 'ALAMAT', 'UNITUPI', 'UNITAP', 'UNITUP', 'TARIF', 'DAYA', 'RPTAG', 'PEMKWH', 'JAMNYALA', 'DLPD', 'DLPD_LM', 'DLPD_FKM', 'DLPD_KVARH', 'DLPD_3BLN', 'DLPD_TGLBACA', 'LATITUDE', 'LONGITUDE', 'SOURCE_FILE', 'ROW_NO'] AS COLUMNS FROM postpaid
    UNION ALL
    SELECT 'dlpd_prabayar' AS DATASET, count(*) AS ROW_COUNT, count(*) > 0 AS AVAILABLE,
           count(DISTINCT CASE WHEN trim(MONTH) <> '' THEN MONTH END) AS N_MONTHS, ['MONTH', 'IDPEL', 'NAMA', 'ALAMAT', 'UNITUPI', 'UNITAP', 'UNITUP', 'TARIF', 'DAYA', 'KRITERIA', 'MEREK_METER', 'BELI_TOKEN_AKHIR', 'JML_P2TL', 'DLPD', 'KETERANGAN', 'STATUS_PERIKSA', 'LATITUDE', 'LONGITUDE', 'SOURCE_FILE', 'ROW_NO'] AS COLUMNS FROM prepaid
    UNION ALL
    SELECT 'pengecekan' AS DATASET, count(*) AS ROW_COUNT, count(*) > 0 AS AVAILABLE,
           count(DISTINCT CASE WHEN trim(MONTH) <> '' THEN MONTH END) AS N_MONTHS, ['ID_P2TL', 'IDPEL', 'MONTH', 'WAKTU_PERIKSA', 'NAMA', 'TARIF', 'DAYA', 'UNITUPI', 'UNITAP', 'UNITUP', 'DLPD', 'REGU', 'STATUS_KWH', 'UPDATE_STATUS', 'NAMA_PETUGAS', 'CATATAN', 'TINDAKLANJUT_PEMERIKSAAN', 'KWH_TS', 'RUPIAH_TS', 'LATITUDE', 'LONGITUDE', 'SOURCE_FILE', 'ROW_NO'] AS COLUMNS FROM inspections
    UNION ALL
    SELECT 'customer_location' AS DATASET, count(*) AS ROW_COUNT, count(*) > 0 AS AVAILABLE,
           count(DISTINCT CASE WHEN trim(MONTH) <> '' THEN MONTH END) AS N_MONTHS, ['MONTH', 'IDPEL', 'UNITUPI', 'UNITAP', 'UNITUP', 'LATITUDE', 'LONGITUDE', 'VALID', 'PRIORITY', 'SOURCE_FILE'] AS COLUMNS FROM master
),
m AS (
    SELECT MONTH FROM readings WHERE trim(MONTH) <> ''
    UNION ALL
    SELECT MONTH FROM postpaid WHERE trim(MONTH) <> ''
    UNION ALL
    SELECT MONTH FROM prepaid WHERE trim(MONTH) <> ''
    UNION ALL
    SELECT MONTH FROM inspections WHERE trim(MONTH) <> ''
    UNION ALL
    SELECT MONTH FROM master WHERE trim(MONTH) <> ''
)
SELECT * FROM d
UNION ALL
SELECT 'TOTAL', (SELECT sum(ROW_COUNT) FROM d), (SELECT bool_or(AVAILABLE) FROM d), (SELECT count(DISTINCT MONTH) FROM m),
       CAST([] AS VARCHAR[])
