WITH r AS (SELECT * FROM readings WHERE MONTH = '202603' AND LOCATION_CODE = '520000000042' AND READ_DATE IS NOT NULL)
SELECT * FROM (
    SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'VOLTAGE_L1' AS SERIES, VOLTAGE_L1 AS VALUE FROM r
    UNION ALL SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'VOLTAGE_L2', VOLTAGE_L2 FROM r
    UNION ALL SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'VOLTAGE_L3', VOLTAGE_L3 FROM r
    UNION ALL SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'CURRENT_L1', CURRENT_L1 FROM r
    UNION ALL SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'CURRENT_L2', CURRENT_L2 FROM r
    UNION ALL SELECT SOURCE_FILE, ROW_NO, READ_DATE, 'CURRENT_L3', CURRENT_L3 FROM r
) WHERE VALUE IS NOT NULL
