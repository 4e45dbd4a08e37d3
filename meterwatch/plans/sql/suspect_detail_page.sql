WITH m AS (SELECT * FROM readings WHERE MONTH = '202603'),
ins AS (
    SELECT IDPEL, arg_max(STATUS_KWH, (WAKTU_PERIKSA, SOURCE_FILE, ROW_NO)) AS STATUS_KWH, max(WAKTU_PERIKSA) AS WAKTU_PERIKSA
    FROM inspections
    WHERE IDPEL <> '' AND WAKTU_PERIKSA >= TIMESTAMP '2026-03-01' AND WAKTU_PERIKSA < TIMESTAMP '2026-04-01'
    GROUP BY IDPEL
),
p AS (
    SELECT *, CAST(row_number() OVER (ORDER BY READ_DATE DESC NULLS LAST, LOCATION_CODE, SOURCE_FILE, ROW_NO) AS INTEGER) AS POS
    FROM m
)
SELECT POS, p.LOCATION_CODE, READ_DATE, CATEGORY, UNITUP,
       CASE WHEN ins.IDPEL IS NOT NULL THEN 'SUDAH_PERIKSA' ELSE 'BELUM_PERIKSA' END AS INSPECTION,
       ins.STATUS_KWH, ins.WAKTU_PERIKSA, SOURCE_FILE, ROW_NO, (SELECT count(*) FROM m) AS TOTAL
FROM p LEFT JOIN ins ON ins.IDPEL = p.LOCATION_CODE
WHERE POS <= 100
