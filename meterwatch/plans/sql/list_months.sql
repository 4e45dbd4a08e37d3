WITH m AS (
    SELECT DISTINCT 'suspect_anev' AS DATASET, MONTH FROM readings
    UNION SELECT 'dlpd_pascabayar', MONTH FROM postpaid
    UNION SELECT 'dlpd_prabayar', MONTH FROM prepaid
    UNION SELECT 'pengecekan', MONTH FROM inspections
    UNION SELECT 'customer_location', MONTH FROM master
)
SELECT DATASET, MONTH, MONTH = max(MONTH) OVER (PARTITION BY DATASET) AS IS_LATEST
FROM m WHERE regexp_full_match(MONTH, '[0-9]{6}')
