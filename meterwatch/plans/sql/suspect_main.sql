SELECT MONTH AS MONTH_KEY, CATEGORY, count(DISTINCT LOCATION_CODE) AS PELANGGAN, count(*) AS FREKUENSI
FROM detail WHERE CATEGORY IS NOT NULL GROUP BY MONTH, CATEGORY
