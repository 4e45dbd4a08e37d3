SELECT 'TARIFF' AS DIMENSION, TARIFF AS VALUE, count(*) AS N_ROWS
FROM readings WHERE MONTH = '202603' AND TARIFF <> '' GROUP BY TARIFF
UNION ALL
SELECT 'CATEGORY', CATEGORY, count(*)
FROM readings WHERE MONTH = '202603' AND CATEGORY <> '' GROUP BY CATEGORY
