WITH m AS (
    SELECT 'CATEGORY' AS DIMENSION, CATEGORY AS VALUE, MONTH, count(DISTINCT LOCATION_CODE) AS n
    FROM readings WHERE MONTH IN ('202601', '202602', '202603') AND CATEGORY <> '' GROUP BY CATEGORY, MONTH
    UNION ALL
    SELECT 'UNITAP', UNITAP, MONTH, count(DISTINCT LOCATION_CODE)
    FROM readings WHERE MONTH IN ('202601', '202602', '202603') AND UNITAP <> '' GROUP BY UNITAP, MONTH
)
SELECT DIMENSION, VALUE, sum(n) AS LOCATIONS_SUM FROM m GROUP BY DIMENSION, VALUE
