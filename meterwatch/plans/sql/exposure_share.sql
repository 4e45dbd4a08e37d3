WITH c AS (
    SELECT 'UNITAP' AS DIMENSION, UNITAP AS VALUE, count(DISTINCT LOCATION_CODE) AS LOCATIONS
    FROM readings WHERE MONTH = '202603' AND UNITAP <> '' GROUP BY UNITAP
    UNION ALL
    SELECT 'CATEGORY', CATEGORY, count(DISTINCT LOCATION_CODE)
    FROM readings WHERE MONTH = '202603' AND CATEGORY <> '' GROUP BY CATEGORY
)
SELECT DIMENSION, VALUE, LOCATIONS, LOCATIONS / sum(LOCATIONS) OVER (PARTITION BY DIMENSION) * 100.0 AS SHARE_PCT
FROM c
