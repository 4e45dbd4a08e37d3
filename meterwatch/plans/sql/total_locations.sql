SELECT '202603' AS MONTH, count(DISTINCT LOCATION_CODE) AS TOTAL_LOCATIONS
FROM readings WHERE MONTH = '202603'
