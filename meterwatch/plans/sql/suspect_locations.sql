SELECT LOCATION_CODE, min(LOCATION_NAME) AS LOCATION_NAME, min(UNITUPI) AS UNITUPI, min(UNITAP) AS UNITAP,
       min(UNITUP) AS UNITUP, min(TARIFF) AS TARIFF, min(POWER) AS POWER,
       coalesce(string_agg(DISTINCT CASE WHEN CATEGORY <> '' THEN CATEGORY END, ', ' ORDER BY CASE WHEN CATEGORY <> '' THEN CATEGORY END), '') AS CATEGORIES,
       count(*) AS N_READINGS
FROM readings WHERE MONTH = '202603'
GROUP BY LOCATION_CODE
