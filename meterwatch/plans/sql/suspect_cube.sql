SELECT MONTH, LEVEL, UNIT, t AS TARIFF, c AS CATEGORY,
       count(DISTINCT LOCATION_CODE) AS LOCATIONS, count(*) AS READINGS
FROM (
    SELECT *, 'ALL' AS LEVEL, NULL AS UNIT FROM readings
    UNION ALL SELECT *, 'UNITUPI', UNITUPI FROM readings WHERE UNITUPI <> ''
    UNION ALL SELECT *, 'UNITAP', UNITAP FROM readings WHERE UNITAP <> ''
    UNION ALL SELECT *, 'UNITUP', UNITUP FROM readings WHERE UNITUP <> ''
), unnest(CASE WHEN TARIFF <> '' THEN [NULL, TARIFF] ELSE [NULL] END) AS a(t),
   unnest(CASE WHEN CATEGORY <> '' THEN [NULL, CATEGORY] ELSE [NULL] END) AS b(c)
GROUP BY ALL
