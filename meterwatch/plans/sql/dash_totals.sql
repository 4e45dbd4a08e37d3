SELECT count(*) AS N_ROWS, count(DISTINCT LOCATION_CODE) AS N_LOCATIONS,
       count(DISTINCT CASE WHEN UNITUP <> '' THEN UNITUP END) AS N_UNITS,
       count(DISTINCT CASE WHEN CATEGORY <> '' THEN CATEGORY END) AS N_CATEGORIES
FROM readings
