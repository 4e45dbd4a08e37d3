WITH n AS (
    SELECT LOCATION_CODE, count(DISTINCT MONTH) AS n FROM readings WHERE MONTH <= '202603' GROUP BY LOCATION_CODE
),
c AS (
    SELECT DISTINCT CATEGORY, LOCATION_CODE FROM readings WHERE MONTH <= '202603' AND CATEGORY <> ''
)
SELECT CATEGORY, count(*) AS LOCATIONS, count(*) FILTER (WHERE n > 1) AS REPEAT_LOCATIONS,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS REPEAT_OCCURRENCES
FROM c JOIN n USING (LOCATION_CODE)
GROUP BY CATEGORY
