SELECT UNITAP, count(*) AS LOCATIONS, count(*) FILTER (WHERE n > 1) AS REPEAT_LOCATIONS,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS REPEAT_OCCURRENCES
FROM (
    SELECT UNITAP, LOCATION_CODE, count(DISTINCT MONTH) AS n
    FROM readings WHERE MONTH <= '202603' AND UNITAP <> ''
    GROUP BY UNITAP, LOCATION_CODE
)
GROUP BY UNITAP
