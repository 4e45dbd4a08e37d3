SELECT count(*) AS TOTAL_LOCATIONS,
       count(*) FILTER (WHERE n > 1) AS REPEAT_LOCATIONS,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS REPEAT_OCCURRENCES,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n > 1)) / count(*) * 100.0 ELSE 0.0 END AS REPEAT_RATE_PCT
FROM (SELECT LOCATION_CODE, count(DISTINCT MONTH) AS n FROM readings WHERE MONTH <= '202603' GROUP BY LOCATION_CODE)
