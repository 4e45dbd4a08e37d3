SELECT count(*) AS TOTAL_LOCATIONS,
       count(*) FILTER (WHERE n > 1) AS REPEAT_LOCATIONS,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS REPEAT_OCCURRENCES,
       CASE WHEN count(*) FILTER (WHERE n > 1) > 0
            THEN coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) / (count(*) FILTER (WHERE n > 1)) ELSE 0.0 END AS AVG_OCCURRENCES,
       coalesce(max(n), 0) AS MAX_MONTHS
FROM (SELECT LOCATION_CODE, count(DISTINCT MONTH) AS n FROM readings WHERE MONTH <= '202603' GROUP BY LOCATION_CODE)
