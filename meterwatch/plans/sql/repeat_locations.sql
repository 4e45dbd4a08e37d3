SELECT LOCATION_CODE, count(DISTINCT MONTH) AS N_MONTHS, count(*) AS N_READINGS
FROM readings GROUP BY LOCATION_CODE HAVING count(DISTINCT MONTH) > 1
