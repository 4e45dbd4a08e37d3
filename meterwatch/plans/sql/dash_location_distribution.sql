SELECT LOCATION_NAME, count(*) AS N_ROWS FROM readings GROUP BY LOCATION_NAME
