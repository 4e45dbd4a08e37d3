SELECT count(*) AS N_READINGS, avg(POWER_FACTOR_TOTAL) AS AVG_POWER_FACTOR, avg(VOLTAGE_L1) AS AVG_VOLTAGE_L1
FROM readings WHERE MONTH = '202603' AND LOCATION_CODE = '520000000042'
