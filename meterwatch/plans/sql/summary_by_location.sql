SELECT LOCATION_CODE, LOCATION_NAME, UNITUPI, UNITAP, UNITUP, TARIFF, POWER, count(*) AS N_READINGS
FROM readings
GROUP BY LOCATION_CODE, LOCATION_NAME, UNITUPI, UNITAP, UNITUP, TARIFF, POWER
