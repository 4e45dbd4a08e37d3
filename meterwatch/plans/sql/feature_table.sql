SELECT LOCATION_CODE,
    avg(CAST(POWER AS DOUBLE)) AS POWER,
    avg(CAST(VOLTAGE_L1 AS DOUBLE)) AS VOLTAGE_L1,
    avg(CAST(VOLTAGE_L2 AS DOUBLE)) AS VOLTAGE_L2,
    avg(CAST(VOLTAGE_L3 AS DOUBLE)) AS VOLTAGE_L3,
    avg(CAST(CURRENT_L1 AS DOUBLE)) AS CURRENT_L1,
    avg(CAST(CURRENT_L2 AS DOUBLE)) AS CURRENT_L2,
    avg(CAST(CURRENT_L3 AS DOUBLE)) AS CURRENT_L3,
    avg(CAST(CURRENT_N AS DOUBLE)) AS CURRENT_N,
    avg(CAST(POWER_FACTOR_TOTAL AS DOUBLE)) AS POWER_FACTOR_TOTAL,
    avg(CAST(ACTIVE_POWER_L1 AS DOUBLE)) AS ACTIVE_POWER_L1,
    avg(CAST(ACTIVE_POWER_L2 AS DOUBLE)) AS ACTIVE_POWER_L2,
    avg(CAST(ACTIVE_POWER_L3 AS DOUBLE)) AS ACTIVE_POWER_L3,
    count(DISTINCT CASE WHEN CATEGORY <> '' THEN CATEGORY END) AS TARGET
FROM readings WHERE MONTH <= '202603'
GROUP BY LOCATION_CODE
