SELECT LOCATION_CODE, READ_DATE, LOCATION_NAME, UNITUPI, UNITAP, UNITUP, TARIFF, POWER, CATEGORY,
       VOLTAGE_L1, VOLTAGE_L2, VOLTAGE_L3, CURRENT_L1, CURRENT_L2, CURRENT_L3, CURRENT_N, POWER_FACTOR_TOTAL,
       ACTIVE_POWER_L1, ACTIVE_POWER_L2, ACTIVE_POWER_L3, SOURCE_FILE, ROW_NO, MONTH AS MONTH_KEY
FROM detail
