SELECT MONTH AS MONTH_KEY, LOCATION_CODE, LOCATION_NAME, UNITUPI, UNITAP, UNITUP, TARIFF, POWER,
    count(*) FILTER (WHERE CATEGORY = 'ASYMMETRIC POWER BY INSTANT' AND READ_DATE IS NOT NULL) AS ASYMMETRIC_POWER_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'INCORRECT PHASE BY INSTANT' AND READ_DATE IS NOT NULL) AS INCORRECT_PHASE_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'OVER CURRENT BY INSTANT' AND READ_DATE IS NOT NULL) AS OVER_CURRENT_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'OVER VOLTAGE BY INSTANT' AND READ_DATE IS NOT NULL) AS OVER_VOLTAGE_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'REVERSAL BY INSTANT' AND READ_DATE IS NOT NULL) AS REVERSAL_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'TIME DIFFERENCE - INSTANT' AND READ_DATE IS NOT NULL) AS TIME_DIFFERENCE_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'UNBALANCE CURRENT BY INSTANT' AND READ_DATE IS NOT NULL) AS UNBALANCE_CURRENT_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'UNDER VOLTAGE BY INSTANT' AND READ_DATE IS NOT NULL) AS UNDER_VOLTAGE_BY_INSTANT,
    count(*) FILTER (WHERE CATEGORY = 'VOLTAGE DIP - INSTANT' AND READ_DATE IS NOT NULL) AS VOLTAGE_DIP_INSTANT,
    count(*) FILTER (WHERE CATEGORY IN ('ASYMMETRIC POWER BY INSTANT', 'INCORRECT PHASE BY INSTANT', 'OVER CURRENT BY INSTANT',
        'OVER VOLTAGE BY INSTANT', 'REVERSAL BY INSTANT', 'TIME DIFFERENCE - INSTANT', 'UNBALANCE CURRENT BY INSTANT',
        'UNDER VOLTAGE BY INSTANT', 'VOLTAGE DIP - INSTANT') AND READ_DATE IS NOT NULL) AS GRAND_TOTAL
FROM detail
WHERE MONTH IS NOT NULL AND LOCATION_CODE IS NOT NULL AND LOCATION_NAME IS NOT NULL AND UNITUPI IS NOT NULL
  AND UNITAP IS NOT NULL AND UNITUP IS NOT NULL AND TARIFF IS NOT NULL AND POWER IS NOT NULL
GROUP BY MONTH, LOCATION_CODE, LOCATION_NAME, UNITUPI, UNITAP, UNITUP, TARIFF, POWER
