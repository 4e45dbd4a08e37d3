-- Offline readings table: last row per (code, READ_DATE, CATEGORY) by file order.
SELECT * EXCLUDE (rn, suspect_key)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY LOCATION_CODE, READ_DATE, CATEGORY ORDER BY SOURCE_FILE DESC, ROW_NO DESC) AS rn
    FROM (
        SELECT
            CASE WHEN regexp_matches(SOURCE_FILE, '(?i)AN{1,2}EV_[0-9]{8}-[0-9]{8}')
                 THEN substr(regexp_extract(SOURCE_FILE, '(?i)AN{1,2}EV_([0-9]{8})-([0-9]{8})', 1), 1, 6) END AS MONTH,
            CASE
                WHEN regexp_full_match(trim(coalesce(LOCATION_CODE, '')), '[0-9]+\.0+')
                    THEN regexp_extract(trim(LOCATION_CODE), '^([0-9]+)\.0+$', 1)
                WHEN regexp_full_match(trim(coalesce(LOCATION_CODE, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
                     AND TRY_CAST(trim(LOCATION_CODE) AS DOUBLE) = floor(TRY_CAST(trim(LOCATION_CODE) AS DOUBLE))
                    THEN CAST(CAST(TRY_CAST(trim(LOCATION_CODE) AS DOUBLE) AS HUGEINT) AS VARCHAR)
                ELSE trim(coalesce(LOCATION_CODE, ''))
            END AS LOCATION_CODE,
            READ_DATE,
            trim(coalesce(LOCATION_NAME, '')) AS LOCATION_NAME,
            trim(coalesce(UNITUPI, '')) AS UNITUPI,
            trim(coalesce(UNITAP, '')) AS UNITAP,
            trim(coalesce(UNITUP, '')) AS UNITUP,
            upper(trim(coalesce(TARIFF, ''))) AS TARIFF,
            POWER,
            trim(coalesce(SUSPECT_NAME, '')) AS SUSPECT_NAME,
            trim(SUSPECT_NAME) AS suspect_key,
            CASE WHEN SUSPECT_NAME IS NULL THEN NULL ELSE coalesce(
                CASE replace(trim(regexp_replace(upper(SUSPECT_NAME), '\s+', ' ', 'g')), ' ', '')
                    WHEN 'ASYMMETRICPOWERBYINSTANT' THEN 'ASYMMETRIC POWER BY INSTANT'
                    WHEN 'INCORRECTPHASEBYINSTANT' THEN 'INCORRECT PHASE BY INSTANT'
                    WHEN 'OVERCURRENTBYINSTANT' THEN 'OVER CURRENT BY INSTANT'
                    WHEN 'OVERVOLTAGEBYINSTANT' THEN 'OVER VOLTAGE BY INSTANT'
                    WHEN 'REVERSALBYINSTANT' THEN 'REVERSAL BY INSTANT'
                    WHEN 'TIMEDIFFERENCE-INSTANT' THEN 'TIME DIFFERENCE - INSTANT'
                    WHEN 'UNBALANCECURRENTBYINSTANT' THEN 'UNBALANCE CURRENT BY INSTANT'
                    WHEN 'UNDERVOLTAGEBYINSTANT' THEN 'UNDER VOLTAGE BY INSTANT'
                    WHEN 'VOLTAGEDIP-INSTANT' THEN 'VOLTAGE DIP - INSTANT'
                END,
                trim(regexp_replace(upper(SUSPECT_NAME), '\s+', ' ', 'g'))) END AS CATEGORY,
            VOLTAGE_L1, VOLTAGE_L2, VOLTAGE_L3, CURRENT_L1, CURRENT_L2, CURRENT_L3, CURRENT_N,
            POWER_FACTOR_TOTAL, ACTIVE_POWER_L1, ACTIVE_POWER_L2, ACTIVE_POWER_L3,
            SOURCE_FILE, ROW_NO
        FROM meter_readings
    )
    WHERE MONTH IS NOT NULL AND LOCATION_CODE <> ''
)
WHERE rn = 1
