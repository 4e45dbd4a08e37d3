SELECT SUSPECT_NAME, CATEGORY,
       coalesce(CATEGORY IN ('ASYMMETRIC POWER BY INSTANT', 'INCORRECT PHASE BY INSTANT', 'OVER CURRENT BY INSTANT',
           'OVER VOLTAGE BY INSTANT', 'REVERSAL BY INSTANT', 'TIME DIFFERENCE - INSTANT', 'UNBALANCE CURRENT BY INSTANT',
           'UNDER VOLTAGE BY INSTANT', 'VOLTAGE DIP - INSTANT'), false) AS IS_STANDARD,
       N_ROWS
FROM (
    SELECT SUSPECT_NAME, count(*) AS N_ROWS,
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
            trim(regexp_replace(upper(SUSPECT_NAME), '\s+', ' ', 'g'))) END AS CATEGORY
    FROM meter_readings GROUP BY SUSPECT_NAME
)
