WITH p AS (
    SELECT trim(UNITAP) AS UNITAP, trim(UNITUPI) AS UNITUPI FROM billing_prepaid
    UNION ALL SELECT trim(UNITAP), trim(UNITUPI) FROM location_sources
    UNION ALL SELECT trim(UNITAP), trim(UNITUPI) FROM meter_readings
),
c AS (SELECT UNITAP, UNITUPI, count(*) AS n FROM p WHERE UNITAP <> '' AND UNITUPI <> '' GROUP BY UNITAP, UNITUPI)
SELECT UNITAP, arg_min(UNITUPI, (-n, UNITUPI)) AS UNITUPI, max(n) AS N_ROWS, count(*) AS N_VALUES
FROM c GROUP BY UNITAP
