WITH cells AS (
    FROM (UNPIVOT (SELECT 'suspect_anev' AS DATASET, MONTH, coalesce(COLUMNS(* EXCLUDE MONTH)::VARCHAR, '') FROM readings)
          ON COLUMNS(* EXCLUDE (DATASET, MONTH)) INTO NAME COLUMN_NAME VALUE v)
    UNION ALL
    FROM (UNPIVOT (SELECT 'dlpd_pascabayar' AS DATASET, MONTH, coalesce(COLUMNS(* EXCLUDE MONTH)::VARCHAR, '') FROM postpaid)
          ON COLUMNS(* EXCLUDE (DATASET, MONTH)) INTO NAME COLUMN_NAME VALUE v)
    UNION ALL
    FROM (UNPIVOT (SELECT 'dlpd_prabayar' AS DATASET, MONTH, coalesce(COLUMNS(* EXCLUDE MONTH)::VARCHAR, '') FROM prepaid)
          ON COLUMNS(* EXCLUDE (DATASET, MONTH)) INTO NAME COLUMN_NAME VALUE v)
    UNION ALL
    FROM (UNPIVOT (SELECT 'pengecekan' AS DATASET, coalesce(MONTH, '') AS MONTH, coalesce(COLUMNS(* EXCLUDE MONTH)::VARCHAR, '') FROM inspections)
          ON COLUMNS(* EXCLUDE (DATASET, MONTH)) INTO NAME COLUMN_NAME VALUE v)
    UNION ALL
    FROM (UNPIVOT (SELECT 'customer_location' AS DATASET, MONTH, coalesce(COLUMNS(* EXCLUDE MONTH)::VARCHAR, '') FROM master)
          ON COLUMNS(* EXCLUDE (DATASET, MONTH)) INTO NAME COLUMN_NAME VALUE v)
), profile AS (
    SELECT DATASET, MONTH AS PERIOD, COLUMN_NAME, count(*) AS N_ROWS, count(*) FILTER (coalesce(v, '') = '') AS N_MISSING,
           count(DISTINCT CASE v WHEN '-0.0' THEN '0.0' ELSE v END) FILTER (v <> '') AS N_DISTINCT, N_MISSING / N_ROWS * 100.0 AS MISSING_PCT
    FROM cells GROUP BY ALL
)
SELECT p.*, (SELECT arg_max(b.MISSING_PCT, b.PERIOD) FROM profile b
             WHERE b.DATASET = p.DATASET AND b.COLUMN_NAME = p.COLUMN_NAME AND b.PERIOD <> '' AND b.PERIOD < p.PERIOD) AS PREVIOUS_PCT
FROM profile p
