WITH n AS (
    SELECT IDPEL, count(DISTINCT MONTH) AS n FROM postpaid
    WHERE MONTH <= '202603' AND IDPEL IN (SELECT IDPEL FROM postpaid WHERE MONTH = '202603')
    GROUP BY IDPEL
),
t AS (
    SELECT count(*) AS TOTAL, count(*) FILTER (WHERE n > 1) AS REP, coalesce(sum(n - 1), 0) AS OCC FROM n
)
SELECT n AS N_MONTHS, count(*) AS CUSTOMERS, any_value(TOTAL) AS TOTAL, any_value(REP) AS REPEAT, any_value(OCC) AS OCCURRENCES,
       CASE WHEN any_value(TOTAL) > 0 THEN any_value(REP) / any_value(TOTAL) * 100.0 ELSE 0.0 END AS RATE_PCT
FROM n, t GROUP BY n
