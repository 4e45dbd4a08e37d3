WITH s AS (SELECT DISTINCT LOCATION_CODE FROM readings WHERE MONTH = '202603'),
j AS (
    SELECT s.LOCATION_CODE, l.IDPEL IS NOT NULL AS inspected,
           CASE WHEN upper(coalesce(l.STATUS_KWH, l.UPDATE_STATUS, '')) LIKE '%NORMAL%' THEN 'NORMAL' ELSE 'TEMUAN' END AS outcome
    FROM s LEFT JOIN latest l ON l.IDPEL = s.LOCATION_CODE
),
c AS (
    SELECT count(*) AS S, count(*) FILTER (WHERE inspected) AS I,
           count(*) FILTER (WHERE inspected AND outcome = 'NORMAL') AS N,
           count(*) FILTER (WHERE inspected AND outcome = 'TEMUAN') AS F
    FROM j
)
SELECT '202603' AS MONTH, S AS TOTAL_CUSTOMERS, S AS TOTAL_SUSPECTS, I AS INSPECTED, N AS TOTAL_NORMAL, F AS TOTAL_FINDINGS,
       S - I AS REMAINING,
       CASE WHEN S > 0 THEN I / S * 100.0 ELSE 0.0 END AS PROGRESS_PCT,
       CASE WHEN S > 0 THEN F / S * 100.0 ELSE 0.0 END AS HIT_RATE_PCT
FROM c
