WITH billing AS (
    SELECT MONTH AS MONTH_KEY, IDPEL FROM postpaid_last
    UNION ALL SELECT MONTH, IDPEL FROM prepaid_last
),
b AS (SELECT MONTH_KEY, count(DISTINCT IDPEL) AS C FROM billing GROUP BY MONTH_KEY),
r AS (SELECT MONTH AS MONTH_KEY, count(DISTINCT LOCATION_CODE) AS S FROM detail GROUP BY MONTH),
i AS (
    SELECT MONTH AS MONTH_KEY, count(DISTINCT CASE WHEN IDPEL <> '' THEN IDPEL END) AS I,
           count(*) FILTER (WHERE upper(trim(coalesce(DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL')) AS F
    FROM inspections WHERE MONTH IS NOT NULL GROUP BY MONTH
),
k AS (SELECT MONTH_KEY FROM b UNION SELECT MONTH_KEY FROM r UNION SELECT MONTH_KEY FROM i),
j AS (
    SELECT k.MONTH_KEY, coalesce(C, 0) AS C, coalesce(S, 0) AS S, coalesce(I, 0) AS I, coalesce(F, 0) AS F
    FROM k LEFT JOIN b USING (MONTH_KEY) LEFT JOIN r USING (MONTH_KEY) LEFT JOIN i USING (MONTH_KEY)
)
SELECT MONTH_KEY, C AS TOTAL_CUSTOMERS, S AS TOTAL_SUSPECTS, greatest(I - F, 0) AS TOTAL_NORMAL, F AS TOTAL_FINDINGS,
       greatest(S - I, 0) AS REMAINING_INSPECTION,
       CASE WHEN S > 0 THEN I / S * 100.0 ELSE 0.0 END AS PROGRESS_PCT,
       CASE WHEN I > 0 THEN F / I * 100.0 ELSE 0.0 END AS HIT_RATE_PCT
FROM j
