SELECT MONTH, UNITUP, count(DISTINCT IDPEL) AS TOTAL,
       count(DISTINCT CASE WHEN STATUS <> 'BELUM' THEN IDPEL END) AS INSPECTED,
       count(DISTINCT CASE WHEN STATUS <> 'BELUM' THEN IDPEL END) / count(DISTINCT IDPEL) * 100.0 AS INSPECTED_PCT
FROM status WHERE MONTH BETWEEN '202504' AND '202603'
GROUP BY MONTH, UNITUP
