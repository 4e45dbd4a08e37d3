WITH c AS (SELECT DISTINCT IDPEL FROM postpaid WHERE MONTH = '202603'),
m AS (SELECT IDPEL, bool_or(VALID) AS v FROM master GROUP BY IDPEL)
SELECT count(*) AS TOTAL, count(m.IDPEL) AS IN_MASTER, count(*) FILTER (WHERE m.v) AS WITH_VALID,
       count(*) - count(*) FILTER (WHERE m.v) AS UNMAPPED
FROM c LEFT JOIN m USING (IDPEL)
