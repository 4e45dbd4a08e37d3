SELECT IDPEL, count(DISTINCT MONTH) AS REPEAT FROM postpaid
WHERE MONTH BETWEEN '202510' AND '202603'
  AND IDPEL IN (SELECT IDPEL FROM postpaid WHERE MONTH = '202603')
GROUP BY IDPEL HAVING count(DISTINCT MONTH) = 3
