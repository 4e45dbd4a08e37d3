WITH c AS (SELECT * FROM status WHERE MONTH = '202603'),
rep AS (
    SELECT IDPEL, count(DISTINCT MONTH) AS REPEAT FROM postpaid
    WHERE MONTH BETWEEN '202510' AND '202603' GROUP BY IDPEL
)
SELECT IDPEL, NAMA, UNITUP, DLPD, STATUS, coalesce(REPEAT, 1) AS REPEAT,
       V_STATUS_KWH AS STATUS_KWH, V_NAMA_PETUGAS AS NAMA_PETUGAS, V_LAST_TIME AS LAST_TIME,
       (SELECT count(*) FROM c) AS TOTAL
FROM c LEFT JOIN rep USING (IDPEL)
ORDER BY UNITUP, NAMA, IDPEL
LIMIT 50 OFFSET 50
