WITH rep AS (
    SELECT IDPEL, count(DISTINCT MONTH) AS REPEAT FROM postpaid
    WHERE MONTH BETWEEN '202510' AND '202603' GROUP BY IDPEL
),
c AS (
    SELECT s.*, coalesce(rep.REPEAT, 1) AS REPEAT FROM status s LEFT JOIN rep USING (IDPEL)
    WHERE s.MONTH = '202603' AND (s.IDPEL ILIKE '%ra%' OR s.NAMA ILIKE '%ra%' OR s.ALAMAT ILIKE '%ra%')
)
SELECT IDPEL, NAMA, UNITUP, DLPD, STATUS, REPEAT,
       V_STATUS_KWH AS STATUS_KWH, V_NAMA_PETUGAS AS NAMA_PETUGAS, V_LAST_TIME AS LAST_TIME,
       (SELECT count(*) FROM c WHERE REPEAT = 2) AS TOTAL
FROM c WHERE REPEAT = 2
ORDER BY UNITUP, NAMA, IDPEL
LIMIT 50
