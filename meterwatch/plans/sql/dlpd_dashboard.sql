SELECT count(DISTINCT IDPEL) AS TOTAL,
       count(*) FILTER (WHERE STATUS = 'NORMAL') AS NORMAL,
       count(*) FILTER (WHERE STATUS = 'TEMUAN') AS TEMUAN,
       count(*) FILTER (WHERE STATUS = 'BELUM') AS BELUM,
       count(DISTINCT IDPEL) - count(*) FILTER (WHERE STATUS = 'BELUM') AS INSPECTED,
       CASE WHEN count(*) > 0 THEN (count(DISTINCT IDPEL) - count(*) FILTER (WHERE STATUS = 'BELUM')) / count(DISTINCT IDPEL) * 100.0 ELSE 0.0 END AS PROGRESS_PCT
FROM status WHERE MONTH = '202603'
