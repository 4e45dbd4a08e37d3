SELECT UNITUP, count(DISTINCT IDPEL) AS TOTAL,
       count(*) FILTER (WHERE STATUS = 'NORMAL') AS NORMAL,
       count(*) FILTER (WHERE STATUS = 'TEMUAN') AS TEMUAN,
       count(*) FILTER (WHERE STATUS = 'BELUM') AS BELUM,
       count(DISTINCT IDPEL) - count(*) FILTER (WHERE STATUS = 'BELUM') AS INSPECTED,
       count(DISTINCT IDPEL) FILTER (WHERE TRY_CAST(trim(DLPD) AS DOUBLE) < 40) AS DLPD_LT40,
       count(DISTINCT IDPEL) FILTER (WHERE TRY_CAST(trim(DLPD) AS DOUBLE) = 0) AS DLPD_ZERO,
       (count(DISTINCT IDPEL) - count(*) FILTER (WHERE STATUS = 'BELUM')) / count(DISTINCT IDPEL) * 100.0 AS INSPECTED_PCT
FROM status WHERE MONTH = '202603'
GROUP BY UNITUP
