SELECT MONTH, REGU, count(*) AS INSPECTIONS,
       count(DISTINCT CASE WHEN IDPEL <> '' THEN IDPEL END) AS CUSTOMERS,
       count(DISTINCT CASE WHEN NAMA_PETUGAS <> '' THEN NAMA_PETUGAS END) AS OFFICERS,
       count(*) FILTER (WHERE upper(trim(coalesce(DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL')) AS FINDINGS,
       count(*) FILTER (WHERE upper(trim(coalesce(DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL')) / count(*) * 100.0 AS FINDING_RATE_PCT
FROM inspections WHERE MONTH IS NOT NULL
GROUP BY MONTH, REGU
