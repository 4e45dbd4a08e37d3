WITH visits AS (
    SELECT IDPEL, MONTH, count(*) AS n, max(WAKTU_PERIKSA) AS latest,
           count(*) FILTER (upper(trim(coalesce(DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL')) AS found
    FROM inspections WHERE IDPEL <> '' AND MONTH IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT LOCATION_CODE AS IDPEL, MONTH, count(*) AS n,
           coalesce(list_sort(list(DISTINCT CATEGORY) FILTER (CATEGORY <> '')), []) AS categories
    FROM readings GROUP BY ALL
), pairs AS (
    SELECT IDPEL, MONTH FROM postpaid UNION SELECT IDPEL, MONTH FROM prepaid
    UNION SELECT IDPEL, MONTH FROM visits UNION SELECT IDPEL, MONTH FROM flagged
)
SELECT p.IDPEL, p.MONTH,
       (p.IDPEL, p.MONTH) IN (SELECT (IDPEL, MONTH) FROM postpaid) AS POSTPAID,
       (p.IDPEL, p.MONTH) IN (SELECT (IDPEL, MONTH) FROM prepaid) AS PREPAID,
       coalesce(f.n, 0) AS N_READINGS, coalesce(f.categories, []) AS CATEGORIES,
       coalesce(v.n, 0) AS N_INSPECTIONS, coalesce(v.found, 0) AS N_FINDINGS,
       (SELECT max(e.latest) FROM visits e WHERE e.IDPEL = p.IDPEL AND e.MONTH <= p.MONTH) AS LAST_INSPECTION
FROM pairs p LEFT JOIN flagged f USING (IDPEL, MONTH) LEFT JOIN visits v USING (IDPEL, MONTH)
