WITH pra AS (SELECT count(DISTINCT IDPEL) AS n FROM prepaid WHERE MONTH = '202603'),
pasca AS (SELECT count(DISTINCT IDPEL) AS n FROM postpaid WHERE MONTH = '202603'),
s AS (SELECT count(DISTINCT LOCATION_CODE) AS n FROM readings WHERE MONTH = '202603'),
f AS (
    SELECT count(DISTINCT IDPEL) AS n FROM (
        SELECT IDPEL, DLPD FROM prepaid WHERE MONTH = '202603'
        UNION ALL SELECT IDPEL, DLPD FROM postpaid WHERE MONTH = '202603')
    WHERE TRY_CAST(trim(DLPD) AS DOUBLE) > 0
),
c AS (SELECT CASE WHEN pra.n + pasca.n > 0 THEN pra.n + pasca.n ELSE s.n END AS CUSTOMERS, s.n AS SUSPECTS, f.n AS FINDINGS FROM pra, pasca, s, f)
SELECT CUSTOMERS, SUSPECTS, CUSTOMERS - SUSPECTS AS NORMAL, FINDINGS FROM c
