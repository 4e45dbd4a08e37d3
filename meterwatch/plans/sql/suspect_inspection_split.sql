WITH l AS (SELECT DISTINCT LOCATION_CODE FROM readings),
i AS (SELECT DISTINCT IDPEL FROM inspections WHERE IDPEL <> ''),
f AS (SELECT l.LOCATION_CODE, i.IDPEL IS NOT NULL AS h FROM l LEFT JOIN i ON i.IDPEL = l.LOCATION_CODE)
SELECT v.h AS HAS_INSPECTION, (SELECT count(*) FROM f WHERE f.h = v.h) AS LOCATIONS
FROM (VALUES (true), (false)) v(h)
