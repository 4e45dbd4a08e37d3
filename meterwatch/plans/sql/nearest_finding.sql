WITH suspects AS (
    SELECT DISTINCT r.LOCATION_CODE, p.LATITUDE, p.LONGITUDE
    FROM readings r JOIN positions p ON p.IDPEL = r.LOCATION_CODE
    WHERE r.MONTH = '202603' AND r.LOCATION_CODE NOT IN (SELECT IDPEL FROM inspections)
), found AS (
    SELECT * FROM positions WHERE IDPEL IN (
        SELECT IDPEL FROM inspections WHERE IDPEL <> '' AND upper(trim(coalesce(DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL'))
), distances AS (
    SELECT s.LOCATION_CODE, f.IDPEL, 2 * 6371000 * asin(sqrt(
               sin(radians(s.LATITUDE - f.LATITUDE) / 2) ** 2
               + cos(radians(s.LATITUDE)) * cos(radians(f.LATITUDE)) * sin(radians(s.LONGITUDE - f.LONGITUDE) / 2) ** 2)) AS d
    FROM suspects s, found f
), nearest AS (
    SELECT LOCATION_CODE, min((d, IDPEL)) AS best FROM distances GROUP BY LOCATION_CODE
)
SELECT s.LOCATION_CODE, s.LATITUDE, s.LONGITUDE, best[2] AS FINDING_IDPEL, best[1] AS DISTANCE_M
FROM suspects s LEFT JOIN nearest USING (LOCATION_CODE)
