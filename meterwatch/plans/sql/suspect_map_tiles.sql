WITH placed AS (
    SELECT DISTINCT r.MONTH, r.LOCATION_CODE, p.LATITUDE, p.LONGITUDE,
           r.LOCATION_CODE IN (SELECT IDPEL FROM inspections) AS inspected
    FROM readings r JOIN positions p ON p.IDPEL = r.LOCATION_CODE
)
SELECT MONTH, CAST(z AS INTEGER) AS ZOOM,
       CAST(floor((LONGITUDE + 180) / 360 * 2 ** z) AS INTEGER) AS TILE_X,
       CAST(floor((1 - ln(tan(radians(LATITUDE)) + 1 / cos(radians(LATITUDE))) / pi()) / 2 * 2 ** z) AS INTEGER) AS TILE_Y,
       count(*) AS LOCATIONS, count(*) FILTER (inspected) AS INSPECTED, avg(LATITUDE) AS LATITUDE, avg(LONGITUDE) AS LONGITUDE
FROM placed, range(16) AS zooms(z)
GROUP BY 1, 2, 3, 4
