WITH m AS (
    WITH locs AS (
        SELECT LOCATION_CODE,
               coalesce(string_agg(DISTINCT CASE WHEN CATEGORY <> '' THEN CATEGORY END, ', ' ORDER BY CASE WHEN CATEGORY <> '' THEN CATEGORY END), '') AS CATEGORIES
        FROM readings WHERE MONTH = '202603' GROUP BY LOCATION_CODE
    ),
    mp AS (
        SELECT * FROM (
            SELECT IDPEL, arg_max(LATITUDE, MONTH) AS M_LAT, arg_max(LONGITUDE, MONTH) AS M_LON
            FROM master WHERE VALID GROUP BY IDPEL)
        WHERE M_LAT BETWEEN -6.6 AND -3.7 AND M_LON BETWEEN 103.0 AND 106.5
    ),
    j AS (
        SELECT l.LOCATION_CODE, l.CATEGORIES, mp.M_LAT, mp.M_LON, i.IDPEL AS IID,
               CASE WHEN i.LATITUDE BETWEEN -6.6 AND -3.7 AND i.LONGITUDE BETWEEN 103.0 AND 106.5 THEN i.LATITUDE END AS I_LAT,
               CASE WHEN i.LATITUDE BETWEEN -6.6 AND -3.7 AND i.LONGITUDE BETWEEN 103.0 AND 106.5 THEN i.LONGITUDE END AS I_LON
        FROM locs l LEFT JOIN mp ON mp.IDPEL = l.LOCATION_CODE LEFT JOIN latest i ON i.IDPEL = l.LOCATION_CODE
    )
    SELECT LOCATION_CODE, CATEGORIES,
           CASE WHEN M_LAT IS NOT NULL THEN M_LAT ELSE I_LAT END AS LATITUDE,
           CASE WHEN M_LAT IS NOT NULL THEN M_LON ELSE I_LON END AS LONGITUDE,
           CASE WHEN M_LAT IS NOT NULL THEN 'MASTER' WHEN I_LAT IS NOT NULL THEN 'INSPECTION' END AS COORDINATE_SOURCE,
           CASE WHEN IID IS NOT NULL THEN 'SUDAH_PERIKSA' ELSE 'BELUM_PERIKSA' END AS STATUS
    FROM j
)
SELECT count(*) AS TOTAL,
       count(*) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS MAPPED,
       count(*) FILTER (WHERE NOT (LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL)) AS UNMAPPED,
       count(*) FILTER (WHERE COORDINATE_SOURCE = 'MASTER') AS FROM_MASTER,
       count(*) FILTER (WHERE COORDINATE_SOURCE = 'INSPECTION') AS FROM_INSPECTION
FROM m
