WITH mp AS (
    SELECT IDPEL, arg_max(LATITUDE, MONTH) AS M_LAT, arg_max(LONGITUDE, MONTH) AS M_LON
    FROM master WHERE VALID GROUP BY IDPEL
),
ip AS (SELECT IDPEL, LATITUDE AS I_LAT, LONGITUDE AS I_LON FROM latest WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
j AS (
    SELECT s.IDPEL, s.NAMA, s.UNITUP, s.STATUS,
           CASE WHEN mp.M_LAT IS NOT NULL THEN mp.M_LAT ELSE ip.I_LAT END AS LATITUDE,
           CASE WHEN mp.M_LAT IS NOT NULL THEN mp.M_LON ELSE ip.I_LON END AS LONGITUDE,
           CASE WHEN mp.M_LAT IS NOT NULL THEN 'MASTER' WHEN ip.I_LAT IS NOT NULL THEN 'INSPECTION' END AS COORDINATE_SOURCE
    FROM status s LEFT JOIN mp USING (IDPEL) LEFT JOIN ip USING (IDPEL)
    WHERE s.MONTH = '202603'
)
SELECT * FROM j WHERE LATITUDE BETWEEN -6.6 AND -3.7 AND LONGITUDE BETWEEN 103.0 AND 106.5
