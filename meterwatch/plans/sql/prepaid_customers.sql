WITH pair AS (
    SELECT IDPEL, arg_max(LATITUDE, MONTH) AS lat, arg_max(LONGITUDE, MONTH) AS lon FROM master WHERE VALID GROUP BY IDPEL
), repeats AS (
    SELECT IDPEL, count(DISTINCT MONTH) AS n FROM prepaid WHERE MONTH BETWEEN '202510' AND '202603' GROUP BY IDPEL
), placed AS (
    SELECT s.*, r.n, m.lat, m.lon, i.LATITUDE AS ilat, i.LONGITUDE AS ilon,
           coalesce(m.lat BETWEEN -6.6 AND -3.7 AND m.lon BETWEEN 103.0 AND 106.5, false) AS by_master,
           coalesce(i.LATITUDE BETWEEN -6.6 AND -3.7 AND i.LONGITUDE BETWEEN 103.0 AND 106.5, false) AS by_visit
    FROM prepaid_status s JOIN repeats r USING (IDPEL) LEFT JOIN pair m USING (IDPEL) LEFT JOIN latest i USING (IDPEL)
    WHERE s.MONTH = '202603' AND s.KETERANGAN = 'TIDAK BELI TOKEN'
)
SELECT IDPEL, NAMA, ALAMAT, UNITUPI, UNITAP, UNITUP, KETERANGAN, STATUS, n AS REPEAT, STATUS_KWH, NAMA_PETUGAS, LAST_TIME,
       CASE WHEN by_master THEN lat WHEN by_visit THEN ilat END AS LATITUDE,
       CASE WHEN by_master THEN lon WHEN by_visit THEN ilon END AS LONGITUDE,
       CASE WHEN by_master THEN 'MASTER' WHEN by_visit THEN 'INSPECTION' END AS COORDINATE_SOURCE
FROM placed
