WITH flags AS (
    SELECT DISTINCT LOCATION_CODE, READ_DATE FROM readings WHERE READ_DATE IS NOT NULL
), visits AS (
    SELECT IDPEL, WAKTU_PERIKSA AS t, upper(TINDAKLANJUT_PEMERIKSAAN) AS FOLLOWUP
    FROM inspections WHERE WAKTU_PERIKSA IS NOT NULL
), following AS (
    SELECT v.*, (SELECT min(f.READ_DATE) FROM flags f WHERE f.LOCATION_CODE = v.IDPEL AND f.READ_DATE > v.t) AS again,
           (SELECT min(w.t) FROM visits w WHERE w.IDPEL = v.IDPEL AND w.t > v.t) AS revisit
    FROM visits v
    WHERE EXISTS (SELECT 1 FROM flags f WHERE f.LOCATION_CODE = v.IDPEL AND f.READ_DATE <= v.t)
), judged AS (
    SELECT *, again IS NOT NULL AND coalesce(revisit >= again, true) AS came_back FROM following
)
SELECT FOLLOWUP, count(*) AS INSPECTIONS, count(*) FILTER (came_back) AS RETURNED,
       RETURNED / INSPECTIONS * 100.0 AS RETURN_RATE_PCT,
       avg(epoch_us(again) - epoch_us(t)) FILTER (came_back) / 86400e6 AS MEAN_DAYS
FROM judged GROUP BY FOLLOWUP
