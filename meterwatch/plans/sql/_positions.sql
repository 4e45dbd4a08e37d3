-- Map position per customer: the master's newest valid pair, else the latest inspection's, if inside the operating area.
SELECT coalesce(m.IDPEL, i.IDPEL) AS IDPEL, coalesce(m.LATITUDE, i.LATITUDE) AS LATITUDE, coalesce(m.LONGITUDE, i.LONGITUDE) AS LONGITUDE
FROM (
    SELECT IDPEL, arg_max(LATITUDE, MONTH) AS LATITUDE, arg_max(LONGITUDE, MONTH) AS LONGITUDE
    FROM master WHERE VALID GROUP BY IDPEL
    HAVING arg_max(LATITUDE, MONTH) BETWEEN -6.6 AND -3.7 AND arg_max(LONGITUDE, MONTH) BETWEEN 103.0 AND 106.5
) m
FULL JOIN (
    SELECT IDPEL, LATITUDE, LONGITUDE FROM latest
    WHERE LATITUDE BETWEEN -6.6 AND -3.7 AND LONGITUDE BETWEEN 103.0 AND 106.5
) i ON i.IDPEL = m.IDPEL
