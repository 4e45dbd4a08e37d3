WITH months AS (
    SELECT LOCATION_CODE, MONTH, count(*) AS n, CAST(MONTH[1:4] AS BIGINT) * 12 + CAST(MONTH[5:6] AS BIGINT) AS pos
    FROM readings GROUP BY ALL
), starts AS (
    SELECT m.LOCATION_CODE, m.pos, row_number() OVER (PARTITION BY m.LOCATION_CODE ORDER BY m.pos) AS spell
    FROM months m ANTI JOIN months b ON b.LOCATION_CODE = m.LOCATION_CODE AND b.pos = m.pos - 1
), spells AS (
    SELECT m.LOCATION_CODE, s.spell, min(MONTH) AS FIRST_MONTH, max(MONTH) AS LAST_MONTH,
           min(m.pos) AS a, max(m.pos) AS z, sum(n)::BIGINT AS N_READINGS
    FROM months m ASOF JOIN starts s ON m.LOCATION_CODE = s.LOCATION_CODE AND m.pos >= s.pos
    GROUP BY ALL
), seen AS (
    SELECT s.*, (SELECT min(WAKTU_PERIKSA) FROM inspections i
                 WHERE i.IDPEL = s.LOCATION_CODE AND i.MONTH BETWEEN s.FIRST_MONTH AND s.LAST_MONTH) AS FIRST_INSPECTION
    FROM spells s
)
SELECT s.LOCATION_CODE, s.FIRST_MONTH, s.LAST_MONTH, s.z - s.a + 1 AS N_MONTHS, s.N_READINGS,
       s.a - b.z - 1 AS GAP_MONTHS, s.FIRST_INSPECTION,
       s.z - (year(s.FIRST_INSPECTION) * 12 + month(s.FIRST_INSPECTION)) AS MONTHS_AFTER,
       s.LAST_MONTH = (SELECT max(MONTH) FROM readings) AS ONGOING
FROM seen s LEFT JOIN spells b ON b.LOCATION_CODE = s.LOCATION_CODE AND b.spell = s.spell - 1
