WITH cls AS (
    SELECT CATEGORY, count(DISTINCT LOCATION_CODE) AS L FROM readings WHERE MONTH = '202603' AND CATEGORY <> '' GROUP BY CATEGORY
),
top_cat AS (
    SELECT arg_min(CATEGORY, (-L, CATEGORY)) AS TOP_CATEGORY,
           CASE WHEN sum(L) > 0 THEN (SELECT sum(L) FROM (SELECT L FROM cls ORDER BY L DESC LIMIT 3)) / sum(L) * 100.0 END AS TOP3_SHARE_PCT
    FROM cls
),
area AS (
    SELECT arg_min(UNITAP, (-L, UNITAP)) AS TOP_UNITAP, max(L) AS TOP_UNITAP_LOCATIONS FROM (
        SELECT UNITAP, count(DISTINCT LOCATION_CODE) AS L FROM readings WHERE MONTH = '202603' AND UNITAP <> '' GROUP BY UNITAP)
),
trend AS (
    SELECT MONTH, count(DISTINCT LOCATION_CODE) AS L FROM readings WHERE MONTH <= '202603' GROUP BY MONTH ORDER BY MONTH DESC LIMIT 2
),
delta AS (
    SELECT CASE WHEN count(*) = 2 AND arg_min(L, MONTH) <> 0
                THEN (arg_max(L, MONTH) - arg_min(L, MONTH)) / arg_min(L, MONTH) * 100.0 END AS TREND_DELTA_PCT
    FROM trend
),
n AS (SELECT LOCATION_CODE, count(DISTINCT MONTH) AS n FROM readings WHERE MONTH <= '202603' GROUP BY LOCATION_CODE),
freq AS (SELECT n, count(*) AS L FROM n GROUP BY n),
six AS (SELECT coalesce(arg_min(L, (-L, n)), 0) AS REPEAT_6PLUS FROM freq WHERE n >= 6),
burden AS (
    SELECT CASE WHEN count(*) FILTER (WHERE n > 1) > 0
                THEN sum(n - 1) FILTER (WHERE n > 1) / count(*) FILTER (WHERE n > 1) ELSE 0.0 END AS REPEAT_BURDEN
    FROM n
),
pp AS (
    SELECT CATEGORY, count(DISTINCT CASE WHEN MONTH = '202603' THEN LOCATION_CODE END) AS PRA, count(DISTINCT LOCATION_CODE) AS PASCA
    FROM readings WHERE MONTH <= '202603' AND CATEGORY <> '' GROUP BY CATEGORY
),
hp AS (
    SELECT arg_min(CATEGORY, (-(PASCA / (PRA + PASCA)), CATEGORY)) AS HIGHEST_PASCA_CATEGORY,
           max(PASCA / (PRA + PASCA)) * 100.0 AS HIGHEST_PASCA_SHARE_PCT
    FROM pp WHERE PRA + PASCA > 0
)
SELECT * FROM top_cat, area, delta, six, burden, hp
