SELECT CAST(row_number() OVER (ORDER BY N_ROWS DESC, UNITUP) AS INTEGER) AS RANK, UNITUP, N_ROWS, N_CATEGORIES
FROM (
    SELECT UNITUP, count(*) AS N_ROWS, count(DISTINCT CASE WHEN CATEGORY <> '' THEN CATEGORY END) AS N_CATEGORIES
    FROM readings WHERE UNITUP <> '' GROUP BY UNITUP
)
QUALIFY RANK <= 10
