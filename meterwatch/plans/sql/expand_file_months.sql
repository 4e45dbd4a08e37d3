SELECT SOURCE_FILE, MONTH, count(*) AS N_ROWS
FROM (
    SELECT SOURCE_FILE, m AS MONTH FROM (
        SELECT SOURCE_FILE, substr(regexp_replace(coalesce(THBLREK, ''), '[^0-9]', '', 'g'), 1, 6) AS s,
               CASE WHEN length(s) = 6 AND substr(s, 5, 2) BETWEEN '01' AND '12' THEN s END AS m
        FROM billing_postpaid)
    UNION ALL
    SELECT SOURCE_FILE, m FROM (
        SELECT SOURCE_FILE, substr(regexp_replace(coalesce(THBL, ''), '[^0-9]', '', 'g'), 1, 6) AS s,
               CASE WHEN length(s) = 6 AND substr(s, 5, 2) BETWEEN '01' AND '12' THEN s END AS m
        FROM billing_prepaid)
)
GROUP BY SOURCE_FILE, MONTH
