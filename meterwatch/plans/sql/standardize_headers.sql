WITH s AS (
    SELECT FILE_ID, list_transform(CELLS, lambda c, i: CASE
        WHEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(trim(c)), '\s+', '_', 'g'), '[^A-Z0-9_]', '', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') = ''
        THEN 'UNNAMED_' || CAST(i AS VARCHAR)
        ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(trim(c)), '\s+', '_', 'g'), '[^A-Z0-9_]', '', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g')
    END) AS n
    FROM headers WHERE HEADER_ROW IS NOT NULL
)
SELECT FILE_ID, list_transform(n, lambda x, i: CASE
    WHEN len(list_filter(n[1:i - 1], lambda y: y = x)) = 0 THEN x
    ELSE x || '_' || CAST(len(list_filter(n[1:i - 1], lambda y: y = x)) AS VARCHAR) END) AS HEADER
FROM s
