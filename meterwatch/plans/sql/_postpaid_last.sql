-- Billing rows keyed by (IDPEL, month): the last row by file order.
SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY IDPEL, MONTH ORDER BY SOURCE_FILE DESC, ROW_NO DESC) AS rn
        FROM (
            SELECT * REPLACE (
                CASE
                    WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[0-9]+\.0+') THEN regexp_extract(trim(IDPEL), '^([0-9]+)\.0+$', 1)
                    WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
                         AND TRY_CAST(trim(IDPEL) AS DOUBLE) = floor(TRY_CAST(trim(IDPEL) AS DOUBLE))
                        THEN CAST(CAST(TRY_CAST(trim(IDPEL) AS DOUBLE) AS HUGEINT) AS VARCHAR)
                    ELSE trim(coalesce(IDPEL, ''))
                END AS IDPEL),
                CASE WHEN length(substr(regexp_replace(coalesce(THBLREK, ''), '[^0-9]', '', 'g'), 1, 6)) = 6
                      AND substr(regexp_replace(coalesce(THBLREK, ''), '[^0-9]', '', 'g'), 5, 2) BETWEEN '01' AND '12'
                     THEN substr(regexp_replace(coalesce(THBLREK, ''), '[^0-9]', '', 'g'), 1, 6) END AS MONTH
            FROM billing_postpaid
        )
        WHERE MONTH IS NOT NULL AND IDPEL <> ''
    )
    WHERE rn = 1
