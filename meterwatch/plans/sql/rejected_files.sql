WITH m AS (
    SELECT FILE_ID,
        regexp_matches(FILE_NAME, '(?i)AN{1,2}EV_[0-9]{8}-[0-9]{8}')
        OR regexp_matches(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])[0-9]{2}')
        OR regexp_matches(FILE_NAME, '(20[0-9]{2})[-_/](0[1-9]|1[0-2])[-_/][0-9]{2}')
        OR regexp_matches(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])([^0-9]|$)') AS has_month
    FROM landed_files
)
SELECT c.FILE_ID, c.FILE_NAME,
       CASE WHEN c.DATASET = 'UNKNOWN' THEN 'UNCLASSIFIED' ELSE 'NO_MONTH' END AS REASON
FROM classify_rules c JOIN m USING (FILE_ID)
WHERE c.DATASET = 'UNKNOWN' OR NOT m.has_month
