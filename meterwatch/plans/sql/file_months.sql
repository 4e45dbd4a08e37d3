SELECT FILE_ID, FILE_NAME,
    CASE
        WHEN regexp_matches(FILE_NAME, '(?i)AN{1,2}EV_[0-9]{8}-[0-9]{8}')
            THEN substr(regexp_extract(FILE_NAME, '(?i)AN{1,2}EV_([0-9]{8})-([0-9]{8})', 1), 1, 6)
        WHEN regexp_matches(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])[0-9]{2}')
            THEN regexp_extract(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])[0-9]{2}', 1) || regexp_extract(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])[0-9]{2}', 2)
        WHEN regexp_matches(FILE_NAME, '(20[0-9]{2})[-_/](0[1-9]|1[0-2])[-_/][0-9]{2}')
            THEN regexp_extract(FILE_NAME, '(20[0-9]{2})[-_/](0[1-9]|1[0-2])[-_/][0-9]{2}', 1) || regexp_extract(FILE_NAME, '(20[0-9]{2})[-_/](0[1-9]|1[0-2])[-_/][0-9]{2}', 2)
        WHEN regexp_matches(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])([^0-9]|$)')
            THEN regexp_extract(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])([^0-9]|$)', 1) || regexp_extract(FILE_NAME, '(20[0-9]{2})(0[1-9]|1[0-2])([^0-9]|$)', 2)
    END AS MONTH,
    CASE WHEN regexp_matches(FILE_NAME, '(?i)AN{1,2}EV_[0-9]{8}-[0-9]{8}')
         THEN regexp_extract(FILE_NAME, '(?i)AN{1,2}EV_([0-9]{8})-([0-9]{8})', 1) END AS PERIOD_START,
    CASE WHEN regexp_matches(FILE_NAME, '(?i)AN{1,2}EV_[0-9]{8}-[0-9]{8}')
         THEN regexp_extract(FILE_NAME, '(?i)AN{1,2}EV_([0-9]{8})-([0-9]{8})', 2) END AS PERIOD_END
FROM landed_files
