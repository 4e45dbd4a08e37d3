WITH r AS (SELECT * FROM (
    SELECT FILE_ID, DATASET FROM (
        SELECT FILE_ID,
            regexp_replace(regexp_replace(lower(FILE_NAME), '[-\s]', '_', 'g'), '_+', '_', 'g') AS n,
            coalesce(list_transform(CELLS, lambda x: regexp_replace(upper(trim(x)), '[_\s]', '', 'g')), []) AS cells
        FROM headers
    ), LATERAL (SELECT CASE
        WHEN n LIKE '%to_prabayar%' OR n LIKE '%to_pascabayar%' OR n LIKE '%dil_saldo%' THEN 'CUSTOMER_LOCATION'
        WHEN n LIKE '%dlpd%' AND (n LIKE '%pascabayar%' OR n LIKE '%pasca_bayar%') THEN 'DLPD_PASCABAYAR'
        WHEN n LIKE '%dlpd%' AND (n LIKE '%tidak_beli_token%' OR n LIKE '%prabayar%' OR n LIKE '%pra_bayar%') THEN 'DLPD_PRABAYAR'
        WHEN n LIKE '%pengecekan%' THEN 'PENGECEKAN'
        WHEN n LIKE '%anev%' THEN 'ANEV'
        WHEN list_has_all(cells, ['IDPEL', 'THBLREK', 'DLPD']) THEN 'DLPD_PASCABAYAR'
        WHEN list_has_all(cells, ['IDPEL', 'THBL', 'DLPD']) THEN 'DLPD_PRABAYAR'
        WHEN list_contains(cells, 'IDPEL') AND (list_has_all(cells, ['LATITUDE', 'LONGITUDE']) OR list_has_all(cells, ['KOORDINATX', 'KOORDINATY'])) THEN 'CUSTOMER_LOCATION'
        WHEN list_has_all(cells, ['LOCATIONCODE', 'READDATE', 'SUSPECTNAME']) THEN 'ANEV'
        WHEN list_has_all(cells, ['IDPEL', 'NAMA']) THEN 'PENGECEKAN'
        ELSE 'UNKNOWN' END AS DATASET)
)),
m AS (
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
             THEN regexp_extract(FILE_NAME, '(?i)AN{1,2}EV_([0-9]{8})-([0-9]{8})', 1) END AS PERIOD_START
    FROM landed_files
)
SELECT DATASET, MONTH, list(FILE_NAME ORDER BY PERIOD_START NULLS LAST, FILE_NAME) AS FILES, CAST(count(*) AS INTEGER) AS N_FILES
FROM r JOIN m USING (FILE_ID)
WHERE DATASET <> 'UNKNOWN' AND MONTH IS NOT NULL
GROUP BY DATASET, MONTH
