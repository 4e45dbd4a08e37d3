WITH c AS (SELECT * FROM classify_rules),
h AS (SELECT FILE_ID, coalesce(list_transform(CELLS, lambda x: upper(trim(x))), []) AS hd FROM headers),
j AS (SELECT c.FILE_ID, c.FILE_NAME, c.DATASET, hd FROM c JOIN h USING (FILE_ID)),
m AS (
    SELECT FILE_ID, FILE_NAME, DATASET,
        list_sort(CASE DATASET
            WHEN 'ANEV' THEN list_filter(['LOCATION_CODE', 'READ_DATE', 'SUSPECT_NAME'], lambda x: NOT list_contains(hd, x))
            WHEN 'DLPD_PASCABAYAR' THEN list_filter(['IDPEL', 'THBLREK', 'DLPD'], lambda x: NOT list_contains(hd, x))
            WHEN 'DLPD_PRABAYAR' THEN list_filter(['IDPEL', 'THBL'], lambda x: NOT list_contains(hd, x))
            WHEN 'PENGECEKAN' THEN list_filter(['IDPEL', 'NAMA'], lambda x: NOT list_contains(hd, x))
            WHEN 'CUSTOMER_LOCATION' THEN list_concat(
                list_filter(['IDPEL'], lambda x: NOT list_contains(hd, x)),
                CASE WHEN list_has_all(hd, ['KOORDINAT_X', 'KOORDINAT_Y']) OR list_has_all(hd, ['LATITUDE', 'LONGITUDE']) THEN []
                     ELSE list_filter(['KOORDINAT_X', 'KOORDINAT_Y'], lambda x: NOT list_contains(hd, x)) END)
            ELSE [] END) AS MISSING
    FROM j
)
SELECT FILE_ID, FILE_NAME, DATASET, MISSING,
       CASE WHEN DATASET = 'UNKNOWN' THEN 'UNCLASSIFIED' WHEN len(MISSING) = 0 THEN 'PASSED' ELSE 'FAILED' END AS STATUS
FROM m
