-- Dataset of each landed file by name rules, then header signatures.
WITH h AS (
    SELECT FILE_ID, FILE_NAME,
        regexp_replace(regexp_replace(lower(FILE_NAME), '[-\s]', '_', 'g'), '_+', '_', 'g') AS n,
        list_position(list_transform(LEAD_ROWS[1:15], lambda r: list_has_any(
            list_transform(string_split(r, chr(9)), lambda c: upper(trim(c))), ['IDPEL', 'LOCATION_CODE'])), true) AS hr,
        LEAD_ROWS
    FROM landed_files
),
c AS (
    SELECT *, CASE WHEN hr IS NOT NULL AND hr > 0
        THEN list_transform(string_split(LEAD_ROWS[hr], chr(9)), lambda x: regexp_replace(upper(trim(x)), '[_\s]', '', 'g'))
        ELSE [] END AS cells
    FROM h
)
SELECT FILE_ID, FILE_NAME,
    CASE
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
        ELSE 'UNKNOWN'
    END AS DATASET
FROM c
