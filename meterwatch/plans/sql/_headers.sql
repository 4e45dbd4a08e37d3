-- Header row of each landed file: the first of the first 15 rows holding an
-- IDPEL or LOCATION_CODE cell; its cells split at TAB.
SELECT FILE_ID, FILE_NAME, hr AS HEADER_ROW,
       CASE WHEN hr IS NOT NULL THEN string_split(LEAD_ROWS[hr], chr(9)) END AS CELLS
FROM (
    SELECT FILE_ID, FILE_NAME, LEAD_ROWS,
        nullif(list_position(list_transform(LEAD_ROWS[1:15], lambda r: list_has_any(
            list_transform(string_split(r, chr(9)), lambda c: upper(trim(c))), ['IDPEL', 'LOCATION_CODE'])), true), 0) AS hr
    FROM landed_files
)
