-- Column-wise latest non-missing inspection values per normalised id.
WITH r AS (
    SELECT
        CASE
            WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[0-9]+\.0+') THEN regexp_extract(trim(IDPEL), '^([0-9]+)\.0+$', 1)
            WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
                 AND TRY_CAST(trim(IDPEL) AS DOUBLE) = floor(TRY_CAST(trim(IDPEL) AS DOUBLE))
                THEN CAST(CAST(TRY_CAST(trim(IDPEL) AS DOUBLE) AS HUGEINT) AS VARCHAR)
            ELSE trim(coalesce(IDPEL, ''))
        END AS IDPEL,
        WAKTU_PERIKSA, SOURCE_FILE, ROW_NO,
        nullif(upper(trim(STATUS_KWH)), '') AS STATUS_KWH,
        nullif(upper(trim(UPDATE_STATUS)), '') AS UPDATE_STATUS,
        nullif(trim(DLPD), '') AS DLPD,
        nullif(trim(REGU), '') AS REGU,
        nullif(trim(NAMA_PETUGAS), '') AS NAMA_PETUGAS,
        nullif(trim(TINDAKLANJUT_PEMERIKSAAN), '') AS TINDAKLANJUT_PEMERIKSAAN,
        (WAKTU_PERIKSA IS NOT NULL, coalesce(WAKTU_PERIKSA, TIMESTAMP '1900-01-01'), SOURCE_FILE, ROW_NO) AS ord
    FROM field_inspections
)
SELECT IDPEL,
    arg_max(STATUS_KWH, ord) FILTER (WHERE STATUS_KWH IS NOT NULL) AS STATUS_KWH,
    arg_max(UPDATE_STATUS, ord) FILTER (WHERE UPDATE_STATUS IS NOT NULL) AS UPDATE_STATUS,
    arg_max(DLPD, ord) FILTER (WHERE DLPD IS NOT NULL) AS DLPD,
    arg_max(REGU, ord) FILTER (WHERE REGU IS NOT NULL) AS REGU,
    arg_max(NAMA_PETUGAS, ord) FILTER (WHERE NAMA_PETUGAS IS NOT NULL) AS NAMA_PETUGAS,
    arg_max(TINDAKLANJUT_PEMERIKSAAN, ord) FILTER (WHERE TINDAKLANJUT_PEMERIKSAAN IS NOT NULL) AS TINDAKLANJUT_PEMERIKSAAN,
    max(WAKTU_PERIKSA) AS LAST_TIME
FROM r WHERE IDPEL <> ''
GROUP BY IDPEL
