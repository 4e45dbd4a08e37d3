-- Inspections fact: last row per trimmed ID_P2TL by (SOURCE_FILE, ROW_NO),
-- coordinates parsed and checked against the wide box.
SELECT
    ID_P2TL,
    CASE
        WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[0-9]+\.0+') THEN regexp_extract(trim(IDPEL), '^([0-9]+)\.0+$', 1)
        WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
             AND TRY_CAST(trim(IDPEL) AS DOUBLE) = floor(TRY_CAST(trim(IDPEL) AS DOUBLE))
            THEN CAST(CAST(TRY_CAST(trim(IDPEL) AS DOUBLE) AS HUGEINT) AS VARCHAR)
        ELSE trim(coalesce(IDPEL, ''))
    END AS IDPEL,
    strftime(WAKTU_PERIKSA, '%Y%m') AS MONTH,
    WAKTU_PERIKSA,
    trim(coalesce(NAMA, '')) AS NAMA,
    trim(coalesce(TARIF, '')) AS TARIF,
    DAYA,
    trim(coalesce(UNIT_UID, '')) AS UNITUPI,
    trim(coalesce(UNIT_UP3, '')) AS UNITAP,
    trim(coalesce(UNIT_ULP, '')) AS UNITUP,
    upper(trim(coalesce(DLPD, ''))) AS DLPD,
    trim(coalesce(REGU, '')) AS REGU,
    upper(trim(coalesce(STATUS_KWH, ''))) AS STATUS_KWH,
    upper(trim(coalesce(UPDATE_STATUS, ''))) AS UPDATE_STATUS,
    trim(coalesce(NAMA_PETUGAS, '')) AS NAMA_PETUGAS,
    trim(coalesce(CATATAN, '')) AS CATATAN,
    trim(coalesce(TINDAKLANJUT_PEMERIKSAAN, '')) AS TINDAKLANJUT_PEMERIKSAAN,
    KWH_TS,
    RUPIAH_TS,
    _LAT AS LATITUDE,
    _LON AS LONGITUDE,
    SOURCE_FILE, ROW_NO
FROM (
SELECT * EXCLUDE (_vx, _vy), CASE WHEN (coalesce(_vx BETWEEN -11 AND 7 AND _vy BETWEEN 95 AND 141, false)) THEN _vx WHEN (coalesce(_vy BETWEEN -11 AND 7 AND _vx BETWEEN 95 AND 141, false)) THEN _vy END AS _LAT, CASE WHEN (coalesce(_vx BETWEEN -11 AND 7 AND _vy BETWEEN 95 AND 141, false)) THEN _vy WHEN (coalesce(_vy BETWEEN -11 AND 7 AND _vx BETWEEN 95 AND 141, false)) THEN _vx END AS _LON
FROM (
    SELECT * EXCLUDE (_sx, _sy, _px, _py), CASE WHEN abs(_px) >= 1 THEN _px END AS _vx, CASE WHEN abs(_py) >= 1 THEN _py END AS _vy
    FROM (
        SELECT *, CASE WHEN (length(_sx) - length(replace(_sx, '.', ''))) >= 2 THEN CASE WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) <= 10 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) ELSE TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END WHEN regexp_full_match(_sx, '[+-]?[0-9]+') THEN CASE WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) = 11 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) >= 12 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END ELSE TRY_CAST(_sx AS DOUBLE) END AS _px, CASE WHEN (length(_sy) - length(replace(_sy, '.', ''))) >= 2 THEN CASE WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) <= 10 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) ELSE TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END WHEN regexp_full_match(_sy, '[+-]?[0-9]+') THEN CASE WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) = 11 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) >= 12 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END ELSE TRY_CAST(_sy AS DOUBLE) END AS _py
        FROM (
            SELECT *, CASE WHEN upper(trim(LATITUDE)) IN ('', 'NULL', 'NONE', 'NAN', '-', 'N/A') THEN NULL WHEN position('''' IN CASE WHEN position('.' IN trim(LATITUDE)) = 0 AND position(',' IN trim(LATITUDE)) > 0 THEN replace(trim(LATITUDE), ',', '.') ELSE trim(LATITUDE) END) > 0 THEN split_part(CASE WHEN position('.' IN trim(LATITUDE)) = 0 AND position(',' IN trim(LATITUDE)) > 0 THEN replace(trim(LATITUDE), ',', '.') ELSE trim(LATITUDE) END, '''', 1) || regexp_replace(regexp_extract(CASE WHEN position('.' IN trim(LATITUDE)) = 0 AND position(',' IN trim(LATITUDE)) > 0 THEN replace(trim(LATITUDE), ',', '.') ELSE trim(LATITUDE) END, '^[^'']*''(.*)$', 1), '[^0-9]', '', 'g') ELSE CASE WHEN position('.' IN trim(LATITUDE)) = 0 AND position(',' IN trim(LATITUDE)) > 0 THEN replace(trim(LATITUDE), ',', '.') ELSE trim(LATITUDE) END END AS _sx, CASE WHEN upper(trim(LONGITUDE)) IN ('', 'NULL', 'NONE', 'NAN', '-', 'N/A') THEN NULL WHEN position('''' IN CASE WHEN position('.' IN trim(LONGITUDE)) = 0 AND position(',' IN trim(LONGITUDE)) > 0 THEN replace(trim(LONGITUDE), ',', '.') ELSE trim(LONGITUDE) END) > 0 THEN split_part(CASE WHEN position('.' IN trim(LONGITUDE)) = 0 AND position(',' IN trim(LONGITUDE)) > 0 THEN replace(trim(LONGITUDE), ',', '.') ELSE trim(LONGITUDE) END, '''', 1) || regexp_replace(regexp_extract(CASE WHEN position('.' IN trim(LONGITUDE)) = 0 AND position(',' IN trim(LONGITUDE)) > 0 THEN replace(trim(LONGITUDE), ',', '.') ELSE trim(LONGITUDE) END, '^[^'']*''(.*)$', 1), '[^0-9]', '', 'g') ELSE CASE WHEN position('.' IN trim(LONGITUDE)) = 0 AND position(',' IN trim(LONGITUDE)) > 0 THEN replace(trim(LONGITUDE), ',', '.') ELSE trim(LONGITUDE) END END AS _sy
            FROM (
        SELECT * REPLACE (trim(ID_P2TL) AS ID_P2TL),
               row_number() OVER (PARTITION BY trim(ID_P2TL) ORDER BY SOURCE_FILE DESC, ROW_NO DESC) AS rn
        FROM field_inspections
    )
        )
    )
)
)
WHERE rn = 1
