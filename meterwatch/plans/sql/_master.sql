-- Coordinate master: best pair per (snapshot month, id): valid first, then
-- file priority, then first row by (SOURCE_FILE, ROW_NO).
SELECT MONTH, IDPEL, UNITUPI, UNITAP, UNITUP, LATITUDE, LONGITUDE, VALID, PRIORITY, SOURCE_FILE
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY MONTH, IDPEL ORDER BY VALID DESC, PRIORITY DESC, SOURCE_FILE, ROW_NO) AS rn
    FROM (
        SELECT
            CASE WHEN regexp_matches(SOURCE_FILE, '[0-9]{6}') THEN regexp_extract(SOURCE_FILE, '([0-9]{6})', 1) END AS MONTH,
            CASE
                WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[0-9]+\.0+') THEN regexp_extract(trim(IDPEL), '^([0-9]+)\.0+$', 1)
                WHEN regexp_full_match(trim(coalesce(IDPEL, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
                     AND TRY_CAST(trim(IDPEL) AS DOUBLE) = floor(TRY_CAST(trim(IDPEL) AS DOUBLE))
                    THEN CAST(CAST(TRY_CAST(trim(IDPEL) AS DOUBLE) AS HUGEINT) AS VARCHAR)
                ELSE trim(coalesce(IDPEL, ''))
            END AS IDPEL,
            trim(coalesce(UNITUPI, '')) AS UNITUPI,
            trim(coalesce(UNITAP, '')) AS UNITAP,
            trim(coalesce(UNITUP, '')) AS UNITUP,
            _LAT AS LATITUDE,
            _LON AS LONGITUDE,
            _LAT IS NOT NULL AND _LON IS NOT NULL AS VALID,
            CASE
                WHEN regexp_replace(regexp_replace(lower(SOURCE_FILE), '[-\s]', '_', 'g'), '_+', '_', 'g') LIKE '%to_prabayar%'
                  OR regexp_replace(regexp_replace(lower(SOURCE_FILE), '[-\s]', '_', 'g'), '_+', '_', 'g') LIKE '%to_pascabayar%' THEN 30
                WHEN regexp_replace(regexp_replace(lower(SOURCE_FILE), '[-\s]', '_', 'g'), '_+', '_', 'g') LIKE '%dil_saldo%' THEN 20
                ELSE 10
            END AS PRIORITY,
            SOURCE_FILE, ROW_NO
        FROM (
SELECT * EXCLUDE (_vx, _vy), CASE WHEN (coalesce(_vx BETWEEN -11 AND 7 AND _vy BETWEEN 95 AND 141, false)) THEN _vx WHEN (coalesce(_vy BETWEEN -11 AND 7 AND _vx BETWEEN 95 AND 141, false)) THEN _vy END AS _LAT, CASE WHEN (coalesce(_vx BETWEEN -11 AND 7 AND _vy BETWEEN 95 AND 141, false)) THEN _vy WHEN (coalesce(_vy BETWEEN -11 AND 7 AND _vx BETWEEN 95 AND 141, false)) THEN _vx END AS _LON
FROM (
    SELECT * EXCLUDE (_sx, _sy, _px, _py), CASE WHEN abs(_px) >= 1 THEN _px END AS _vx, CASE WHEN abs(_py) >= 1 THEN _py END AS _vy
    FROM (
        SELECT *, CASE WHEN (length(_sx) - length(replace(_sx, '.', ''))) >= 2 THEN CASE WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) <= 10 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) ELSE TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END WHEN regexp_full_match(_sx, '[+-]?[0-9]+') THEN CASE WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) = 11 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) WHEN length(regexp_replace(_sx, '[^0-9]', '', 'g')) >= 12 THEN TRY_CAST(CASE WHEN _sx LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sx, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END ELSE TRY_CAST(_sx AS DOUBLE) END AS _px, CASE WHEN (length(_sy) - length(replace(_sy, '.', ''))) >= 2 THEN CASE WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) <= 10 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) ELSE TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END WHEN regexp_full_match(_sy, '[+-]?[0-9]+') THEN CASE WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) = 11 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 1) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1+1) AS DOUBLE) WHEN length(regexp_replace(_sy, '[^0-9]', '', 'g')) >= 12 THEN TRY_CAST(CASE WHEN _sy LIKE '-%' THEN '-' ELSE '' END || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 1, 3) || '.' || substr(regexp_replace(_sy, '[^0-9]', '', 'g'), 3+1) AS DOUBLE) END ELSE TRY_CAST(_sy AS DOUBLE) END AS _py
        FROM (
            SELECT *, CASE WHEN upper(trim(_RX)) IN ('', 'NULL', 'NONE', 'NAN', '-', 'N/A') THEN NULL WHEN position('''' IN CASE WHEN position('.' IN trim(_RX)) = 0 AND position(',' IN trim(_RX)) > 0 THEN replace(trim(_RX), ',', '.') ELSE trim(_RX) END) > 0 THEN split_part(CASE WHEN position('.' IN trim(_RX)) = 0 AND position(',' IN trim(_RX)) > 0 THEN replace(trim(_RX), ',', '.') ELSE trim(_RX) END, '''', 1) || regexp_replace(regexp_extract(CASE WHEN position('.' IN trim(_RX)) = 0 AND position(',' IN trim(_RX)) > 0 THEN replace(trim(_RX), ',', '.') ELSE trim(_RX) END, '^[^'']*''(.*)$', 1), '[^0-9]', '', 'g') ELSE CASE WHEN position('.' IN trim(_RX)) = 0 AND position(',' IN trim(_RX)) > 0 THEN replace(trim(_RX), ',', '.') ELSE trim(_RX) END END AS _sx, CASE WHEN upper(trim(_RY)) IN ('', 'NULL', 'NONE', 'NAN', '-', 'N/A') THEN NULL WHEN position('''' IN CASE WHEN position('.' IN trim(_RY)) = 0 AND position(',' IN trim(_RY)) > 0 THEN replace(trim(_RY), ',', '.') ELSE trim(_RY) END) > 0 THEN split_part(CASE WHEN position('.' IN trim(_RY)) = 0 AND position(',' IN trim(_RY)) > 0 THEN replace(trim(_RY), ',', '.') ELSE trim(_RY) END, '''', 1) || regexp_replace(regexp_extract(CASE WHEN position('.' IN trim(_RY)) = 0 AND position(',' IN trim(_RY)) > 0 THEN replace(trim(_RY), ',', '.') ELSE trim(_RY) END, '^[^'']*''(.*)$', 1), '[^0-9]', '', 'g') ELSE CASE WHEN position('.' IN trim(_RY)) = 0 AND position(',' IN trim(_RY)) > 0 THEN replace(trim(_RY), ',', '.') ELSE trim(_RY) END END AS _sy
            FROM (
                SELECT *,
                    CASE WHEN trim(coalesce(LATITUDE, '')) <> '' THEN LATITUDE ELSE KOORDINAT_X END AS _RX,
                    CASE WHEN trim(coalesce(LONGITUDE, '')) <> '' THEN LONGITUDE ELSE KOORDINAT_Y END AS _RY
                FROM location_sources
            )
        )
    )
)
        )
    )
    WHERE MONTH IS NOT NULL AND IDPEL <> ''
)
WHERE rn = 1
