-- Postpaid billing fact: first row per (IDPEL, MONTH) by file order, region from
-- the area code, coordinates from the nearest master snapshot.
WITH base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY IDPEL, MONTH ORDER BY SOURCE_FILE, ROW_NO) AS rn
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
),
snap AS (
    SELECT b.MONTH, arg_min(s.MONTH, (abs(CAST(s.MONTH AS INTEGER) - CAST(b.MONTH AS INTEGER)), s.MONTH)) AS SNAPSHOT
    FROM (SELECT DISTINCT MONTH FROM base) b, (SELECT DISTINCT MONTH FROM master) s
    GROUP BY b.MONTH
)
SELECT
    base.MONTH, base.IDPEL,
    trim(coalesce(NAMA, '')) AS NAMA, trim(coalesce(ALAMAT, '')) AS ALAMAT,
    substr(trim(coalesce(base.UNITAP, '')), 1, 2) AS UNITUPI,
    trim(coalesce(base.UNITAP, '')) AS UNITAP, trim(coalesce(base.UNITUP, '')) AS UNITUP,
    upper(trim(coalesce(TARIF, ''))) AS TARIF, DAYA, RPTAG, PEMKWH, JAMNYALA,
    trim(coalesce(DLPD, '')) AS DLPD, trim(coalesce(DLPD_LM, '')) AS DLPD_LM, trim(coalesce(DLPD_FKM, '')) AS DLPD_FKM,
    trim(coalesce(DLPD_KVARH, '')) AS DLPD_KVARH, trim(coalesce(DLPD_3BLN, '')) AS DLPD_3BLN, DLPD_TGLBACA,
    m.LATITUDE, m.LONGITUDE, base.SOURCE_FILE, base.ROW_NO
FROM base
LEFT JOIN snap ON snap.MONTH = base.MONTH
LEFT JOIN master m ON m.MONTH = snap.SNAPSHOT AND m.IDPEL = base.IDPEL
