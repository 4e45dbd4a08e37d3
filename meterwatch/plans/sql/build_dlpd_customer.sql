WITH u AS (
    SELECT 'PASCABAYAR' AS SEGMENT, MONTH AS MONTH_KEY, IDPEL, trim(coalesce(NAMA, '')) AS NAMA, CAST(NULL AS VARCHAR) AS UNITUPI,
           trim(coalesce(UNITAP, '')) AS UNITAP, trim(coalesce(UNITUP, '')) AS UNITUP, upper(trim(coalesce(TARIF, ''))) AS TARIF,
           DAYA, trim(coalesce(DLPD, '')) AS DLPD, CAST(NULL AS VARCHAR) AS KETERANGAN, RPTAG, PEMKWH
    FROM postpaid_last
    UNION ALL
    SELECT 'PRABAYAR', MONTH, IDPEL, trim(coalesce(NAMA, '')), trim(coalesce(UNITUPI, '')), trim(coalesce(UNITAP, '')),
           trim(coalesce(UNITUP, '')), upper(trim(coalesce(TARIF, ''))), DAYA, trim(coalesce(DLPD, '')),
           trim(coalesce(KETERANGAN, '')), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM prepaid_last
),
c AS (
    SELECT trim(UNITAP) AS AP, trim(UNITUPI) AS UPI, count(*) AS n FROM u
    WHERE UNITUPI IS NOT NULL AND trim(UNITAP) <> '' AND trim(UNITUPI) <> '' GROUP BY 1, 2
),
lk AS (SELECT AP, arg_min(UPI, (-n, UPI)) AS UPI FROM c GROUP BY AP)
SELECT SEGMENT, MONTH_KEY, IDPEL, NAMA,
       CASE WHEN trim(coalesce(u.UNITUPI, '')) <> '' THEN u.UNITUPI
            WHEN lk.UPI IS NOT NULL THEN lk.UPI ELSE substr(trim(u.UNITAP), 1, 2) END AS UNITUPI,
       UNITAP, UNITUP, TARIF, DAYA, DLPD, KETERANGAN, RPTAG, PEMKWH
FROM u LEFT JOIN lk ON lk.AP = u.UNITAP
