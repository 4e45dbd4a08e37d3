SELECT 'PRABAYAR' AS JENIS_LAYANAN, MONTH, IDPEL, NAMA, ALAMAT, UNITUPI, UNITAP, UNITUP, TARIF, DAYA, DLPD, KETERANGAN,
       CAST(NULL AS DOUBLE) AS RPTAG, CAST(NULL AS DOUBLE) AS PEMKWH
FROM prepaid
UNION ALL
SELECT 'PASCABAYAR', MONTH, IDPEL, NAMA, ALAMAT, UNITUPI, UNITAP, UNITUP, TARIF, DAYA, DLPD, NULL, RPTAG, PEMKWH
FROM postpaid
