WITH c AS (
    SELECT IDPEL, arg_max(MONTH, MONTH) AS MONTH, arg_max(NAMA, MONTH) AS NAMA, arg_max(UNITUP, MONTH) AS UNITUP,
           arg_max(DLPD, MONTH) AS DLPD
    FROM postpaid WHERE IDPEL = '520000000042' GROUP BY IDPEL
),
h AS (
    SELECT IDPEL, ID_P2TL, WAKTU_PERIKSA, STATUS_KWH, UPDATE_STATUS, NAMA_PETUGAS, CATATAN,
           CAST(row_number() OVER (ORDER BY WAKTU_PERIKSA DESC NULLS LAST, SOURCE_FILE DESC, ROW_NO DESC) AS INTEGER) AS SEQ
    FROM inspections WHERE IDPEL = '520000000042'
)
SELECT SEQ, c.IDPEL, MONTH, NAMA, c.UNITUP, DLPD, ID_P2TL, WAKTU_PERIKSA, STATUS_KWH, UPDATE_STATUS, NAMA_PETUGAS, CATATAN
FROM c LEFT JOIN h USING (IDPEL)
