-- Billing status per prepaid customer-month.
SELECT p.* EXCLUDE (LATITUDE, LONGITUDE),
       CASE WHEN v.IDPEL IS NULL THEN 'BELUM'
            WHEN upper(coalesce(v.STATUS_KWH, v.UPDATE_STATUS, '')) LIKE '%NORMAL%' THEN 'NORMAL'
            ELSE 'TEMUAN' END AS STATUS,
       v.STATUS_KWH, v.NAMA_PETUGAS, v.LAST_TIME
FROM prepaid p LEFT JOIN latestvalues v USING (IDPEL)
