-- Billing status per postpaid customer-month.
SELECT p.*, CASE WHEN v.IDPEL IS NULL THEN 'BELUM'
                 WHEN upper(coalesce(v.STATUS_KWH, v.UPDATE_STATUS, '')) LIKE '%NORMAL%' THEN 'NORMAL'
                 ELSE 'TEMUAN' END AS STATUS,
       v.STATUS_KWH AS V_STATUS_KWH, v.NAMA_PETUGAS AS V_NAMA_PETUGAS, v.LAST_TIME AS V_LAST_TIME
FROM postpaid p LEFT JOIN latestvalues v USING (IDPEL)
