SELECT IDPEL, NAMA, UNITAP, DLPD, STATUS FROM status
WHERE MONTH = '202603'
  AND (IDPEL ILIKE '%ra%' OR NAMA ILIKE '%ra%' OR ALAMAT ILIKE '%ra%')
  AND STATUS = 'TEMUAN'
  AND trim(UNITAP) = '64110'
