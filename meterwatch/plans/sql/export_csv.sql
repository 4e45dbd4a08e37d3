SELECT IDPEL, NAMA, DLPD FROM postpaid WHERE trim(MONTH) = '202603' AND trim(UNITUP) = '64111'
