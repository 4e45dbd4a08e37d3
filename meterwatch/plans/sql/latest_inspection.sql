SELECT IDPEL, ID_P2TL, WAKTU_PERIKSA, STATUS_KWH, UPDATE_STATUS, DLPD, LATITUDE, LONGITUDE, N_INSPECTIONS FROM latest
