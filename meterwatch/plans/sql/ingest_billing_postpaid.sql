SELECT * FROM postpaid
