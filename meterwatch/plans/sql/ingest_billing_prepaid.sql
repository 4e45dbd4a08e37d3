SELECT * FROM prepaid
