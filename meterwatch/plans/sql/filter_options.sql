SELECT DISTINCT FIELD, VALUE FROM (
    SELECT 'MONTH' AS FIELD, MONTH AS VALUE FROM prepaid
    UNION ALL SELECT 'UNITUPI', UNITUPI FROM prepaid
    UNION ALL SELECT 'UNITAP', UNITAP FROM prepaid
    UNION ALL SELECT 'UNITUP', UNITUP FROM prepaid
    UNION ALL SELECT 'KETERANGAN', KETERANGAN FROM prepaid
)
WHERE VALUE IS NOT NULL AND trim(VALUE) <> ''
