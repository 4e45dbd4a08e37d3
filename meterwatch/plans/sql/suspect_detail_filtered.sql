SELECT SOURCE_FILE, ROW_NO, LOCATION_CODE, LOCATION_NAME, READ_DATE, SUSPECT_NAME, UNITUPI, UNITAP, UNITUP, TARIFF
FROM readings
WHERE MONTH = '202603' AND UNITUPI = '64'
  AND list_contains(
      list_transform(string_split(SUSPECT_NAME, ','), lambda part: regexp_replace(upper(part), '\s', '', 'g')),
      'UNBALANCECURRENTBYINSTANT')
  AND (lower(LOCATION_CODE) LIKE '%sa%' OR lower(LOCATION_NAME) LIKE '%sa%' OR lower(SUSPECT_NAME) LIKE '%sa%')
  AND LOCATION_CODE NOT IN (
      SELECT IDPEL FROM inspections
      WHERE WAKTU_PERIKSA >= TIMESTAMP '2026-03-01' AND WAKTU_PERIKSA < TIMESTAMP '2026-04-01')
