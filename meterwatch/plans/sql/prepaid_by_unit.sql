SELECT UNITUP, count(*) AS TOTAL, count(*) FILTER (STATUS = 'NORMAL') AS NORMAL, count(*) FILTER (STATUS = 'TEMUAN') AS TEMUAN,
       count(*) FILTER (STATUS = 'BELUM') AS BELUM, TOTAL - BELUM AS INSPECTED, INSPECTED / TOTAL * 100.0 AS INSPECTED_PCT
FROM prepaid_status WHERE MONTH = '202603' GROUP BY UNITUP
