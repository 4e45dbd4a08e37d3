SELECT MONTH, count(DISTINCT ID_P2TL) AS N_ROWS, count(DISTINCT CASE WHEN IDPEL <> '' THEN IDPEL END) AS N_CUSTOMERS
FROM inspections WHERE MONTH IS NOT NULL GROUP BY MONTH
