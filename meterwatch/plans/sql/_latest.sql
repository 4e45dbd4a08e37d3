-- Latest inspection row per non-empty id (time, NULL oldest, then file and row).
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY IDPEL ORDER BY WAKTU_PERIKSA DESC NULLS LAST, SOURCE_FILE DESC, ROW_NO DESC) AS rn,
        count(*) OVER (PARTITION BY IDPEL) AS N_INSPECTIONS
    FROM inspections
    WHERE IDPEL <> ''
)
WHERE rn = 1
