WITH labels AS (
    SELECT LOCATION_CODE, READ_DATE, trim(regexp_replace(upper(part), '\s+', ' ', 'g')) AS label
    FROM readings, unnest(string_split(SUSPECT_NAME, ',')) AS parts(part)
    WHERE READ_DATE IS NOT NULL
), flagged AS (
    SELECT coalesce(
               list_filter([
                   'ASYMMETRIC POWER BY INSTANT', 'INCORRECT PHASE BY INSTANT', 'OVER CURRENT BY INSTANT',
                   'OVER VOLTAGE BY INSTANT', 'REVERSAL BY INSTANT', 'TIME DIFFERENCE - INSTANT',
                   'UNBALANCE CURRENT BY INSTANT', 'UNDER VOLTAGE BY INSTANT', 'VOLTAGE DIP - INSTANT'
               ], lambda name: replace(name, ' ', '') = replace(label, ' ', ''))[1], label) AS CATEGORY,
           LOCATION_CODE, min(READ_DATE) AS since
    FROM labels WHERE label <> '' GROUP BY ALL
), visits AS (
    SELECT f.CATEGORY, f.LOCATION_CODE, i.ID_P2TL, i.KWH_TS, i.RUPIAH_TS,
           upper(trim(coalesce(i.DLPD, ''))) NOT IN ('', '0', 'NAN', 'NONE', 'NORMAL') AS found
    FROM flagged f LEFT JOIN inspections i ON i.IDPEL = f.LOCATION_CODE AND i.WAKTU_PERIKSA >= f.since
)
SELECT CATEGORY, count(DISTINCT LOCATION_CODE) AS LOCATIONS,
       count(DISTINCT LOCATION_CODE) FILTER (ID_P2TL IS NOT NULL) AS FOLLOWED_UP,
       count(DISTINCT LOCATION_CODE) FILTER (ID_P2TL IS NOT NULL AND found) AS WITH_FINDING,
       coalesce(WITH_FINDING / nullif(FOLLOWED_UP, 0) * 100.0, 0.0) AS HIT_RATE_PCT,
       coalesce(sum(KWH_TS), 0.0) AS KWH_TS, coalesce(sum(RUPIAH_TS), 0.0) AS RUPIAH_TS
FROM visits GROUP BY CATEGORY
