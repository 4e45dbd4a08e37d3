"""Facts: the cleaned, deduplicated, month-keyed tables every analytic reads.

Each builder takes landed rows (a DataFrame) and returns the fact as a lazy
DataFrame; writing and publishing are separate steps (`sources.sinks`), so the
same builders serve batch jobs, streaming micro-batches and tests.

Builders accept an optional `Observation`; the counts it collects (rows in,
rows dropped for a missing id or month, values that failed a type) are gathered
while the write runs, without a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterwatch.functions import (
    canonical_category,
    checked_pair,
    clean_text,
    month_from_period_name,
    month_of,
    normalize_id,
    normalize_month,
)
from meterwatch.functions.ids import is_blank_id
from meterwatch.functions.months import has_period_name
from meterwatch.operators.dedup import first_per_key, last_per_key
from meterwatch.operators.nearest import nearest_month_map

FILE_ORDER = ("SOURCE_FILE", "ROW_NO")

MEASURES = (
    "VOLTAGE_L1", "VOLTAGE_L2", "VOLTAGE_L3", "CURRENT_L1", "CURRENT_L2", "CURRENT_L3",
    "CURRENT_N", "POWER_FACTOR_TOTAL", "ACTIVE_POWER_L1", "ACTIVE_POWER_L2", "ACTIVE_POWER_L3",
)

READINGS_COLUMNS = (
    "MONTH", "LOCATION_CODE", "READ_DATE", "LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP",
    "TARIFF", "POWER", "SUSPECT_NAME", "CATEGORY", *MEASURES, "SOURCE_FILE", "ROW_NO",
)

POSTPAID_COLUMNS = (
    "MONTH", "IDPEL", "NAMA", "ALAMAT", "UNITUPI", "UNITAP", "UNITUP", "TARIF", "DAYA",
    "RPTAG", "PEMKWH", "JAMNYALA", "DLPD", "DLPD_LM", "DLPD_FKM", "DLPD_KVARH", "DLPD_3BLN",
    "DLPD_TGLBACA", "LATITUDE", "LONGITUDE", "SOURCE_FILE", "ROW_NO",
)

PREPAID_COLUMNS = (
    "MONTH", "IDPEL", "NAMA", "ALAMAT", "UNITUPI", "UNITAP", "UNITUP", "TARIF", "DAYA",
    "KRITERIA", "MEREK_METER", "BELI_TOKEN_AKHIR", "JML_P2TL", "DLPD", "KETERANGAN",
    "STATUS_PERIKSA", "LATITUDE", "LONGITUDE", "SOURCE_FILE", "ROW_NO",
)

INSPECTION_COLUMNS = (
    "ID_P2TL", "IDPEL", "MONTH", "WAKTU_PERIKSA", "NAMA", "TARIF", "DAYA", "UNITUPI", "UNITAP",
    "UNITUP", "DLPD", "REGU", "STATUS_KWH", "UPDATE_STATUS", "NAMA_PETUGAS", "CATATAN",
    "TINDAKLANJUT_PEMERIKSAAN", "KWH_TS", "RUPIAH_TS", "LATITUDE", "LONGITUDE",
    "SOURCE_FILE", "ROW_NO",
)

MASTER_COLUMNS = (
    "MONTH", "IDPEL", "UNITUPI", "UNITAP", "UNITUP", "LATITUDE", "LONGITUDE", "VALID",
    "PRIORITY", "SOURCE_FILE",
)


def _observe(df: DataFrame, observation: Observation | None, *metrics: Column) -> DataFrame:
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("rows_in"), *metrics)


def _dropped(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).alias(name)


# --------------------------------------------------------------------------- readings


def clean_readings(raw: DataFrame) -> DataFrame:
    """Landed readings with MONTH (from the file's period), normalised code,
    trimmed text, canonical CATEGORY; nothing dropped yet."""
    return raw.select(
        month_from_period_name("SOURCE_FILE").alias("MONTH"),
        normalize_id("LOCATION_CODE").alias("LOCATION_CODE"),
        F.col("READ_DATE"),
        clean_text("LOCATION_NAME").alias("LOCATION_NAME"),
        clean_text("UNITUPI").alias("UNITUPI"),
        clean_text("UNITAP").alias("UNITAP"),
        clean_text("UNITUP").alias("UNITUP"),
        clean_text("TARIFF", upper=True).alias("TARIFF"),
        F.col("POWER"),
        clean_text("SUSPECT_NAME").alias("SUSPECT_NAME"),
        F.trim(F.col("SUSPECT_NAME")).alias("_SUSPECT_KEY"),
        canonical_category("SUSPECT_NAME").alias("CATEGORY"),
        *[F.col(m) for m in MEASURES],
        F.col("SOURCE_FILE"),
        F.col("ROW_NO"),
    )


def valid_readings(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Landed readings whose file names a period and whose code is not blank.

    The test runs on the raw columns, so the filter Catalyst pushes below the
    cleaning projection stays cheap (no copy of the cleaning expressions)."""
    month_ok = has_period_name("SOURCE_FILE")
    code_ok = ~is_blank_id("LOCATION_CODE")
    raw = _observe(
        raw,
        observation,
        _dropped(~month_ok, "dropped_no_month"),
        _dropped(month_ok & ~code_ok, "dropped_no_id"),
    )
    return raw.where(month_ok & code_ok)


def ingest_meter_readings(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The readings fact: one row per kept reading, keyed by (SOURCE_FILE, ROW_NO).

    MONTH comes from the file's ten-day period (late rows stay in their file's
    month); rows without a month or a code are dropped. Among rows equal in
    (code, READ_DATE, trimmed SUSPECT_NAME) the first by (SOURCE_FILE, ROW_NO)
    wins, so exact copies vanish and a _REVISI resend loses to the original.
    """
    clean = clean_readings(valid_readings(raw, observation))
    first = first_per_key(clean, ["LOCATION_CODE", "READ_DATE", "_SUSPECT_KEY"], FILE_ORDER)
    return first.select(*READINGS_COLUMNS)


def build_suspect_detail(raw: DataFrame) -> DataFrame:
    """Offline readings table keyed by (LOCATION_CODE, READ_DATE, CATEGORY).

    Unlike the readings fact, the last row per key wins (a _REVISI resend
    replaces the original) and SUSPECT_NAME is replaced by CATEGORY.
    """
    clean = clean_readings(valid_readings(raw))
    last = last_per_key(clean, ["LOCATION_CODE", "READ_DATE", "CATEGORY"], FILE_ORDER)
    return last.select(
        "LOCATION_CODE", "READ_DATE", "LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP", "TARIFF",
        "POWER", "CATEGORY", *MEASURES, "SOURCE_FILE", "ROW_NO",
        F.col("MONTH").alias("MONTH_KEY"),
    )


# --------------------------------------------------------------------------- locations


def _location_month(file_name: Column) -> Column:
    m = F.regexp_extract(file_name, r"(\d{6})", 1)
    return F.when(m != "", m)


def source_priority(file_name: Column | str) -> Column:
    """Trust of a coordinate file: TO_PRABAYAR / TO_PASCABAYAR 30, DIL_SALDO 20, else 10.
    Any run of blanks, '-' and '_' joins the words."""
    n = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (
        F.when(n.rlike(r"to[-\s_]+(prabayar|pascabayar)"), F.lit(30))
        .when(n.rlike(r"dil[-\s_]+saldo"), F.lit(20))
        .otherwise(F.lit(10))
    )


def raw_pair(lat_text: str, lon_text: str, alt_lat: str, alt_lon: str) -> tuple[Column, Column]:
    """Coordinate text: the first pair's column unless blank, else the second's."""
    def pick(a: str, b: str) -> Column:
        return F.when(F.trim(F.coalesce(F.col(a), F.lit(""))) != "", F.col(a)).otherwise(F.col(b))

    return pick(lat_text, alt_lat), pick(lon_text, alt_lon)


def parsed_location_rows(raw: DataFrame) -> DataFrame:
    """Every location-source row with its raw and parsed, checked pair."""
    x, y = raw_pair("LATITUDE", "LONGITUDE", "KOORDINAT_X", "KOORDINAT_Y")
    df = raw.select("*", x.alias("RAW_X"), y.alias("RAW_Y"))
    return checked_pair(df, "RAW_X", "RAW_Y", "LAT", "LON")


def build_location_master(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One best coordinate pair per (snapshot MONTH, IDPEL).

    A valid pair beats an invalid one, then the more trusted file
    (`source_priority`), then the first row by (SOURCE_FILE, ROW_NO). The
    observation counts the customers and those with a valid pair.
    """
    df = parsed_location_rows(raw).select(
        _location_month(F.col("SOURCE_FILE")).alias("MONTH"),
        normalize_id("IDPEL").alias("IDPEL"),
        clean_text("UNITUPI").alias("UNITUPI"),
        clean_text("UNITAP").alias("UNITAP"),
        clean_text("UNITUP").alias("UNITUP"),
        F.col("LAT").alias("LATITUDE"),
        F.col("LON").alias("LONGITUDE"),
        (F.col("LAT").isNotNull() & F.col("LON").isNotNull()).alias("VALID"),
        source_priority("SOURCE_FILE").alias("PRIORITY"),
        "SOURCE_FILE",
        "ROW_NO",
    ).where(F.col("MONTH").isNotNull() & (F.col("IDPEL") != ""))
    best = first_per_key(
        df,
        ["MONTH", "IDPEL"],
        [F.col("VALID").desc(), F.col("PRIORITY").desc(), F.col("SOURCE_FILE").asc(), F.col("ROW_NO").asc()],
    )
    if observation is not None:
        best = best.observe(observation, F.count(F.lit(1)).alias("pairs"), F.count_if("VALID").alias("valid_pairs"))
    return best.select(*MASTER_COLUMNS)


def nearest_snapshots(master: DataFrame, months: DataFrame) -> DataFrame:
    """The master's snapshots that rows of these months take their coordinates from. A load
    of few months then joins those instead of the whole master."""
    near = nearest_month_map(months, master.select("MONTH")).select("SNAPSHOT").distinct().collect()  # no longer than the calendar
    return master.where(F.col("MONTH").isin([r.SNAPSHOT for r in near]))


def attach_nearest_coordinates(facts: DataFrame, master: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """LATITUDE / LONGITUDE of each (IDPEL, MONTH) row from the master snapshot
    nearest to MONTH; NULL when that snapshot lacks the id.

    The month map is bounded by the calendar, so it is broadcast; the master join
    is keyed by (snapshot, id) and many-to-one. `months` (a MONTH column, a
    superset of the facts' months is fine) lets the caller supply the month list
    from a cheaper source than the deduplicated facts.
    """
    month_map = nearest_month_map(months if months is not None else facts.select("MONTH"), master.select("MONTH"))
    coords = master.select(
        F.col("MONTH").alias("_SNAP"), F.col("IDPEL").alias("_ID"), "LATITUDE", "LONGITUDE"
    )
    joined = facts.join(F.broadcast(month_map), "MONTH", "left").join(
        coords,
        (F.col("SNAPSHOT") == F.col("_SNAP")) & (F.col("IDPEL") == F.col("_ID")),
        "left",
    )
    return joined.drop("SNAPSHOT", "_SNAP", "_ID")


def attach_month_coordinates(facts: DataFrame, master: DataFrame) -> DataFrame:
    """LATITUDE / LONGITUDE of each (IDPEL, MONTH) row from the master snapshot
    of the row's own month; rows whose month has no snapshot (or a blank month)
    get NULL coordinates. Many-to-one on (MONTH, IDPEL)."""
    coords = master.select(
        F.col("MONTH").alias("_SNAP"), F.col("IDPEL").alias("_ID"), "LATITUDE", "LONGITUDE"
    )
    joined = facts.join(coords, (F.col("MONTH") == F.col("_SNAP")) & (F.col("IDPEL") == F.col("_ID")), "left")
    return joined.drop("_SNAP", "_ID")


# --------------------------------------------------------------------------- billing


def _billing_base(raw: DataFrame, month_col: str, observation: Observation | None) -> DataFrame:
    month_ok = normalize_month(month_col).isNotNull()
    id_ok = ~is_blank_id("IDPEL")
    raw = _observe(
        raw,
        observation,
        _dropped(~month_ok, "dropped_no_month"),
        _dropped(month_ok & ~id_ok, "dropped_no_id"),
    )
    kept = raw.where(month_ok & id_ok)
    kept = kept.withColumn("MONTH", normalize_month(month_col)).withColumn("IDPEL", normalize_id("IDPEL"))
    return first_per_key(kept, ["IDPEL", "MONTH"], FILE_ORDER)


def postpaid_core(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The postpaid fact without its coordinate columns: what every report that
    does not place customers on a map needs, without the master join."""
    first = _billing_base(raw, "THBLREK", observation)
    text = ["NAMA", "ALAMAT", "UNITAP", "UNITUP", "DLPD", "DLPD_LM", "DLPD_FKM", "DLPD_KVARH", "DLPD_3BLN"]
    cleaned = first.select(
        "MONTH", "IDPEL",
        *[clean_text(c).alias(c) for c in text],
        F.substring(clean_text("UNITAP"), 1, 2).alias("UNITUPI"),
        clean_text("TARIF", upper=True).alias("TARIF"),
        "DAYA", "RPTAG", "PEMKWH", "JAMNYALA", "DLPD_TGLBACA", "SOURCE_FILE", "ROW_NO",
    )
    return cleaned.select(*[c for c in POSTPAID_COLUMNS if c not in ("LATITUDE", "LONGITUDE")])


def ingest_billing_postpaid(
    raw: DataFrame, master: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Postpaid anomaly list: one row per (IDPEL, MONTH = normalised THBLREK),
    the first by (SOURCE_FILE, ROW_NO); UNITUPI from the first two characters of
    UNITAP; coordinates from the nearest master snapshot."""
    months = raw.select(normalize_month("THBLREK").alias("MONTH"))
    return attach_nearest_coordinates(postpaid_core(raw, observation), master, months).select(*POSTPAID_COLUMNS)


def prepaid_core(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The prepaid fact without its coordinate columns."""
    first = _billing_base(raw, "THBL", observation)
    text = ["NAMA", "ALAMAT", "UNITUPI", "UNITAP", "UNITUP", "KRITERIA", "MEREK_METER", "DLPD", "STATUS_PERIKSA"]
    cleaned = first.select(
        "MONTH", "IDPEL",
        *[clean_text(c).alias(c) for c in text],
        clean_text("TARIF", upper=True).alias("TARIF"),
        clean_text("KETERANGAN", upper=True).alias("KETERANGAN"),
        "DAYA", "BELI_TOKEN_AKHIR", "JML_P2TL", "SOURCE_FILE", "ROW_NO",
    )
    return cleaned.select(*[c for c in PREPAID_COLUMNS if c not in ("LATITUDE", "LONGITUDE")])


def ingest_billing_prepaid(
    raw: DataFrame, master: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Prepaid anomaly list: one row per (IDPEL, MONTH = normalised THBL); the
    row's own coordinates are replaced by the nearest master snapshot's."""
    months = raw.select(normalize_month("THBL").alias("MONTH"))
    return attach_nearest_coordinates(prepaid_core(raw, observation), master, months).select(*PREPAID_COLUMNS)


# --------------------------------------------------------------------------- inspections

INSPECTION_TYPES = {"DAYA": "bigint", "KWH_TS": "double", "RUPIAH_TS": "double", "WAKTU_PERIKSA": "timestamp_ntz"}


def coerce_types(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, list[Column]]:
    """Cast columns to declared types (unparsable -> NULL) and return the metric
    columns counting values that failed: present before, NULL after."""
    metrics = []
    for name, dtype in types.items():
        cast = F.col(name).try_cast(dtype) if dict(df.dtypes)[name] != dtype else F.col(name)
        metrics.append(_dropped(F.col(name).isNotNull() & cast.isNull(), f"failed_{name}"))
        df = df.withColumn(name, cast)
    return df, metrics


def ingest_field_inspections(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Inspections fact: one row per trimmed ID_P2TL, the last by
    (SOURCE_FILE, ROW_NO) so the update file wins; canonical hierarchy names,
    MONTH from WAKTU_PERIKSA, parsed coordinates checked against the wide box."""
    df, failed = coerce_types(raw, INSPECTION_TYPES)
    df = _observe(df, observation, *failed)
    df = df.withColumn("ID_P2TL", F.trim("ID_P2TL"))
    last = checked_pair(last_per_key(df, ["ID_P2TL"], FILE_ORDER), "LATITUDE", "LONGITUDE", "_LAT", "_LON")
    text = ["NAMA", "REGU", "NAMA_PETUGAS", "CATATAN", "TINDAKLANJUT_PEMERIKSAAN"]
    return last.select(
        "ID_P2TL",
        normalize_id("IDPEL").alias("IDPEL"),
        month_of("WAKTU_PERIKSA").alias("MONTH"),
        "WAKTU_PERIKSA",
        *[clean_text(c).alias(c) for c in text],
        clean_text("TARIF").alias("TARIF"),
        "DAYA",
        clean_text("UNIT_UID").alias("UNITUPI"),
        clean_text("UNIT_UP3").alias("UNITAP"),
        clean_text("UNIT_ULP").alias("UNITUP"),
        clean_text("DLPD", upper=True).alias("DLPD"),
        clean_text("STATUS_KWH", upper=True).alias("STATUS_KWH"),
        clean_text("UPDATE_STATUS", upper=True).alias("UPDATE_STATUS"),
        "KWH_TS",
        "RUPIAH_TS",
        F.col("_LAT").alias("LATITUDE"),
        F.col("_LON").alias("LONGITUDE"),
        "SOURCE_FILE",
        "ROW_NO",
    ).select(*INSPECTION_COLUMNS)


# --------------------------------------------------------------------------- derived billing


def hierarchy_map(pairs: DataFrame) -> DataFrame:
    """UNITAP -> most frequent non-blank UNITUPI (ties to the smaller value).

    Input: rows with UNITAP, UNITUPI (every row counts). Output: UNITAP, UNITUPI,
    N_ROWS (rows supporting the choice), N_VALUES (distinct regions seen). The
    first aggregation is partial (map-side), so a hot area costs nothing extra.
    """
    clean = pairs.select(F.trim("UNITAP").alias("UNITAP"), F.trim("UNITUPI").alias("UNITUPI")).where(
        (F.col("UNITAP") != "") & (F.col("UNITUPI") != "")
    )
    counts = clean.groupBy("UNITAP", "UNITUPI").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("UNITUPI").alias("v")))
    return counts.groupBy("UNITAP").agg(
        best.alias("b"), F.count(F.lit(1)).alias("N_VALUES")
    ).select("UNITAP", F.col("b.v").alias("UNITUPI"), (-F.col("b.neg")).alias("N_ROWS"), "N_VALUES")


DLPD_CUSTOMER_COLUMNS = (
    "SEGMENT", "MONTH_KEY", "IDPEL", "NAMA", "UNITUPI", "UNITAP", "UNITUP", "TARIF", "DAYA",
    "DLPD", "KETERANGAN", "RPTAG", "PEMKWH",
)


def build_dlpd_customer(postpaid_raw: DataFrame, prepaid_raw: DataFrame) -> DataFrame:
    """Offline billing table over both segments, keyed (SEGMENT, IDPEL, MONTH_KEY).

    The last row per key wins; a missing region is filled with the most frequent
    region of the area over both lists, else the first two characters of UNITAP.
    Columns one list lacks stay NULL.
    """

    def segment(raw: DataFrame, name: str, month_col: str, text: list[str], other: list[str]) -> DataFrame:
        df = raw.select(
            F.lit(name).alias("SEGMENT"),
            normalize_month(month_col).alias("MONTH_KEY"),
            normalize_id("IDPEL").alias("IDPEL"),
            *[clean_text(c).alias(c) for c in text],
            clean_text("TARIF", upper=True).alias("TARIF"),
            *other,
            "SOURCE_FILE",
            "ROW_NO",
        ).where(F.col("MONTH_KEY").isNotNull() & (F.col("IDPEL") != ""))
        return last_per_key(df, ["SEGMENT", "IDPEL", "MONTH_KEY"], FILE_ORDER)

    pasca = segment(postpaid_raw, "PASCABAYAR", "THBLREK",
                    ["NAMA", "UNITAP", "UNITUP", "DLPD"], ["DAYA", "RPTAG", "PEMKWH"])
    pra = segment(prepaid_raw, "PRABAYAR", "THBL",
                  ["NAMA", "UNITUPI", "UNITAP", "UNITUP", "DLPD", "KETERANGAN"], ["DAYA"])
    both = pasca.unionByName(pra, allowMissingColumns=True)
    lookup = hierarchy_map(both.where(F.col("UNITUPI").isNotNull()).select("UNITAP", "UNITUPI"))
    filled = both.join(
        lookup.select(F.col("UNITAP").alias("_AP"), F.col("UNITUPI").alias("_UPI")),
        F.col("UNITAP") == F.col("_AP"),
        "left",
    ).withColumn(
        "UNITUPI",
        F.when(F.trim(F.coalesce("UNITUPI", F.lit(""))) != "", F.col("UNITUPI"))
        .when(F.col("_UPI").isNotNull(), F.col("_UPI"))
        .otherwise(F.substring(F.trim("UNITAP"), 1, 2)),
    )
    return filled.select(*DLPD_CUSTOMER_COLUMNS)
