"""Landed-file catalogue: header detection, classification, validation, grouping.

Each landed file arrives with its first sheet rows (LEAD_ROWS, cells joined by
TAB). Everything here is a per-file transformation with Spark's higher-order
array functions, so it runs as narrow projections without a shuffle; only the
grouping of files into work items aggregates (per dataset and month).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.vocab import LOOSE_REQUIRED, SOURCE_REGISTRY

HEADER_SCAN_ROWS = 15
HEADER_MARKERS = ("IDPEL", "LOCATION_CODE")


def standardize_name(name: str) -> str:
    """Header standardisation rule (Python form, used for registry names):
    trim, upper, white-space runs to '_', characters outside A-Z 0-9 '_'
    dropped, '_' runs collapsed, outer '_' removed."""
    s = re.sub(r"\s+", "_", name.strip().upper())
    s = re.sub(r"[^A-Z0-9_]", "", s)
    s = re.sub(r"_+", "_", s)
    return s.strip("_")


def standardize_cell(c: Column) -> Column:
    """The same rule as `standardize_name`, as a Column expression."""
    s = F.regexp_replace(F.upper(F.trim(c)), r"\s+", "_")
    s = F.regexp_replace(s, r"[^A-Z0-9_]", "")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def _cells(row: Column) -> Column:
    return F.split(row, "\t", -1)


def with_header(landed: DataFrame) -> DataFrame:
    """Adds HEADER_ROW (1-based position of the first of the first 15 rows
    having a cell IDPEL or LOCATION_CODE, else NULL) and HEADER_CELLS (raw
    cells of that row)."""
    markers = F.array(*[F.lit(m) for m in HEADER_MARKERS])
    has_marker = F.transform(
        F.slice("LEAD_ROWS", 1, HEADER_SCAN_ROWS),
        lambda r: F.exists(_cells(r), lambda c: F.array_contains(markers, F.upper(F.trim(c)))),
    )
    pos = F.array_position(has_marker, True)
    df = landed.withColumn("HEADER_ROW", F.when(pos > 0, pos.cast("int")))
    return df.withColumn(
        "HEADER_CELLS", F.when(F.col("HEADER_ROW").isNotNull(), _cells(F.element_at("LEAD_ROWS", F.col("HEADER_ROW"))))
    )


def classify_files_by_header(landed: DataFrame) -> DataFrame:
    """FILE_ID, FILE_NAME, HEADER_ROW, SOURCE, OVERLAP: the registered source
    whose required columns the header covers best (at least 70 %, ties to the
    earlier source)."""
    df = with_header(landed).withColumn(
        "_std", F.array_distinct(F.transform("HEADER_CELLS", standardize_cell))
    )
    scores = []
    for i, (name, required) in enumerate(SOURCE_REGISTRY):
        names = sorted({standardize_name(c) for c in required})
        req = F.array(*[F.lit(n) for n in names])
        overlap = F.size(F.array_intersect("_std", req)) / F.lit(len(names))
        scores.append(F.struct((-overlap).alias("neg"), F.lit(i).alias("i"), F.lit(name).alias("name")))
    best = F.array_min(F.array(*scores))
    df = df.withColumn("_best", F.when(F.col("HEADER_ROW").isNotNull(), best))
    return df.select(
        "FILE_ID",
        "FILE_NAME",
        "HEADER_ROW",
        F.when(-F.col("_best.neg") >= 0.7, F.col("_best.name")).alias("SOURCE"),
        (-F.col("_best.neg")).cast("double").alias("OVERLAP"),
    )


def _name_key(name: Column) -> Column:
    n = F.regexp_replace(F.lower(name), r"[-\s]", "_")
    return F.regexp_replace(n, r"_+", "_")


def classify_files_by_rules(landed: DataFrame) -> DataFrame:
    """FILE_ID, FILE_NAME, DATASET: file-name rules first, then header
    signatures, else UNKNOWN."""
    df = with_header(landed)
    n = _name_key(F.col("FILE_NAME"))
    by_name = (
        F.when(n.contains("to_prabayar") | n.contains("to_pascabayar") | n.contains("dil_saldo"), "CUSTOMER_LOCATION")
        .when(n.contains("dlpd") & (n.contains("pascabayar") | n.contains("pasca_bayar")), "DLPD_PASCABAYAR")
        .when(
            n.contains("dlpd") & (n.contains("tidak_beli_token") | n.contains("prabayar") | n.contains("pra_bayar")),
            "DLPD_PRABAYAR",
        )
        .when(n.contains("pengecekan"), "PENGECEKAN")
        .when(n.contains("anev"), "ANEV")
    )
    cells = F.transform(
        F.coalesce("HEADER_CELLS", F.array().cast("array<string>")),
        lambda c: F.regexp_replace(F.upper(F.trim(c)), r"[_\s]", ""),
    )

    def has(*names: str) -> Column:
        out = F.lit(True)
        for name in names:
            out = out & F.array_contains(cells, name)
        return out

    by_header = (
        F.when(has("IDPEL", "THBLREK", "DLPD"), "DLPD_PASCABAYAR")
        .when(has("IDPEL", "THBL", "DLPD"), "DLPD_PRABAYAR")
        .when(has("IDPEL") & (has("LATITUDE", "LONGITUDE") | has("KOORDINATX", "KOORDINATY")), "CUSTOMER_LOCATION")
        .when(has("LOCATIONCODE", "READDATE", "SUSPECTNAME"), "ANEV")
        .when(has("IDPEL", "NAMA"), "PENGECEKAN")
        .otherwise("UNKNOWN")
    )
    return df.select("FILE_ID", "FILE_NAME", F.coalesce(by_name, by_header).alias("DATASET"))


def validate_required_columns(landed: DataFrame) -> DataFrame:
    """FILE_ID, FILE_NAME, DATASET, MISSING (sorted), STATUS (PASSED / FAILED /
    UNCLASSIFIED) against the loose upload requirements."""
    rules = classify_files_by_rules(landed)
    header = with_header(landed).select(
        "FILE_ID",
        F.transform(F.coalesce("HEADER_CELLS", F.array().cast("array<string>")), lambda c: F.upper(F.trim(c))).alias("_h"),
    )
    df = rules.join(header, "FILE_ID")

    def missing(names) -> Column:
        return F.filter(F.array(*[F.lit(x) for x in names]), lambda x: ~F.array_contains(F.col("_h"), x))

    def complete(*names: str) -> Column:
        out = F.lit(True)
        for name in names:
            out = out & F.array_contains(F.col("_h"), name)
        return out

    location = F.array_union(
        missing(LOOSE_REQUIRED["CUSTOMER_LOCATION"]),
        F.when(
            complete("KOORDINAT_X", "KOORDINAT_Y") | complete("LATITUDE", "LONGITUDE"), F.array().cast("array<string>")
        ).otherwise(missing(("KOORDINAT_X", "KOORDINAT_Y"))),
    )
    miss = F.when(F.col("DATASET") == "CUSTOMER_LOCATION", location)
    for ds, req in LOOSE_REQUIRED.items():
        if ds != "CUSTOMER_LOCATION":
            miss = miss.when(F.col("DATASET") == ds, missing(req))
    miss = F.array_sort(F.coalesce(miss, F.array().cast("array<string>")))
    status = (
        F.when(F.col("DATASET") == "UNKNOWN", "UNCLASSIFIED").when(F.size(miss) == 0, "PASSED").otherwise("FAILED")
    )
    return df.select("FILE_ID", "FILE_NAME", "DATASET", miss.alias("MISSING"), status.alias("STATUS"))


def standardize_headers(landed: DataFrame) -> DataFrame:
    """FILE_ID, HEADER: standardised header names in cell order, blank names
    UNNAMED_i (1-based position), repeats suffixed left to right with the first of
    _1, _2, ... that gives a name not used before."""
    df = with_header(landed).where(F.col("HEADER_ROW").isNotNull())
    named = F.transform(
        "HEADER_CELLS",
        lambda c, i: F.when(standardize_cell(c) == "", F.concat(F.lit("UNNAMED_"), (i + 1).cast("string"))).otherwise(
            standardize_cell(c)
        ),
    )
    df = df.select("FILE_ID", named.alias("_n"))
    unique = F.expr("""
        aggregate(_n, cast(array() as array<string>), (used, x) -> array_append(used,
          if(not array_contains(used, x), x,
            filter(transform(sequence(1, size(used)), k -> concat(x, '_', k)), y -> not array_contains(used, y))[0])))
    """)
    return df.select("FILE_ID", unique.alias("HEADER"))


PERIOD_PATTERN = r"(?i)AN{1,2}EV_(\d{8})-(\d{8})"
MONTH_PATTERNS = (
    r"(20\d{2})(0[1-9]|1[0-2])\d{2}",
    r"(20\d{2})[-_/](0[1-9]|1[0-2])[-_/]\d{2}",
    r"(20\d{2})(0[1-9]|1[0-2])(?!\d)",
)


def file_months(landed: DataFrame) -> DataFrame:
    """FILE_ID, FILE_NAME, MONTH, PERIOD_START, PERIOD_END from the file name."""
    name = F.col("FILE_NAME")
    start = F.regexp_extract(name, PERIOD_PATTERN, 1)
    end = F.regexp_extract(name, PERIOD_PATTERN, 2)
    month = F.lit(None).cast("string")
    for pattern in reversed(MONTH_PATTERNS):
        y, m = F.regexp_extract(name, pattern, 1), F.regexp_extract(name, pattern, 2)
        month = F.when(y != "", F.concat(y, m)).otherwise(month)
    return landed.select(
        "FILE_ID",
        "FILE_NAME",
        F.when(start != "", F.substring(start, 1, 6)).otherwise(month).alias("MONTH"),
        F.when(start != "", start).alias("PERIOD_START"),
        F.when(start != "", end).alias("PERIOD_END"),
    )


def _classified(landed: DataFrame) -> DataFrame:
    return classify_files_by_rules(landed).join(file_months(landed).drop("FILE_NAME"), "FILE_ID")


def group_files(landed: DataFrame) -> DataFrame:
    """DATASET, MONTH, FILES (ordered by period start, NULL last, then name),
    N_FILES: the work items of a load."""
    ok = _classified(landed).where((F.col("DATASET") != "UNKNOWN") & F.col("MONTH").isNotNull())
    entries = F.array_sort(
        F.collect_list(F.struct(F.col("PERIOD_START").isNull().alias("k0"), "PERIOD_START", "FILE_NAME"))
    )
    return ok.groupBy("DATASET", "MONTH").agg(entries.alias("_e")).select(
        "DATASET", "MONTH", F.col("_e.FILE_NAME").alias("FILES"), F.size("_e").cast("int").alias("N_FILES")
    )


def rejected_files(landed: DataFrame) -> DataFrame:
    """FILE_ID, FILE_NAME, REASON for files that belong to no work item."""
    c = _classified(landed)
    reason = F.when(F.col("DATASET") == "UNKNOWN", "UNCLASSIFIED").when(F.col("MONTH").isNull(), "NO_MONTH")
    return c.select("FILE_ID", "FILE_NAME", reason.alias("REASON")).where(F.col("REASON").isNotNull())


def expand_file_months(postpaid_raw: DataFrame, prepaid_raw: DataFrame) -> DataFrame:
    """SOURCE_FILE, MONTH, N_ROWS: the billing months each billing file holds
    (rows without a month form the MONTH NULL row)."""
    from meterwatch.functions import normalize_month

    rows = postpaid_raw.select("SOURCE_FILE", normalize_month("THBLREK").alias("MONTH")).unionByName(
        prepaid_raw.select("SOURCE_FILE", normalize_month("THBL").alias("MONTH"))
    )
    return rows.groupBy("SOURCE_FILE", "MONTH").agg(F.count(F.lit(1)).alias("N_ROWS"))
