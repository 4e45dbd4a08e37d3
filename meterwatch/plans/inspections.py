"""Latest inspection per customer.

Two notions are used by the dashboards: the whole latest inspection row
(executive status, coordinates) and the column-wise latest non-missing value of
each field (billing-list status). Both are single aggregations per id: the
partial aggregate runs map-side, so a customer inspected many times never turns
into one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions import blank_to_null, inspection_status, normalize_id, outcome_of
from meterwatch.vocab import STATUS_NOT_INSPECTED

# Inspections of a customer are ordered by time (NULL oldest), then file and row.
ORDER_FIELDS = ("WAKTU_PERIKSA", "SOURCE_FILE", "ROW_NO")

LATEST_COLUMNS = ("ID_P2TL", "WAKTU_PERIKSA", "STATUS_KWH", "UPDATE_STATUS", "DLPD", "LATITUDE", "LONGITUDE")


def latest_inspection(inspections: DataFrame, columns: tuple[str, ...] = LATEST_COLUMNS) -> DataFrame:
    """One row per non-empty IDPEL of the inspections fact: the columns of its
    latest inspection and N_INSPECTIONS, its number of inspections (the fact has
    one row per ID_P2TL)."""
    payload = [c for c in columns if c not in ORDER_FIELDS]
    latest = F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS], *[F.col(c) for c in payload]))
    agg = (
        inspections.where(F.col("IDPEL") != "")
        .groupBy("IDPEL")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("N_INSPECTIONS"))
    )
    return agg.select("IDPEL", *[F.col(f"_l.{c}").alias(c) for c in columns], "N_INSPECTIONS")


VALUE_FIELDS = ("STATUS_KWH", "UPDATE_STATUS", "DLPD", "REGU", "NAMA_PETUGAS", "TINDAKLANJUT_PEMERIKSAAN")


def latest_inspection_values(raw_inspections: DataFrame) -> DataFrame:
    """Column-wise latest inspection facts per customer, from landed rows.

    Each field is its value in the latest inspection where it is not missing
    (blank counts as missing), so values of one row may come from different
    inspections. LAST_TIME is the greatest inspection time.
    """
    order = [F.col(c) for c in ORDER_FIELDS]
    df = raw_inspections.select(
        normalize_id("IDPEL").alias("IDPEL"),
        *order,
        blank_to_null("STATUS_KWH", upper=True).alias("STATUS_KWH"),
        blank_to_null("UPDATE_STATUS", upper=True).alias("UPDATE_STATUS"),
        *[blank_to_null(c).alias(c) for c in VALUE_FIELDS[2:]],
    ).where(F.col("IDPEL") != "")

    def latest_non_null(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"].alias(c)

    return df.groupBy("IDPEL").agg(
        *[latest_non_null(c) for c in VALUE_FIELDS], F.max("WAKTU_PERIKSA").alias("LAST_TIME")
    )


def with_billing_status(
    customers: DataFrame, values: DataFrame, keep: tuple[str, ...] = ("STATUS_KWH", "NAMA_PETUGAS", "LAST_TIME")
) -> DataFrame:
    """Adds STATUS (BELUM / NORMAL / TEMUAN) and the latest values named in
    `keep` to customers keyed by IDPEL; customers without an inspection get
    BELUM and NULL values."""
    v = values.select(
        "IDPEL",
        inspection_status(F.lit(True), "STATUS_KWH", "UPDATE_STATUS").alias("_status"),
        *[F.col(c).alias(f"_v_{c}") for c in keep],
    )
    joined = customers.join(v, "IDPEL", "left")
    return joined.select(
        *customers.columns,
        F.coalesce(F.col("_status"), F.lit(STATUS_NOT_INSPECTED)).alias("STATUS"),
        *[F.col(f"_v_{c}").alias(c) for c in keep],
    )


def with_outcome(ids: DataFrame, latest: DataFrame, id_col: str = "LOCATION_CODE") -> DataFrame:
    """Adds INSPECTED (bool) and OUTCOME (NORMAL / TEMUAN, NULL when not
    inspected) from the latest inspection row of each id."""
    right = latest.select(
        F.col("IDPEL").alias("_ID"), outcome_of("STATUS_KWH", "UPDATE_STATUS").alias("OUTCOME")
    )
    joined = ids.join(right, ids[id_col] == right["_ID"], "left")
    return joined.withColumn("INSPECTED", F.col("_ID").isNotNull()).drop("_ID")


def inspections_by_month(inspections: DataFrame) -> DataFrame:
    """MONTH, N_ROWS (inspections), N_CUSTOMERS (distinct non-empty ids) per
    inspection month; inspections without a time are left out."""
    return (
        inspections.where(F.col("MONTH").isNotNull())
        .groupBy("MONTH")
        .agg(
            F.countDistinct("ID_P2TL").alias("N_ROWS"),
            F.countDistinct(F.when(F.col("IDPEL") != "", F.col("IDPEL"))).alias("N_CUSTOMERS"),
        )
    )


def team_workload(inspections: DataFrame) -> DataFrame:
    """MONTH, REGU, INSPECTIONS, CUSTOMERS, OFFICERS, FINDINGS, FINDING_RATE_PCT:
    inspection volume per team and month; a finding is an inspection whose DLPD
    class is not blank, '0', 'NAN', 'NONE' or 'NORMAL'. Inspections without a
    time are left out; a blank team is its own group ('')."""
    from meterwatch.vocab import NON_FINDING_DLPD

    finding = ~F.upper(F.trim(F.coalesce("DLPD", F.lit("")))).isin(*NON_FINDING_DLPD)
    agg = (
        inspections.where(F.col("MONTH").isNotNull())
        .groupBy("MONTH", "REGU")
        .agg(
            F.count(F.lit(1)).alias("INSPECTIONS"),
            F.countDistinct(F.when(F.col("IDPEL") != "", F.col("IDPEL"))).alias("CUSTOMERS"),
            F.countDistinct(F.when(F.col("NAMA_PETUGAS") != "", F.col("NAMA_PETUGAS"))).alias("OFFICERS"),
            F.count(F.when(finding, 1)).alias("FINDINGS"),
        )
    )
    return agg.withColumn("FINDING_RATE_PCT", F.col("FINDINGS") / F.col("INSPECTIONS") * 100.0)
