"""What all sources know about each customer, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.status import is_finding
from meterwatch.operators.scalar import attach


def customer_months(postpaid: DataFrame, prepaid: DataFrame, readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """One row per customer and month found in any of the four facts.

    POSTPAID and PREPAID tell whether that billing list has the customer, N_READINGS and
    CATEGORIES what the meter reported, N_INSPECTIONS and N_FINDINGS what teams found.
    LAST_INSPECTION is the latest inspection known by the end of the month; later ones
    never show. Inspections without a customer or a time are left out.

    The sources are stacked and aggregated once, so a customer with many readings is
    reduced before any row moves.
    """
    key = lambda column: F.col(column).alias("IDPEL")
    visits = inspections.where((F.col("IDPEL") != "") & F.col("MONTH").isNotNull())
    parts = [
        postpaid.select("IDPEL", "MONTH", F.lit(True).alias("POSTPAID")),
        prepaid.select("IDPEL", "MONTH", F.lit(True).alias("PREPAID")),
        readings.select(key("LOCATION_CODE"), "MONTH", F.lit(1).alias("READING"), F.expr("nullif(CATEGORY, '')").alias("CATEGORY")),
        visits.select("IDPEL", "MONTH", is_finding("DLPD").alias("FINDING"), "WAKTU_PERIKSA"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    known = lambda column: F.coalesce(F.bool_or(column), F.lit(False)).alias(column)
    months = rows.groupBy("IDPEL", "MONTH").agg(
        known("POSTPAID"), known("PREPAID"), F.count("READING").alias("N_READINGS"),
        F.array_sort(F.collect_set("CATEGORY")).alias("CATEGORIES"),
        F.count("FINDING").alias("N_INSPECTIONS"), F.count_if("FINDING").alias("N_FINDINGS"),
        F.max("WAKTU_PERIKSA").alias("LATEST"),
    )
    so_far = Window.partitionBy("IDPEL").orderBy("MONTH").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("LAST_INSPECTION", F.max("LATEST").over(so_far)).drop("LATEST")


def anomaly_spells(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """One row per location and unbroken run of months in which it was flagged.

    GAP_MONTHS are the quiet months since the run before, FIRST_INSPECTION is the first one
    inside the run, MONTHS_AFTER how many months the run went on after it. ONGOING runs reach
    the last month that has readings.

    Readings are reduced to a row per location and month before anything else, so the
    windows hold no more rows than the calendar has months.
    """
    number = lambda month: F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 5, 2).cast("long")
    location = Window.partitionBy("LOCATION_CODE")
    visits = (
        inspections.where((F.col("IDPEL") != "") & F.col("MONTH").isNotNull())
        .groupBy(F.col("IDPEL").alias("LOCATION_CODE"), "MONTH").agg(F.min("WAKTU_PERIKSA").alias("VISIT"))
    )
    months = readings.groupBy("LOCATION_CODE", "MONTH").agg(F.count(F.lit(1)).alias("N")).join(visits, ["LOCATION_CODE", "MONTH"], "left")
    # Inside a run, month number and rank grow together.
    run = number("MONTH") - F.row_number().over(location.orderBy("MONTH"))
    runs = months.withColumn("RUN", run).groupBy("LOCATION_CODE", "RUN").agg(
        F.min("MONTH").alias("FIRST_MONTH"), F.max("MONTH").alias("LAST_MONTH"), F.count(F.lit(1)).alias("N_MONTHS"),
        F.sum("N").alias("N_READINGS"), F.min(F.when(F.col("VISIT").isNotNull(), F.struct("VISIT", "MONTH"))).alias("SEEN"),
    )
    before = F.lag(number("LAST_MONTH")).over(location.orderBy("FIRST_MONTH"))
    return attach(runs, readings.agg(F.max("MONTH").alias("NEWEST"))).select(
        "LOCATION_CODE", "FIRST_MONTH", "LAST_MONTH", "N_MONTHS", "N_READINGS",
        (number("FIRST_MONTH") - before - 1).alias("GAP_MONTHS"), F.col("SEEN.VISIT").alias("FIRST_INSPECTION"),
        (number("LAST_MONTH") - number("SEEN.MONTH")).alias("MONTHS_AFTER"), (F.col("LAST_MONTH") == F.col("NEWEST")).alias("ONGOING"),
    )
