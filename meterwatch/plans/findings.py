"""What inspections of flagged locations find."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.categories import labels_of
from meterwatch.functions.status import is_finding
from meterwatch.functions.times import DAY_MICROS, micros_of


def finding_yield(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per anomaly category: flagged locations, those inspected afterwards, findings, and
    back-billed energy and money.

    A follow-up is an inspection at or after the location's first reading with that
    category; a reading with several labels counts for each. The readings of a location
    are reduced to one row per category before they meet its inspections.
    """
    flagged = (
        readings.where(F.col("READ_DATE").isNotNull())
        .groupBy("LOCATION_CODE", "SUSPECT_NAME").agg(F.min("READ_DATE").alias("SINCE"))
        .select("LOCATION_CODE", "SINCE", F.explode(labels_of("SUSPECT_NAME")).alias("CATEGORY"))
        .groupBy("LOCATION_CODE", "CATEGORY").agg(F.min("SINCE").alias("SINCE"))
    )
    visits = inspections.where((F.col("IDPEL") != "") & F.col("WAKTU_PERIKSA").isNotNull()).select(
        "IDPEL", "WAKTU_PERIKSA", is_finding("DLPD").alias("FINDING"), "KWH_TS", "RUPIAH_TS"
    )
    later = (F.col("LOCATION_CODE") == F.col("IDPEL")) & (F.col("WAKTU_PERIKSA") >= F.col("SINCE"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0)).alias(column)
    per_location = flagged.join(visits, later, "left").groupBy("CATEGORY", "LOCATION_CODE").agg(
        F.count("IDPEL").alias("VISITS"), F.count_if("FINDING").alias("FINDINGS"), total("KWH_TS"), total("RUPIAH_TS")
    )
    followed, found = F.count_if(F.col("VISITS") > 0), F.count_if(F.col("FINDINGS") > 0)
    return per_location.groupBy("CATEGORY").agg(
        F.count(F.lit(1)).alias("LOCATIONS"), followed.alias("FOLLOWED_UP"), found.alias("WITH_FINDING"),
        F.when(followed > 0, found / followed * 100.0).otherwise(0.0).alias("HIT_RATE_PCT"),
        total("KWH_TS"), total("RUPIAH_TS"),
    )


def followup_effect(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per follow-up measure: inspections of flagged locations, how many locations were flagged
    again before anybody came back, and after how many days.

    An inspection counts if its location was flagged by then. Rows without a time are left out.

    What comes next is looked up inside the day first, then among the location's days, so no
    group is larger than a day's seconds or the calendar, however many readings a location has.
    """
    measure = F.upper(F.coalesce("TINDAKLANJUT_PEMERIKSAAN", F.lit("")))
    flags = readings.select("LOCATION_CODE", F.col("READ_DATE").alias("TIME"), F.lit(None).cast("string").alias("FOLLOWUP"))
    visits = inspections.where(F.col("IDPEL") != "").select(
        F.col("IDPEL").alias("LOCATION_CODE"), F.col("WAKTU_PERIKSA").alias("TIME"), measure.alias("FOLLOWUP")
    )
    events = (
        flags.unionByName(visits).where(F.col("TIME").isNotNull())
        .groupBy("LOCATION_CODE", "TIME", "FOLLOWUP").agg(F.count(F.lit(1)).alias("N"))
        .select("LOCATION_CODE", F.to_date("TIME").alias("DAY"), micros_of("TIME").alias("AT"), "FOLLOWUP", "N")
    )
    flagged, visited = F.when(F.col("FOLLOWUP").isNull(), F.col("AT")), F.when(F.col("FOLLOWUP").isNotNull(), F.col("AT"))

    location = Window.partitionBy("LOCATION_CODE")
    later_days = location.orderBy(F.desc("DAY")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("LOCATION_CODE", "DAY").agg(F.min(flagged).alias("FLAG"), F.min(visited).alias("VISIT")).select(
        "LOCATION_CODE", "DAY", F.min("FLAG").over(location).alias("FIRST_FLAG"),
        F.min("FLAG").over(later_days).alias("FLAG_AFTER"), F.min("VISIT").over(later_days).alias("VISIT_AFTER"),
    )
    later = Window.partitionBy("LOCATION_CODE", "DAY").orderBy(-F.col("AT")).rangeBetween(Window.unboundedPreceding, -1)
    inspected = (
        events.select("*", F.min(flagged).over(later).alias("FLAG"), F.min(visited).over(later).alias("VISIT"))
        .where(F.col("FOLLOWUP").isNotNull())
        .join(days, ["LOCATION_CODE", "DAY"])
        .where(F.col("FIRST_FLAG") <= F.col("AT"))
        .select("FOLLOWUP", "N", "AT", F.coalesce("FLAG", "FLAG_AFTER").alias("AGAIN"), F.coalesce("VISIT", "VISIT_AFTER").alias("REVISIT"))
    )
    returned = F.col("AGAIN").isNotNull() & (F.col("REVISIT").isNull() | (F.col("REVISIT") >= F.col("AGAIN")))
    total, back = F.sum("N"), F.sum(F.when(returned, F.col("N")).otherwise(0))
    days_until = (F.col("AGAIN") - F.col("AT")) / DAY_MICROS
    return inspected.groupBy("FOLLOWUP").agg(
        total.alias("INSPECTIONS"), back.alias("RETURNED"), (back / total * 100.0).alias("RETURN_RATE_PCT"),
        F.when(back > 0, F.sum(F.when(returned, days_until * F.col("N"))) / back).alias("MEAN_DAYS"),
    )
