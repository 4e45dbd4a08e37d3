"""The suspect analytics page of one month as one long-form frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.plans import recurrence, suspect


def _stack(df: DataFrame, section: str) -> DataFrame:
    cols = df.columns
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("LABEL"), F.col(c).cast("double").alias("VALUE")) for c in cols])).alias("p")
    ).select(F.lit(section).alias("SECTION"), "p.LABEL", "p.VALUE")


def suspect_analytics(readings: DataFrame, postpaid: DataFrame, month: str) -> DataFrame:
    """SECTION, LABEL, VALUE:
    - 'readings': readings and distinct locations of the month;
    - 'classification': distinct locations per category;
    - 'postpaid_repeat': the month's postpaid customers by number of history months;
    - 'repeat_cases': recurrence totals of suspect locations up to the month.
    """
    m = suspect.month_slice(readings, month)
    summary = _stack(
        m.agg(F.count(F.lit(1)).alias("READINGS"), F.countDistinct("LOCATION_CODE").alias("LOCATIONS")), "readings"
    )
    classes = suspect.by_classification(readings, month).select(
        F.lit("classification").alias("SECTION"), F.col("CATEGORY").alias("LABEL"), F.col("LOCATIONS").cast("double").alias("VALUE")
    )
    cohort = recurrence.repeat_cohort(postpaid, month).select(
        F.lit("postpaid_repeat").alias("SECTION"),
        F.col("N_MONTHS").cast("string").alias("LABEL"),
        F.col("CUSTOMERS").cast("double").alias("VALUE"),
    )
    cases = _stack(recurrence.repeat_summary(readings, month), "repeat_cases")
    return summary.unionByName(classes).unionByName(cohort).unionByName(cases)
