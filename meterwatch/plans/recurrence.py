"""Recurrence: in how many distinct months was a location (or customer) flagged.

Every measure starts from a distinct (id, month) frame, which Spark builds with a
map-side partial aggregate; the per-id month counts then come from a second
aggregation. Nothing collects the ids of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.months import month_window
from meterwatch.operators.scalar import attach
from meterwatch.plans.suspect import history_slice


def months_per_location(readings: DataFrame, month: str | None) -> DataFrame:
    """LOCATION_CODE, N: distinct months of the location up to `month` (all when None)."""
    hist = readings if month is None else history_slice(readings, month)
    return hist.groupBy("LOCATION_CODE").agg(F.countDistinct("MONTH").alias("N"))


def repeat_frequency(readings: DataFrame, month: str) -> DataFrame:
    """N_MONTHS, LOCATIONS: how many locations were flagged in exactly N months."""
    n = months_per_location(readings, month)
    return n.groupBy(F.col("N").alias("N_MONTHS")).agg(F.count(F.lit(1)).alias("LOCATIONS"))


def _repeat_totals(n_col: str = "N"):
    return (
        F.count(F.lit(1)).alias("TOTAL_LOCATIONS"),
        F.count(F.when(F.col(n_col) > 1, 1)).alias("REPEAT_LOCATIONS"),
        F.coalesce(F.sum(F.when(F.col(n_col) > 1, F.col(n_col) - 1)), F.lit(0)).cast("bigint").alias("REPEAT_OCCURRENCES"),
    )


def _pct(num, den):
    return F.when(den > 0, num / den * 100.0).otherwise(F.lit(0.0))


def repeat_summary(readings: DataFrame, month: str) -> DataFrame:
    """TOTAL_LOCATIONS, REPEAT_LOCATIONS, REPEAT_OCCURRENCES, REPEAT_RATE_PCT."""
    t = months_per_location(readings, month).agg(*_repeat_totals())
    return t.withColumn("REPEAT_RATE_PCT", _pct(F.col("REPEAT_LOCATIONS"), F.col("TOTAL_LOCATIONS")))


def repeat_intensity(readings: DataFrame, month: str) -> DataFrame:
    """Totals plus AVG_OCCURRENCES per repeat location and MAX_MONTHS."""
    n = months_per_location(readings, month)
    t = n.agg(*_repeat_totals(), F.coalesce(F.max("N"), F.lit(0)).cast("bigint").alias("MAX_MONTHS"))
    avg = F.when(F.col("REPEAT_LOCATIONS") > 0, F.col("REPEAT_OCCURRENCES") / F.col("REPEAT_LOCATIONS")).otherwise(0.0)
    return t.select(
        "TOTAL_LOCATIONS", "REPEAT_LOCATIONS", "REPEAT_OCCURRENCES", avg.alias("AVG_OCCURRENCES"), "MAX_MONTHS"
    )


def _per_value(n_by_value: DataFrame, value: str) -> DataFrame:
    return n_by_value.groupBy(value).agg(
        F.count(F.lit(1)).alias("LOCATIONS"),
        F.count(F.when(F.col("N") > 1, 1)).alias("REPEAT_LOCATIONS"),
        F.coalesce(F.sum(F.when(F.col("N") > 1, F.col("N") - 1)), F.lit(0)).cast("bigint").alias("REPEAT_OCCURRENCES"),
    )


def repeat_by_class_location(readings: DataFrame, month: str) -> DataFrame:
    """Per category: its locations' recurrence counted over their months of any
    category (n of the location, not of the category)."""
    hist = history_slice(readings, month)
    pairs = hist.where(F.col("CATEGORY") != "").select("CATEGORY", "LOCATION_CODE").distinct()
    n = months_per_location(readings, month)
    return _per_value(pairs.join(n, "LOCATION_CODE"), "CATEGORY")


def repeat_by_value_own(readings: DataFrame, month: str, value: str) -> DataFrame:
    """Per value of `value`: recurrence over the months in which the location had
    that value (n_c)."""
    hist = history_slice(readings, month).where(F.col(value) != "")
    n = hist.groupBy(value, "LOCATION_CODE").agg(F.countDistinct("MONTH").alias("N"))
    return _per_value(n, value)


def repeat_by_class_own(readings: DataFrame, month: str) -> DataFrame:
    return repeat_by_value_own(readings, month, "CATEGORY")


def repeat_by_unitap(readings: DataFrame, month: str) -> DataFrame:
    return repeat_by_value_own(readings, month, "UNITAP")


def repeat_locations(readings: DataFrame) -> DataFrame:
    """LOCATION_CODE, N_MONTHS, N_READINGS for locations seen in more than one month."""
    return (
        readings.groupBy("LOCATION_CODE")
        .agg(F.countDistinct("MONTH").alias("N_MONTHS"), F.count(F.lit(1)).alias("N_READINGS"))
        .where(F.col("N_MONTHS") > 1)
    )


# --------------------------------------------------------------------------- postpaid customers


def postpaid_repeat(postpaid: DataFrame, month: str | None, window: int = 6) -> DataFrame:
    """IDPEL, REPEAT for customers listed in `month`: distinct months of the id
    inside the `window` calendar months ending at `month` (all months when None,
    then every customer is included)."""
    if month is None:
        return postpaid.groupBy("IDPEL").agg(F.countDistinct("MONTH").alias("REPEAT"))
    first, last = month_window(month, window)
    cohort = postpaid.where(F.col("MONTH") == month).select("IDPEL").distinct()
    inside = postpaid.where((F.col("MONTH") >= first) & (F.col("MONTH") <= last))
    counts = inside.join(cohort, "IDPEL", "left_semi").groupBy("IDPEL").agg(
        F.countDistinct("MONTH").alias("REPEAT")
    )
    return counts


def filter_repeat(postpaid: DataFrame, month: str | None, n: int) -> DataFrame:
    """IDPEL, REPEAT of customers whose anomaly recurred in exactly n months."""
    return postpaid_repeat(postpaid, month).where(F.col("REPEAT") == n)


def repeat_options(postpaid: DataFrame, month: str | None) -> DataFrame:
    """REPEAT: the distinct repeat counts available as filter choices."""
    return postpaid_repeat(postpaid, month).select("REPEAT").distinct()


def repeat_cohort(postpaid: DataFrame, month: str) -> DataFrame:
    """Histogram of history months (<= month) of the customers listed in `month`,
    with cohort totals repeated on every row."""
    cohort = postpaid.where(F.col("MONTH") == month).select("IDPEL").distinct()
    n = (
        postpaid.where(F.col("MONTH") <= month)
        .join(cohort, "IDPEL", "left_semi")
        .groupBy("IDPEL")
        .agg(F.countDistinct("MONTH").alias("N"))
    )
    hist = n.groupBy(F.col("N").alias("N_MONTHS")).agg(F.count(F.lit(1)).alias("CUSTOMERS"))
    totals = hist.agg(
        F.sum("CUSTOMERS").cast("bigint").alias("TOTAL"),
        F.sum(F.when(F.col("N_MONTHS") > 1, F.col("CUSTOMERS")).otherwise(0)).cast("bigint").alias("REPEAT"),
        F.sum((F.col("N_MONTHS") - 1) * F.col("CUSTOMERS")).cast("bigint").alias("OCCURRENCES"),
    )
    totals = totals.withColumn("RATE_PCT", _pct(F.col("REPEAT"), F.col("TOTAL")))
    return attach(hist, totals).select("N_MONTHS", "CUSTOMERS", "TOTAL", "REPEAT", "OCCURRENCES", "RATE_PCT")
