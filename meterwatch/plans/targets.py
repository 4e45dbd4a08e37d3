"""Where to send inspection teams next.

A logistic regression learns from past inspections which anomaly history precedes a
finding. An example is a location's inspections of one month with what its meter had
reported in earlier months only, so nothing that became known later can enter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.status import is_finding
from meterwatch.operators.materialize import materialize
from meterwatch.operators.scalar import attach
from meterwatch.vocab import CATEGORIES, category_column_name

COUNTS = ("READINGS", "MONTHS", *(category_column_name(c) for c in CATEGORIES))
FEATURES = (*COUNTS, "POWER_FACTOR")


def location_history(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per location and month with a reading or an inspection: what this month brought, and in
    BEFORE and SO_FAR the features known before it and at its end.

    Counts enter as logarithms. POWER_FACTOR is the mean so far, 0 while none was read."""
    flagged = readings.groupBy(F.col("LOCATION_CODE"), "MONTH").agg(
        F.count(F.lit(1)).alias("READINGS"), F.lit(1).alias("MONTHS"),
        *[F.count_if(F.contains("CATEGORY", F.lit(c))).alias(category_column_name(c)) for c in CATEGORIES],
        F.sum("POWER_FACTOR_TOTAL").alias("FACTORS"), F.count("POWER_FACTOR_TOTAL").alias("N_FACTORS"),
        F.max(F.struct("READ_DATE", "SOURCE_FILE", "ROW_NO", "UNITUP"))["UNITUP"].alias("UNITUP"),
    )
    visited = inspections.where((F.col("IDPEL") != "") & F.col("MONTH").isNotNull()).groupBy(
        F.col("IDPEL").alias("LOCATION_CODE"), "MONTH"
    ).agg(F.count(F.lit(1)).alias("VISITS"), F.count_if(is_finding("DLPD")).alias("FINDINGS"))
    months = flagged.join(visited, ["LOCATION_CODE", "MONTH"], "full")
    ordered = Window.partitionBy("LOCATION_CODE").orderBy("MONTH")

    def features(until: int):
        total = lambda c: F.coalesce(F.sum(c).over(ordered.rowsBetween(Window.unboundedPreceding, until)), F.lit(0))
        factor = F.coalesce(F.try_divide(total("FACTORS"), total("N_FACTORS")), F.lit(0.0))
        return F.struct(*[F.log1p(total(c)).alias(c) for c in COUNTS], factor.alias("POWER_FACTOR"))

    visits = F.sum("VISITS").over(ordered)
    return months.select(
        "LOCATION_CODE", "MONTH", "UNITUP", "READINGS", "VISITS", "FINDINGS", F.coalesce(visits, F.lit(0)).alias("VISITS_SO_FAR"),
        features(-1).alias("BEFORE"), features(0).alias("SO_FAR"),
    )


def examples(history: DataFrame, first: str = "000000", last: str = "999999") -> DataFrame:
    """Inspected locations of the months from `first` to `last` that were flagged before: features and FOUND (0 or 1)."""
    inspected = (F.col("VISITS") > 0) & (F.col("BEFORE.READINGS") > 0) & F.col("MONTH").between(first, last)
    return history.where(inspected).select("LOCATION_CODE", "MONTH", "BEFORE.*", (F.col("FINDINGS") > 0).cast("double").alias("FOUND"))


@dataclass
class FindingModel:
    """Weights of a logistic regression. Scoring is a plain expression, so it needs no trained object in the tasks."""

    intercept: float
    weights: dict[str, float]

    def chance(self) -> Column:
        score = reduce(add, [F.col(name) * F.lit(w) for name, w in self.weights.items()], F.lit(self.intercept))
        return 1.0 / (1.0 + F.exp(-score))


def learn(past: DataFrame) -> FindingModel | None:
    """A model of the chance of a finding; None without past inspections."""
    if past.isEmpty():
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="_vector").transform(past)
    fitted = LogisticRegression(featuresCol="_vector", labelCol="FOUND", regParam=0.01).fit(rows)
    weights = dict(zip(FEATURES, map(float, fitted.coefficients.toArray()), strict=True))
    return FindingModel(float(fitted.intercept), weights)


def with_chance(rows: DataFrame, model: FindingModel | None) -> DataFrame:
    """Adds CHANCE, the model's chance of a finding; NULL without a model."""
    return rows.withColumn("CHANCE", model.chance() if model else F.lit(None).cast("double"))


def inspection_targets(readings: DataFrame, inspections: DataFrame, month: str) -> DataFrame:
    """The month's flagged locations without any inspection by its end, by falling chance of a finding.

    LOCATION_CODE, UNITUP (of the latest reading), RANK within the service unit, CHANCE,
    N_READINGS of the month. Only rows of `month` and earlier are used."""
    # Training passes over the examples many times, and the month is scored from the same rows.
    known = materialize(location_history(readings.where(F.col("MONTH") <= month), inspections.where(F.col("MONTH") <= month)))
    model = learn(examples(known))
    waiting = known.where((F.col("MONTH") == month) & (F.col("READINGS") > 0) & (F.col("VISITS_SO_FAR") == 0))
    scored = with_chance(waiting.select("LOCATION_CODE", "UNITUP", F.col("READINGS").alias("N_READINGS"), "SO_FAR.*"), model)
    by_chance = Window.partitionBy("UNITUP").orderBy(F.col("CHANCE").desc(), F.col("N_READINGS").desc(), "LOCATION_CODE")
    return scored.select("LOCATION_CODE", "UNITUP", F.row_number().over(by_chance).alias("RANK"), "CHANCE", "N_READINGS")


def hit_rates(later: DataFrame, model: FindingModel | None, share: float = 0.1) -> DataFrame:
    """How the ranking would have done on later inspections: INSPECTED, BASE_RATE of findings among all, and
    TOP_RATE among the `share` with the highest chance."""
    scored = with_chance(later, model)
    least = scored.agg(F.percentile_approx("CHANCE", 1 - share, 10_000).alias("LEAST"))
    top = F.when(F.col("CHANCE") >= F.col("LEAST"), F.col("FOUND"))
    return attach(scored, least).agg(
        F.count(F.lit(1)).alias("INSPECTED"), F.avg("FOUND").alias("BASE_RATE"), F.avg(top).alias("TOP_RATE")
    )
