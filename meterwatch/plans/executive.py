"""Executive dashboard: KPIs, shares, priorities and insights for one month.

Most frames here are small aggregates (one row per category or area). They are
combined with joins on their keys or attached as one-row scalars; windows without
a partition are used only on such already-aggregated frames, whose size is
bounded by the category vocabulary or the organisation's areas, never by data
volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions import number_or_null
from meterwatch.plans import recurrence, statistics, suspect
from meterwatch.plans.inspections import with_outcome
from meterwatch.operators.materialize import materialize
from meterwatch.operators.scalar import attach
from meterwatch.plans.suspect import history_slice, month_slice, rank_rows
from meterwatch.vocab import NON_FINDING_DLPD, READING_FEATURES, STATUS_FINDING, STATUS_NORMAL


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den * 100.0).otherwise(F.lit(0.0))


def _suspect_outcomes(readings: DataFrame, latest: DataFrame, month: str) -> DataFrame:
    """SUSPECTS, INSPECTED, NORMAL, FINDINGS of a month's distinct locations. The
    locations are reduced to distinct ids before meeting the inspections, so the
    join is one-to-one even for a hot location."""
    ids = month_slice(readings, month).select("LOCATION_CODE").distinct()
    j = with_outcome(ids, latest)
    return j.agg(
        F.count(F.lit(1)).alias("SUSPECTS"),
        F.count(F.when(F.col("INSPECTED"), 1)).alias("INSPECTED"),
        F.count(F.when(F.col("INSPECTED") & (F.col("OUTCOME") == STATUS_NORMAL), 1)).alias("NORMAL"),
        F.count(F.when(F.col("INSPECTED") & (F.col("OUTCOME") == STATUS_FINDING), 1)).alias("FINDINGS"),
    )


def executive_kpis(readings: DataFrame, latest: DataFrame, month: str) -> DataFrame:
    """KPI cards of a month from the facts."""
    c = _suspect_outcomes(readings, latest, month)
    return c.select(
        F.lit(month).alias("MONTH"),
        F.col("SUSPECTS").alias("TOTAL_CUSTOMERS"),
        F.col("SUSPECTS").alias("TOTAL_SUSPECTS"),
        "INSPECTED",
        F.col("NORMAL").alias("TOTAL_NORMAL"),
        F.col("FINDINGS").alias("TOTAL_FINDINGS"),
        (F.col("SUSPECTS") - F.col("INSPECTED")).alias("REMAINING"),
        _pct(F.col("INSPECTED"), F.col("SUSPECTS")).alias("PROGRESS_PCT"),
        _pct(F.col("FINDINGS"), F.col("SUSPECTS")).alias("HIT_RATE_PCT"),
    )


def inspection_coverage(readings: DataFrame, latest: DataFrame, month: str) -> DataFrame:
    """Coverage of a month's suspect locations by inspections."""
    c = _suspect_outcomes(readings, latest, month)
    return c.select(
        "SUSPECTS",
        "INSPECTED",
        (F.col("SUSPECTS") - F.col("INSPECTED")).alias("REMAINING"),
        "NORMAL",
        "FINDINGS",
        _pct(F.col("INSPECTED"), F.col("SUSPECTS")).alias("COVERAGE_PCT"),
        _pct(F.col("FINDINGS"), F.col("INSPECTED")).alias("FINDING_RATE_PCT"),
    )


def kpi_population(prepaid: DataFrame, postpaid: DataFrame, readings: DataFrame, month: str) -> DataFrame:
    """Legacy KPIs: billed anomaly customers (prepaid + postpaid distinct ids,
    else reading locations), suspects, normal = customers - suspects, findings =
    billing ids whose DLPD number is above 0."""
    pra = prepaid.where(F.col("MONTH") == month)
    pasca = postpaid.where(F.col("MONTH") == month)
    billed = pra.agg(F.countDistinct("IDPEL").alias("PRA")).withColumn("_one", F.lit(1)).join(
        pasca.agg(F.countDistinct("IDPEL").alias("PASCA")).withColumn("_one", F.lit(1)), "_one"
    )
    suspects = month_slice(readings, month).agg(F.countDistinct("LOCATION_CODE").alias("SUSPECTS"))
    flagged = (
        pra.select("IDPEL", "DLPD").unionByName(pasca.select("IDPEL", "DLPD"))
        .where(number_or_null("DLPD") > 0)
        .agg(F.countDistinct("IDPEL").alias("FINDINGS"))
    )
    row = attach(attach(billed.drop("_one"), suspects), flagged)
    customers = F.when((F.col("PRA") + F.col("PASCA")) > 0, F.col("PRA") + F.col("PASCA")).otherwise(F.col("SUSPECTS"))
    return row.select(
        customers.alias("CUSTOMERS"), "SUSPECTS", (customers - F.col("SUSPECTS")).alias("NORMAL"), "FINDINGS"
    )


def kpi_snapshot(dlpd_customer: DataFrame, suspect_detail: DataFrame, inspections: DataFrame) -> DataFrame:
    """One row per month present in billing, readings or inspections.

    Each source is reduced to one row per month first; the three monthly frames
    are then outer-joined on the month key (a set bounded by the calendar)."""
    billing = dlpd_customer.groupBy("MONTH_KEY").agg(F.countDistinct("IDPEL").alias("TOTAL_CUSTOMERS"))
    readings = suspect_detail.groupBy("MONTH_KEY").agg(F.countDistinct("LOCATION_CODE").alias("TOTAL_SUSPECTS"))
    finding = ~F.upper(F.trim(F.coalesce("DLPD", F.lit("")))).isin(*NON_FINDING_DLPD)
    insp = (
        inspections.where(F.col("MONTH").isNotNull())
        .groupBy(F.col("MONTH").alias("MONTH_KEY"))
        .agg(
            F.countDistinct(F.when(F.col("IDPEL") != "", F.col("IDPEL"))).alias("INSPECTED"),
            F.count(F.when(finding, 1)).alias("TOTAL_FINDINGS"),
        )
    )
    j = billing.join(readings, "MONTH_KEY", "full_outer").join(insp, "MONTH_KEY", "full_outer")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("TOTAL_CUSTOMERS", "TOTAL_SUSPECTS", "INSPECTED", "TOTAL_FINDINGS")}
    j = j.withColumns(z)
    return j.select(
        "MONTH_KEY",
        "TOTAL_CUSTOMERS",
        "TOTAL_SUSPECTS",
        F.greatest(F.col("INSPECTED") - F.col("TOTAL_FINDINGS"), F.lit(0)).alias("TOTAL_NORMAL"),
        "TOTAL_FINDINGS",
        F.greatest(F.col("TOTAL_SUSPECTS") - F.col("INSPECTED"), F.lit(0)).alias("REMAINING_INSPECTION"),
        _pct(F.col("INSPECTED"), F.col("TOTAL_SUSPECTS")).alias("PROGRESS_PCT"),
        _pct(F.col("TOTAL_FINDINGS"), F.col("INSPECTED")).alias("HIT_RATE_PCT"),
    )


def customer_type_totals(prepaid: DataFrame, postpaid: DataFrame, month: str) -> DataFrame:
    """CUSTOMER_TYPE ('PRA' / 'PASCA'), TOTAL distinct customers of the month."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("MONTH") == month).agg(F.countDistinct("IDPEL").alias("TOTAL")).select(
            F.lit(name).alias("CUSTOMER_TYPE"), "TOTAL"
        )

    return one(prepaid, "PRA").unionByName(one(postpaid, "PASCA"))


def customer_type_classes(prepaid: DataFrame, postpaid: DataFrame, month: str) -> DataFrame:
    """CUSTOMER_TYPE, CLASSIFICATION, TOTAL: distinct customers of the month per
    each list's own anomaly label (prepaid KRITERIA, postpaid DLPD code),
    upper-cased and trimmed; blank labels are left out."""
    def one(df: DataFrame, name: str, label: str) -> DataFrame:
        lab = F.upper(F.trim(F.col(label)))
        return (
            df.where((F.col("MONTH") == month) & F.col(label).isNotNull() & (F.trim(F.col(label)) != ""))
            .groupBy(lab.alias("CLASSIFICATION"))
            .agg(F.countDistinct("IDPEL").alias("TOTAL"))
            .select(F.lit(name).alias("CUSTOMER_TYPE"), "CLASSIFICATION", "TOTAL")
        )

    return one(prepaid, "PRA", "KRITERIA").unionByName(one(postpaid, "PASCA", "DLPD"))


def class_pra_pasca(readings: DataFrame, month: str) -> DataFrame:
    """CATEGORY, PRA, PASCA: distinct locations with the category in the month
    and in history up to it, from one aggregation over the history."""
    hist = history_slice(readings, month).where(F.col("CATEGORY") != "")
    return hist.groupBy("CATEGORY").agg(
        F.countDistinct(F.when(F.col("MONTH") == month, F.col("LOCATION_CODE"))).alias("PRA"),
        F.countDistinct("LOCATION_CODE").alias("PASCA"),
    )


def pra_vs_pasca(readings: DataFrame, month: str) -> DataFrame:
    """CATEGORY, TYPE ('PRA' / 'PASCA'), LOCATIONS in long form."""
    c = class_pra_pasca(readings, month)
    return c.select(
        "CATEGORY",
        F.explode(
            F.array(
                F.struct(F.lit("PRA").alias("TYPE"), F.col("PRA").alias("LOCATIONS")),
                F.struct(F.lit("PASCA").alias("TYPE"), F.col("PASCA").alias("LOCATIONS")),
            )
        ).alias("p"),
    ).select("CATEGORY", "p.TYPE", "p.LOCATIONS")


def concentration(readings: DataFrame, month: str) -> DataFrame:
    """UNITAP, LOCATIONS, SHARE_PCT of the month's distinct locations, RANK."""
    per_area = suspect.by_unitap(readings, month)
    total = month_slice(readings, month).agg(F.countDistinct("LOCATION_CODE").alias("_T"))
    shares = attach(per_area, total).withColumn("SHARE_PCT", _pct(F.col("LOCATIONS"), F.col("_T")))
    ranked = rank_rows(shares, [F.col("LOCATIONS").desc(), F.col("UNITAP").asc()])
    return ranked.select("UNITAP", "LOCATIONS", "SHARE_PCT", F.col("RANK").cast("int"))


def _share(c: str) -> Column:
    total = F.sum(c).over(Window.partitionBy())
    return F.when(total > 0, F.col(c) / total).otherwise(F.lit(0.0))


def priority_by_class(readings: DataFrame, month: str) -> DataFrame:
    """SCORE = 40 * PRA share + 40 * PASCA share + 20 * REPEAT / PASCA."""
    c = class_pra_pasca(readings, month).where(F.col("PASCA") > 0)
    rep = recurrence.repeat_by_class_own(readings, month).select("CATEGORY", F.col("REPEAT_LOCATIONS").alias("REPEAT"))
    j = c.join(rep, "CATEGORY", "left").withColumn("REPEAT", F.coalesce("REPEAT", F.lit(0)).cast("bigint"))
    scored = j.withColumn(
        "SCORE", 40.0 * _share("PRA") + 40.0 * _share("PASCA") + 20.0 * F.col("REPEAT") / F.col("PASCA")
    )
    order = [F.col("SCORE").desc(), F.col("PASCA").desc(), F.col("REPEAT").desc(), F.col("CATEGORY").asc()]
    return rank_rows(scored, order).select("CATEGORY", "PRA", "PASCA", "REPEAT", "SCORE", F.col("RANK").cast("int"))


def priority_by_unitap(readings: DataFrame, month: str) -> DataFrame:
    """SCORE = 60 * share of the month's area locations + 40 * repeat rate."""
    rep = recurrence.repeat_by_unitap(readings, month)
    pra = suspect.by_unitap(readings, month).withColumnRenamed("LOCATIONS", "PRA")
    j = rep.join(pra, "UNITAP", "left").withColumn("PRA", F.coalesce("PRA", F.lit(0)).cast("bigint"))
    scored = j.withColumn(
        "SCORE", 60.0 * _share("PRA") + 40.0 * F.col("REPEAT_LOCATIONS") / F.col("LOCATIONS")
    )
    ranked = rank_rows(scored, [F.col("SCORE").desc(), F.col("UNITAP").asc()])
    return ranked.select("UNITAP", "PRA", "LOCATIONS", "REPEAT_LOCATIONS", "SCORE", F.col("RANK").cast("int"))


def exposure_share(readings: DataFrame, month: str) -> DataFrame:
    """DIMENSION ('UNITAP' / 'CATEGORY'), VALUE, LOCATIONS, SHARE_PCT of the
    dimension's summed location counts."""
    m = month_slice(readings, month)
    pairs = m.select(
        "LOCATION_CODE",
        F.explode(
            F.array(
                F.struct(F.lit("UNITAP").alias("DIMENSION"), F.col("UNITAP").alias("VALUE")),
                F.struct(F.lit("CATEGORY").alias("DIMENSION"), F.col("CATEGORY").alias("VALUE")),
            )
        ).alias("p"),
    ).select("LOCATION_CODE", "p.DIMENSION", "p.VALUE")
    counts = pairs.where(F.col("VALUE") != "").groupBy("DIMENSION", "VALUE").agg(
        F.countDistinct("LOCATION_CODE").alias("LOCATIONS")
    )
    total = F.sum("LOCATIONS").over(Window.partitionBy("DIMENSION"))
    return counts.withColumn("SHARE_PCT", _pct(F.col("LOCATIONS"), total))


def merge_months(readings: DataFrame, months: Sequence[str]) -> DataFrame:
    """DIMENSION, VALUE, LOCATIONS_SUM: per-month distinct-location counts per
    category and per area, added over the selected months."""
    sel = readings.where(F.col("MONTH").isin(*months))
    pairs = sel.select(
        "MONTH",
        "LOCATION_CODE",
        F.explode(
            F.array(
                F.struct(F.lit("CATEGORY").alias("DIMENSION"), F.col("CATEGORY").alias("VALUE")),
                F.struct(F.lit("UNITAP").alias("DIMENSION"), F.col("UNITAP").alias("VALUE")),
            )
        ).alias("p"),
    ).select("MONTH", "LOCATION_CODE", "p.DIMENSION", "p.VALUE")
    monthly = pairs.where(F.col("VALUE") != "").groupBy("MONTH", "DIMENSION", "VALUE").agg(
        F.countDistinct("LOCATION_CODE").alias("n")
    )
    return monthly.groupBy("DIMENSION", "VALUE").agg(F.sum("n").cast("bigint").alias("LOCATIONS_SUM"))


PROFILE_COLUMNS = ("MONTH", "LOCATION_CODE", "CATEGORY", "UNITAP", "UNITUP", "TARIFF")


def location_profile(readings: DataFrame, month: str) -> DataFrame:
    """Distinct (MONTH, LOCATION_CODE, CATEGORY, UNITAP, UNITUP, TARIFF) up to
    `month`: every distinct-location chart gives the same numbers on it as on
    the readings, and it is far smaller (many readings per location and month)."""
    return history_slice(readings, month).select(*PROFILE_COLUMNS).distinct()


def insight_metrics(readings: DataFrame, month: str) -> DataFrame:
    """Headline insights of the executive page (one row).

    Six aggregates feed the row; they all read one materialised location
    profile up to the month instead of re-deriving the readings six times."""
    readings = materialize(location_profile(readings, month))
    cls = suspect.by_classification(readings, month)
    top_cat = cls.agg(
        F.min(F.struct((-F.col("LOCATIONS")).alias("n"), F.col("CATEGORY").alias("v")))["v"].alias("TOP_CATEGORY"),
        F.slice(F.sort_array(F.collect_list("LOCATIONS"), asc=False), 1, 3).alias("_top3"),
        F.sum("LOCATIONS").alias("_all"),
    ).select(
        "TOP_CATEGORY",
        F.when(
            F.col("_all") > 0,
            F.aggregate("_top3", F.lit(0).cast("bigint"), lambda a, x: a + x) / F.col("_all") * 100.0,
        ).alias("TOP3_SHARE_PCT"),
    )
    area = suspect.by_unitap(readings, month).agg(
        F.min(F.struct((-F.col("LOCATIONS")).alias("n"), F.col("UNITAP").alias("v"))).alias("_b")
    ).select(F.col("_b.v").alias("TOP_UNITAP"), (-F.col("_b.n")).alias("TOP_UNITAP_LOCATIONS"))
    two = (
        suspect.monthly_trend(readings, month)
        .orderBy(F.col("MONTH").desc())
        .limit(2)
        .agg(
            F.max_by("LOCATIONS", "MONTH").alias("_last"),
            F.min_by("LOCATIONS", "MONTH").alias("_prev"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            F.when((F.col("_n") == 2) & (F.col("_prev") != 0), (F.col("_last") - F.col("_prev")) / F.col("_prev") * 100.0)
            .cast("double")
            .alias("TREND_DELTA_PCT")
        )
    )
    freq = recurrence.repeat_frequency(readings, month).where(F.col("N_MONTHS") >= 6).agg(
        F.min(F.struct((-F.col("LOCATIONS")).alias("n"), F.col("N_MONTHS").alias("k"))).alias("_b")
    ).select(F.coalesce(-F.col("_b.n"), F.lit(0)).cast("bigint").alias("REPEAT_6PLUS"))
    burden = recurrence.repeat_summary(readings, month).select(
        F.when(F.col("REPEAT_LOCATIONS") > 0, F.col("REPEAT_OCCURRENCES") / F.col("REPEAT_LOCATIONS"))
        .otherwise(F.lit(0.0))
        .alias("REPEAT_BURDEN")
    )
    share = F.col("PASCA") / (F.col("PRA") + F.col("PASCA"))
    pasca = class_pra_pasca(readings, month).where((F.col("PRA") + F.col("PASCA")) > 0).agg(
        F.min(F.struct((-share).alias("s"), F.col("CATEGORY").alias("v"))).alias("_b")
    ).select(F.col("_b.v").alias("HIGHEST_PASCA_CATEGORY"), (-F.col("_b.s") * 100.0).alias("HIGHEST_PASCA_SHARE_PCT"))
    out = attach(attach(attach(attach(attach(top_cat, area), two), freq), burden), pasca)
    return out.select(
        "TOP_CATEGORY", "TOP3_SHARE_PCT", "TOP_UNITAP", "TOP_UNITAP_LOCATIONS", "TREND_DELTA_PCT",
        "REPEAT_6PLUS", "REPEAT_BURDEN", "HIGHEST_PASCA_CATEGORY", "HIGHEST_PASCA_SHARE_PCT",
    )


def _long(df: DataFrame, chart: str, label: str, value: str, series: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(chart).alias("CHART"),
        F.col(label).cast("string").alias("LABEL"),
        (series if series is not None else F.lit(None).cast("string")).alias("SERIES"),
        F.col(value).cast("double").alias("VALUE"),
    )


def _measures(df: DataFrame, chart: str, label: Column) -> DataFrame:
    """Every number of a statistics frame as a row of its own, named by SERIES."""
    names = [f.name for f in df.schema if f.dataType.simpleString() in ("double", "bigint", "int")]
    pairs = F.array(*[F.struct(F.lit(c).alias("SERIES"), F.col(c).cast("double").alias("VALUE")) for c in names])
    return df.select(label.alias("LABEL"), F.explode(pairs).alias("p")).select(
        F.lit(chart).alias("CHART"), "LABEL", "p.SERIES", "p.VALUE"
    )


def _statistics(readings: DataFrame, month: str) -> list[DataFrame]:
    """The statistics of the executive page; pairs are labelled 'Y ~ X'."""
    features = materialize(statistics.feature_table(readings, month))
    recent = materialize(month_slice(readings, month))
    pair = F.concat_ws(" ~ ", "FEATURE_Y", "FEATURE_X")
    return [
        _measures(statistics.correlation_target(features), "correlation_target", F.col("FEATURE")),
        _measures(statistics.regression_target(features), "regression_target", F.col("FEATURE")),
        _long(statistics.feature_importance(features), "feature_importance", "FEATURE", "IMPORTANCE", F.col("DIRECTION")),
        _measures(statistics.correlation_pairs(recent, month), "correlation_pairs", pair),
        _measures(statistics.regression_pairs(recent, month), "regression_pairs", pair),
        _long(statistics.correlation_importance(recent, month), "correlation_importance", "FEATURE", "IMPORTANCE", F.col("DIRECTION")),
    ]


def executive_charts(
    readings: DataFrame, latest: DataFrame, prepaid: DataFrame, postpaid: DataFrame, month: str
) -> DataFrame:
    """All chart frames and statistics of the executive page for one month in
    long form (CHART, LABEL, SERIES, VALUE).

    The readings up to the month are deduplicated and written down once
    (`materialize`); the statistics read them there. The charts share a location
    profile made from them."""
    readings = materialize(history_slice(readings, month).select(*PROFILE_COLUMNS, *READING_FEATURES))
    hist = materialize(location_profile(readings, month))
    parts = [
        _long(suspect.by_classification(hist, month), "by_classification", "CATEGORY", "LOCATIONS"),
        _long(suspect.by_unitap(hist, month), "by_unitap", "UNITAP", "LOCATIONS"),
        _long(suspect.by_tariff(hist, month), "by_tariff", "TARIFF", "LOCATIONS"),
        _long(suspect.top_units(hist, month), "top_units", "UNITUP", "LOCATIONS"),
        _long(suspect.monthly_trend(hist, month), "monthly_trend", "MONTH", "LOCATIONS"),
        _long(suspect.heatmap(hist, month), "heatmap", "UNITAP", "LOCATIONS", F.col("CATEGORY")),
        _long(pra_vs_pasca(hist, month), "pra_vs_pasca", "CATEGORY", "LOCATIONS", F.col("TYPE")),
        _long(concentration(hist, month), "concentration", "UNITAP", "SHARE_PCT"),
        _long(recurrence.repeat_frequency(hist, month), "repeat_frequency", "N_MONTHS", "LOCATIONS"),
        _long(priority_by_class(hist, month), "priority_by_class", "CATEGORY", "SCORE"),
        _long(priority_by_unitap(hist, month), "priority_by_unitap", "UNITAP", "SCORE"),
        _long(customer_type_totals(prepaid, postpaid, month), "customer_type_totals", "CUSTOMER_TYPE", "TOTAL"),
        _long(
            customer_type_classes(prepaid, postpaid, month), "customer_type_classes", "CLASSIFICATION", "TOTAL",
            F.col("CUSTOMER_TYPE"),
        ),
        *_statistics(readings, month),
    ]
    cov = inspection_coverage(hist, latest, month)
    stacked = cov.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("LABEL"), F.col(c).cast("double").alias("VALUE")) for c in cov.columns])
        ).alias("p")
    ).select(F.lit("inspection_coverage").alias("CHART"), "p.LABEL", F.lit(None).cast("string").alias("SERIES"), "p.VALUE")
    out = stacked
    for p in parts:
        out = out.unionByName(p)
    return out
