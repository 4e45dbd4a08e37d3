"""Report entry points: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a warehouse folder that `plans.build.build_facts` wrote, where a
month's report reads only that month's files, or a landing folder holding the
landed source tables (meter_readings, billing_postpaid, billing_prepaid,
field_inspections, location_sources, landed_files), from which the facts are
derived lazily. A report's keyword arguments carry its parameters (the month the
dashboards open on, page, filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.operators.materialize import materialize
from meterwatch.plans import dlpd, executive, findings, geography, history, recurrence, statistics, suspect, suspect_page, targets
from meterwatch.plans import files as landed
from meterwatch.plans import facts as fact_builders
from meterwatch.plans.inspections import inspections_by_month as _inspections_by_month
from meterwatch.plans.inspections import latest_inspection as _latest_inspection
from meterwatch.plans.inspections import team_workload as _team_workload
from meterwatch.plans.warehouse import Facts, open_facts
from meterwatch.sources import catalog, sinks
from meterwatch.vocab import DS_INSPECTIONS, DS_LOCATIONS, DS_POSTPAID, DS_PREPAID, DS_READINGS, NOT_INSPECTED

# Month the monitoring dashboards open on unless the caller names another one.
REPORT_MONTH = "202603"
# Customer / location used by the single-customer views unless named.
SAMPLE_ID = "520000000042"


# --------------------------------------------------------------------------- facts


def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).readings


def ingest_billing_postpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).postpaid


def ingest_billing_prepaid(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).prepaid


def ingest_field_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).inspections


def build_location_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).master


def build_suspect_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).suspect_detail


def build_dlpd_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).dlpd_customer


def latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_inspection(
        open_facts(spark, data_dir).inspections,
        ("ID_P2TL", "WAKTU_PERIKSA", "STATUS_KWH", "UPDATE_STATUS", "DLPD", "LATITUDE", "LONGITUDE"),
    )


def inspections_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inspections_by_month(open_facts(spark, data_dir).inspections)


def inspection_team_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections, customers, officers and findings per team and month."""
    return _team_workload(open_facts(spark, data_dir).inspections)


def latest_inspection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_facts(spark, data_dir).latest_values


def hierarchy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area -> region mapping from every source that carries both levels."""
    land = open_facts(spark, data_dir).landing
    pairs = (
        land.billing_prepaid.select("UNITAP", "UNITUPI")
        .unionByName(land.location_sources.select("UNITAP", "UNITUPI"))
        .unionByName(land.meter_readings.select("UNITAP", "UNITUPI"))
    )
    return fact_builders.hierarchy_map(pairs)


# --------------------------------------------------------------------------- suspect


def total_locations(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.total_locations(open_facts(spark, data_dir).readings, month)


def by_classification(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.by_classification(open_facts(spark, data_dir).readings, month)


def by_unitap(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.by_unitap(open_facts(spark, data_dir).readings, month)


def by_tariff(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.by_tariff(open_facts(spark, data_dir).readings, month)


def top_units(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.top_units(open_facts(spark, data_dir).readings, month)


def monthly_trend(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.monthly_trend(open_facts(spark, data_dir).readings, month)


def approx_monthly_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.approx_monthly_locations(open_facts(spark, data_dir).readings)


def heatmap(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.heatmap(open_facts(spark, data_dir).readings, month)


def row_count_charts(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.row_count_charts(open_facts(spark, data_dir).readings, month)


def suspect_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.suspect_main(open_facts(spark, data_dir).suspect_detail)


def suspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.suspect_summary(open_facts(spark, data_dir).suspect_detail)


def summary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.summary_by_location(open_facts(spark, data_dir).readings)


def suspect_locations(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.suspect_locations(open_facts(spark, data_dir).readings, month)


def dash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.dash_totals(open_facts(spark, data_dir).readings)


def dash_top_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.dash_top_unit(open_facts(spark, data_dir).readings)


def dash_location_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect.dash_location_distribution(open_facts(spark, data_dir).readings)


def location_trend(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, location: str = SAMPLE_ID) -> DataFrame:
    return suspect.location_trend(open_facts(spark, data_dir).readings, month, location)


def location_reading_stats(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, location: str = SAMPLE_ID
) -> DataFrame:
    return suspect.location_reading_stats(open_facts(spark, data_dir).readings, month, location)


def suspect_detail_page(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, page: int = 1, size: int = 100, after: dict | None = None
) -> DataFrame:
    f = open_facts(spark, data_dir)
    return suspect.suspect_detail_page(f.readings, f.inspections, month, page, size, after)


def suspect_detail_filtered(
    spark: SparkSession,
    data_dir: str,
    month: str = REPORT_MONTH,
    unitupi: str = "64",
    unitap: str = "",
    unitup: str = "",
    tariff: str = "",
    category: str = "UNBALANCE CURRENT BY INSTANT",
    search: str = "sa",
    inspection: str = NOT_INSPECTED,
) -> DataFrame:
    """A month's readings narrowed by unit, tariff, anomaly category, free text and inspection status."""
    f = open_facts(spark, data_dir)
    filters = {"UNITUPI": unitupi, "UNITAP": unitap, "UNITUP": unitup, "TARIFF": tariff}
    return suspect.suspect_detail_filtered(f.readings, f.inspections, month, filters, category, search, inspection)


def suspect_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct suspect locations for every drill-down of the dashboards."""
    return suspect.suspect_cube(open_facts(spark, data_dir).readings)


def suspect_map(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return suspect.suspect_map(f.readings, f.latest_inspection, f.master, month)


def suspect_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect and inspected locations per month and map tile, for every zoom."""
    f = open_facts(spark, data_dir)
    return geography.suspect_map_tiles(f.readings, f.latest_inspection, f.master)


def nearest_finding(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """A month's suspect locations without inspection, with the nearest known violation."""
    f = open_facts(spark, data_dir)
    return geography.nearest_finding(f.readings, f.inspections, f.latest_inspection, f.master, month)


def match_coverage_suspect(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return suspect.match_coverage_suspect(suspect_map(spark, data_dir, month))


def suspect_inspection_split(spark: SparkSession, data_dir: str) -> DataFrame:
    f = open_facts(spark, data_dir)
    return suspect.suspect_inspection_split(f.readings, f.inspections)


def finding_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which meter anomalies lead to findings, and what was billed back."""
    f = open_facts(spark, data_dir)
    return findings.finding_yield(f.readings, f.inspections)


def followup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which follow-up measures keep meters from being flagged again."""
    f = open_facts(spark, data_dir)
    return findings.followup_effect(f.readings, f.inspections)


def inspection_targets(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """A month's flagged locations that nobody inspected yet, by their chance of a finding."""
    f = open_facts(spark, data_dir)
    return targets.inspection_targets(f.readings, f.inspections, month)


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all sources know about each customer, month by month."""
    f = open_facts(spark, data_dir)
    return history.customer_months(f.postpaid_core, f.prepaid_core, f.readings, f.inspections)


def anomaly_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long anomalies last, and how long they go on after an inspection."""
    f = open_facts(spark, data_dir)
    return history.anomaly_spells(f.readings, f.inspections)


# --------------------------------------------------------------------------- recurrence


def repeat_frequency(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_frequency(open_facts(spark, data_dir).readings, month)


def repeat_summary(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_summary(open_facts(spark, data_dir).readings, month)


def repeat_intensity(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_intensity(open_facts(spark, data_dir).readings, month)


def repeat_by_class_location(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_by_class_location(open_facts(spark, data_dir).readings, month)


def repeat_by_class_own(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_by_class_own(open_facts(spark, data_dir).readings, month)


def repeat_by_unitap(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_by_unitap(open_facts(spark, data_dir).readings, month)


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.repeat_locations(open_facts(spark, data_dir).readings)


def repeat_cohort(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_cohort(open_facts(spark, data_dir).postpaid_core, month)


def repeat_options(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return recurrence.repeat_options(open_facts(spark, data_dir).postpaid_core, dlpd.month_parameter(month))


def filter_repeat(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, n: int = 3) -> DataFrame:
    return recurrence.filter_repeat(open_facts(spark, data_dir).postpaid_core, dlpd.month_parameter(month), n)


# --------------------------------------------------------------------------- billing monitoring


def dlpd_dashboard(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_dashboard(f.postpaid_core, f.latest_values, dlpd.month_parameter(month))


def prepaid_dashboard(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Inspection progress of a month's prepaid anomaly customers (same measures
    as the postpaid dashboard)."""
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_dashboard(f.prepaid_core, f.latest_values, dlpd.month_parameter(month))


def prepaid_customers(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, problem: str = "TIDAK BELI TOKEN", unitap: str = "", outcome: str = ""
) -> DataFrame:
    """A month's prepaid anomaly customers with one problem, their inspections and map position."""
    f = open_facts(spark, data_dir)
    return dlpd.prepaid_customers(
        f.prepaid_core, f.latest_values, f.latest_inspection, f.master, dlpd.month_parameter(month), problem, {"UNITAP": unitap}, outcome
    )


def prepaid_by_unit(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Inspection progress of a month's prepaid anomaly customers per service unit."""
    f = open_facts(spark, data_dir)
    return dlpd.prepaid_by_unit(f.prepaid_core, f.latest_values, dlpd.month_parameter(month))


def dlpd_by_unit(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_by_unit(f.postpaid_core, f.latest_values, dlpd.month_parameter(month))


def dlpd_customers_page(
    spark: SparkSession,
    data_dir: str,
    month: str = REPORT_MONTH,
    page: int = 1,
    size: int = 50,
    search: str = "ra",
    outcome: str = "",
    unitap: str = "",
    problem: str = "",
    repeat: int | None = 2,
) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_customers_page(
        f.postpaid_core, f.latest_values, dlpd.month_parameter(month), page, size, search, outcome, {"UNITAP": unitap}, problem, repeat
    )


def dlpd_unit_trend(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_unit_trend(f.postpaid_core, f.latest_values, dlpd.month_parameter(month))


def dlpd_customers(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, page: int = 2, size: int = 50, after: dict | None = None
) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_customers(f.postpaid_core, f.latest_values, dlpd.month_parameter(month), page, size, after)


def dlpd_customers_filtered(
    spark: SparkSession,
    data_dir: str,
    month: str = REPORT_MONTH,
    search: str = "ra",
    outcome: str = "temuan",
    unitap: str = "64110",
    problem: str = "",
) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_customers_filtered(
        f.postpaid_core, f.latest_values, dlpd.month_parameter(month), search, outcome, {"UNITAP": unitap}, problem
    )


def dlpd_customer_detail(spark: SparkSession, data_dir: str, idpel: str = SAMPLE_ID) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_customer_detail(f.postpaid_core, f.inspections, idpel)


def dlpd_map(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.dlpd_map(f.postpaid_core, f.latest_values, f.latest_inspection, f.master, dlpd.month_parameter(month))


def match_coverage_dlpd(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return dlpd.match_coverage_dlpd(f.postpaid_core, f.master, dlpd.month_parameter(month))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlpd.filter_options(open_facts(spark, data_dir).prepaid_core)


# --------------------------------------------------------------------------- executive



def executive_kpis(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.executive_kpis(f.readings, f.latest_inspection, month)


def inspection_coverage(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.inspection_coverage(f.readings, f.latest_inspection, month)


def kpi_population(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.kpi_population(f.prepaid_core, f.postpaid_core, f.readings, month)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.kpi_snapshot(f.dlpd_customer, f.suspect_detail, f.inspections)


def customer_type_totals(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.customer_type_totals(f.prepaid_core, f.postpaid_core, month)


def customer_type_classes(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.customer_type_classes(f.prepaid_core, f.postpaid_core, month)


def pra_vs_pasca(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.pra_vs_pasca(open_facts(spark, data_dir).readings, month)


def concentration(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.concentration(open_facts(spark, data_dir).readings, month)


def priority_by_class(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.priority_by_class(open_facts(spark, data_dir).readings, month)


def priority_by_unitap(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.priority_by_unitap(open_facts(spark, data_dir).readings, month)


def exposure_share(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.exposure_share(open_facts(spark, data_dir).readings, month)


def insight_metrics(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return executive.insight_metrics(open_facts(spark, data_dir).readings, month)


def merge_months(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = ("202601", "202602", "202603")
) -> DataFrame:
    return executive.merge_months(open_facts(spark, data_dir).readings, months)


def executive_charts(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return executive.executive_charts(f.readings, f.latest_inspection, f.prepaid_core, f.postpaid_core, month)


def suspect_analytics(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    f = open_facts(spark, data_dir)
    return suspect_page.suspect_analytics(f.readings, f.postpaid_core, month)


# --------------------------------------------------------------------------- statistics


def feature_table(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.feature_table(open_facts(spark, data_dir).readings, month)


def correlation_target(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.correlation_target(feature_table(spark, data_dir, month))


def regression_target(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.regression_target(feature_table(spark, data_dir, month))


def feature_importance(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    # Training passes over the features many times.
    return statistics.feature_importance(materialize(feature_table(spark, data_dir, month)))


def correlation_pairs(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.correlation_pairs(open_facts(spark, data_dir).readings, month)


def regression_pairs(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.regression_pairs(open_facts(spark, data_dir).readings, month)


def correlation_importance(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return statistics.correlation_importance(open_facts(spark, data_dir).readings, month)


# --------------------------------------------------------------------------- landed files


def classify_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.classify_files_by_header(open_facts(spark, data_dir).landing.landed_files)


def classify_files_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.classify_files_by_rules(open_facts(spark, data_dir).landing.landed_files)


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.validate_required_columns(open_facts(spark, data_dir).landing.landed_files)


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.standardize_headers(open_facts(spark, data_dir).landing.landed_files)


def file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.file_months(open_facts(spark, data_dir).landing.landed_files)


def group_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.group_files(open_facts(spark, data_dir).landing.landed_files)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.rejected_files(open_facts(spark, data_dir).landing.landed_files)


def expand_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    land = open_facts(spark, data_dir).landing
    return landed.expand_file_months(land.billing_postpaid, land.billing_prepaid)


# --------------------------------------------------------------------------- catalogue


def _physical(f: Facts) -> dict[str, DataFrame]:
    return {
        DS_READINGS: f.readings,
        DS_POSTPAID: f.postpaid,
        DS_PREPAID: f.prepaid,
        DS_INSPECTIONS: f.inspections,
        DS_LOCATIONS: f.master,
    }


def list_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_months(_physical(open_facts(spark, data_dir)))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dataset_overview(_physical(open_facts(spark, data_dir)))


def dataset_preview(
    spark: SparkSession,
    data_dir: str,
    dataset: str = DS_POSTPAID,
    month: str = REPORT_MONTH,
    unitup: str = "64111",
    limit: int = 900,
) -> DataFrame:
    df = _physical(open_facts(spark, data_dir))[dataset]
    return catalog.dataset_preview(df, {"MONTH": month, "UNITUP": unitup}, ["IDPEL", "MONTH", "NAMA", "DLPD"], limit)


def dataset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of the five facts as a load would record them."""
    parts = [catalog.registry_rows(name, df) for name, df in _physical(open_facts(spark, data_dir)).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values of every fact column per month."""
    return catalog.column_profile(_physical(open_facts(spark, data_dir)))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    land = open_facts(spark, data_dir).landing
    cols = [
        land.billing_postpaid.select(F.col("IDPEL").alias("RAW_ID")),
        land.billing_prepaid.select(F.col("IDPEL").alias("RAW_ID")),
        land.field_inspections.select(F.col("IDPEL").alias("RAW_ID")),
        land.location_sources.select(F.col("IDPEL").alias("RAW_ID")),
        land.meter_readings.select(F.col("LOCATION_CODE").alias("RAW_ID")),
    ]
    return catalog.normalize_ids(cols)


def canonical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_categories(open_facts(spark, data_dir).landing.meter_readings)


def parse_location_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_location_coordinates(open_facts(spark, data_dir).landing.location_sources)


def export_csv(
    spark: SparkSession,
    data_dir: str,
    month: str = REPORT_MONTH,
    unitup: str = "64111",
    columns: tuple[str, ...] = ("DLPD", "NAMA", "IDPEL"),
) -> DataFrame:
    """The rows an export of the postpaid fact writes (see `sinks.export_csv`)."""
    facts = open_facts(spark, data_dir)
    # The coordinates cost a join with the master, so only an export that asks for them has it.
    fact = facts.postpaid if {"LATITUDE", "LONGITUDE"} & {c.upper() for c in columns} else facts.postpaid_core
    return sinks.export_frame(fact, list(columns), {"MONTH": month, "UNITUP": unitup})


def export_combined_billing(
    spark: SparkSession,
    data_dir: str,
    month: str = "",
    unitupi: str = "",
    unitap: str = "",
    unitup: str = "",
    tarif: str = "",
    idpel: str = "",
) -> DataFrame:
    """The rows an export of both billing lists writes (see `sinks.export_csv`), each with its customer type."""
    f = open_facts(spark, data_dir)
    filters = {"MONTH": month, "UNITUPI": unitupi, "UNITAP": unitap, "UNITUP": unitup, "TARIF": tarif, "IDPEL": idpel}
    return sinks.export_frame(dlpd.combined_billing(f.postpaid_core, f.prepaid_core), dlpd.BILLING_COLUMNS, filters)
