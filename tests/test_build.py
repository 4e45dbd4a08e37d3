"""The full load writes every table, and the written facts equal the lazy ones."""

import os
import tempfile

import pytest

from meterwatch import jobs
from meterwatch.plans.build import build_facts
from meterwatch.plans.warehouse import Facts, WrittenFacts
from meterwatch.sources.landing import Landing
from tests.conftest import data_dir


TABLES = ("location_master", "readings", "billing_postpaid", "billing_prepaid", "inspections", "inspection_values",
          "suspect_detail", "suspect_main", "suspect_summary", "suspect_cube", "suspect_map_tiles", "dlpd_customer", "kpi_snapshot",
          "customer_months", "registry", "load_report")


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def built(spark):
    """The small tables' warehouse folder and the accounts of its load."""
    out = tempfile.mkdtemp(prefix="warehouse-")
    return out, build_facts(spark, data_dir("sf0.001"), out).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_landed_row_is_accounted_for(spark, built, scale):
    landing, (out, rows) = data_dir(scale), built
    if scale != "sf0.001":
        out = tempfile.mkdtemp(prefix="warehouse-")
        rows = build_facts(spark, landing, out).collect()
    assert all(os.path.isdir(os.path.join(out, name)) for name in TABLES)
    assert all(r.ROWS_READ == r.REJECTED + r.DUPLICATES + r.WRITTEN and min(r[3:]) >= 0 for r in rows)
    land, facts = Landing(spark, landing), Facts(spark, landing)
    for name, source, fact in [
        ("suspect_anev", land.meter_readings, facts.readings), ("dlpd_pascabayar", land.billing_postpaid, facts.postpaid),
        ("dlpd_prabayar", land.billing_prepaid, facts.prepaid), ("pengecekan", land.field_inspections, facts.inspections),
        ("customer_location", land.location_sources, facts.master),
    ]:
        own = [r for r in rows if r.DATASET == name]
        assert {r.SOURCE_FILE for r in own} == {r[0] for r in source.select("SOURCE_FILE").distinct().collect()}
        assert sum(r.ROWS_READ for r in own) == source.count()
        assert sum(r.WRITTEN for r in own) == fact.count()
    counts = {r.TABLE_NAME: r.COUNTS for r in spark.read.parquet(os.path.join(out, "load_report")).collect()}
    assert 0 < counts["location_master"]["valid_pairs"] <= counts["location_master"]["pairs"]
    assert "failed_DAYA" in counts["inspections"]


def test_second_load_changes_nothing(spark, built):
    out, rows = built
    tables = ("readings", "inspections", "location_master")
    before = {t: _rows(WrittenFacts(spark, out).table(t)) for t in tables}
    assert _rows(build_facts(spark, data_dir("sf0.001"), out)) == sorted(map(repr, rows))
    assert before == {t: _rows(WrittenFacts(spark, out).table(t)) for t in tables}


def test_failed_and_empty_datasets_are_set_aside(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    land = Landing(spark, data_dir("sf0.001"))
    for name in ("meter_readings", "billing_postpaid", "field_inspections", "location_sources"):
        rows = land.table(name)
        (rows.limit(0) if name == "location_sources" else rows).write.parquet(f"{landing}/{name}.parquet")
    accounts = build_facts(spark, landing, out)  # billing_prepaid is missing
    assert {r.DATASET for r in accounts.select("DATASET").distinct().collect()} == {"suspect_anev", "dlpd_pascabayar", "pengecekan"}
    status = {r.TABLE_NAME: r.STATUS for r in spark.read.parquet(f"{out}/load_report").collect()}
    assert (status["billing_prepaid"], status["location_master"], status["suspect_cube"]) == ("FAILED", "EMPTY", "WRITTEN")


def test_one_month_report_reads_one_month(spark, built):
    out = built[0]
    report = jobs.by_classification(spark, out)
    assert _rows(report) == _rows(jobs.by_classification(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(MONTH" in report._jdf.queryExecution().executedPlan().toString()


def test_reports_on_written_facts_equal_lazy_facts(spark, built):
    from meterwatch.plans import dlpd, executive, recurrence, suspect

    landing = data_dir("sf0.001")
    lazy, written = Facts(spark, landing), WrittenFacts(spark, built[0], landing)

    def same(a, b):
        key = repr
        assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)

    month = "202603"
    same(suspect.by_classification(lazy.readings, month), suspect.by_classification(written.readings, month))
    same(recurrence.repeat_summary(lazy.readings, month), recurrence.repeat_summary(written.readings, month))
    same(executive.executive_kpis(lazy.readings, lazy.latest_inspection, month),
         executive.executive_kpis(written.readings, written.latest_inspection, month))
    same(dlpd.dlpd_dashboard(lazy.postpaid_core, lazy.latest_values, month),
         dlpd.dlpd_dashboard(written.postpaid_core, written.latest_values, month))
    same(executive.kpi_snapshot(lazy.dlpd_customer, lazy.suspect_detail, lazy.inspections),
         executive.kpi_snapshot(written.dlpd_customer, written.suspect_detail, written.inspections))
    plan = suspect.by_classification(written.readings, month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(MONTH" in plan
