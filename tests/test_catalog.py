"""Catalogue reports, registry upserts and resumable group loads."""

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.plans.warehouse import Facts
from meterwatch.streaming.resume import read_progress, resume_plan, run_groups
from tests.conftest import data_dir


def test_overview_counts_and_total(spark):
    path = data_dir("sf0.01")
    f = Facts(spark, path)
    rows = {r.DATASET: r for r in jobs.dataset_overview(spark, path).collect()}
    assert rows["suspect_anev"].ROW_COUNT == f.readings.count()
    assert rows["suspect_anev"].COLUMNS == f.readings.columns
    assert rows["TOTAL"].ROW_COUNT == sum(r.ROW_COUNT for k, r in rows.items() if k != "TOTAL")
    assert rows["TOTAL"].COLUMNS == [] and rows["TOTAL"].AVAILABLE
    assert rows["TOTAL"].N_MONTHS >= max(r.N_MONTHS for k, r in rows.items() if k != "TOTAL")


def test_preview_is_clamped_and_counts_all_matches(spark):
    path = data_dir("sf0.01")
    f = Facts(spark, path)
    out = jobs.dataset_preview(spark, path, unitup="", limit=900).collect()
    matching = f.postpaid.where(F.col("MONTH") == "202603").count()
    assert len(out) == min(500, matching)
    assert {r.TOTAL_MATCHING for r in out} == {matching}
    none = jobs.dataset_preview(spark, path, limit=0, month="209912").collect()
    assert none == []


def test_resume_skips_done_and_sets_failed_aside(spark):
    progress = os.path.join(tempfile.mkdtemp(prefix="progress-"), "p")
    groups = [("A", "202501"), ("A", "202502"), ("A", "202503"), ("B", "202501")]
    calls = []

    def work(dataset, month):
        calls.append((dataset, month))
        if (dataset, month) == ("A", "202502"):
            raise ValueError("unreadable file")
        return spark.range(5).count()

    run_groups(spark, groups, work, progress, stop_after=2)
    assert calls == [("A", "202501"), ("A", "202502")]
    plan = {(r.DATASET, r.MONTH): r.ACTION for r in resume_plan(
        spark.createDataFrame(groups, "DATASET string, MONTH string"), read_progress(spark, progress)).collect()}
    assert plan == {("A", "202501"): "SKIP", ("A", "202502"): "SET_ASIDE", ("A", "202503"): "RUN", ("B", "202501"): "RUN"}
    final = {(r.DATASET, r.MONTH): (r.STATUS, r.N_ROWS) for r in run_groups(spark, groups, work, progress).collect()}
    assert calls[2:] == [("A", "202503"), ("B", "202501")]
    assert final[("A", "202502")][0] == "FAILED"
    assert final[("B", "202501")] == ("DONE", 5)


def test_datasets_load_side_by_side_and_their_months_in_order(spark):
    progress = os.path.join(tempfile.mkdtemp(prefix="progress-"), "p")
    together, calls = threading.Barrier(2, timeout=60), []

    def work(dataset, month):
        calls.append((dataset, month))
        if month == "202501":
            together.wait()  # passes only when both datasets are being loaded
        return 1

    groups = [("A", "202501"), ("A", "202502"), ("A", "202503"), ("B", "202501"), ("B", "202502")]
    rows = run_groups(spark, groups, work, progress, side_by_side=True).collect()
    assert {(r.DATASET, r.MONTH, r.STATUS) for r in rows} == {(*g, "DONE") for g in groups}
    assert [[g for g in calls if g[0] == d] for d in "AB"] == [groups[:3], groups[3:]]


def test_registry_rows_match_the_facts(spark):
    path = data_dir("sf0.01")
    f = Facts(spark, path)
    reg = {(r.DATASET, r.PERIOD): (r.ROW_COUNT, r.COLUMN_COUNT) for r in jobs.dataset_registry(spark, path).collect()}
    readings = {r.MONTH: r["count"] for r in f.readings.groupBy("MONTH").count().collect()}
    assert {p: v[0] for (d, p), v in reg.items() if d == "suspect_anev"} == readings
    assert {v[1] for (d, _), v in reg.items() if d == "suspect_anev"} == {len(f.readings.columns)}
    blank = f.inspections.where(F.col("MONTH").isNull()).count()
    assert reg.get(("pengecekan", ""), (0, 0))[0] == blank
