"""Composite pages agree with the individual reports they gather."""

import math

import pytest

from meterwatch import jobs
from tests.conftest import data_dir


def as_map(rows, label, value, series=None):
    return {(str(r[label]), None if series is None else str(r[series])): float(r[value]) for r in rows}


@pytest.fixture(scope="module")
def charts(spark):
    path = data_dir("sf0.01")
    rows = jobs.executive_charts(spark, path).collect()
    out = {}
    for r in rows:
        out.setdefault(r.CHART, {})[(r.LABEL, r.SERIES)] = r.VALUE
    return path, out


@pytest.mark.parametrize(
    "chart,job,label,value,series",
    [
        ("by_classification", "by_classification", "CATEGORY", "LOCATIONS", None),
        ("by_tariff", "by_tariff", "TARIFF", "LOCATIONS", None),
        ("top_units", "top_units", "UNITUP", "LOCATIONS", None),
        ("monthly_trend", "monthly_trend", "MONTH", "LOCATIONS", None),
        ("heatmap", "heatmap", "UNITAP", "LOCATIONS", "CATEGORY"),
        ("pra_vs_pasca", "pra_vs_pasca", "CATEGORY", "LOCATIONS", "TYPE"),
        ("concentration", "concentration", "UNITAP", "SHARE_PCT", None),
        ("repeat_frequency", "repeat_frequency", "N_MONTHS", "LOCATIONS", None),
        ("priority_by_class", "priority_by_class", "CATEGORY", "SCORE", None),
        ("priority_by_unitap", "priority_by_unitap", "UNITAP", "SCORE", None),
        ("customer_type_totals", "customer_type_totals", "CUSTOMER_TYPE", "TOTAL", None),
        ("customer_type_classes", "customer_type_classes", "CLASSIFICATION", "TOTAL", "CUSTOMER_TYPE"),
        ("correlation_importance", "correlation_importance", "FEATURE", "IMPORTANCE", "DIRECTION"),
    ],
)
def test_chart_equals_report(spark, charts, chart, job, label, value, series):
    path, out = charts
    want = as_map(getattr(jobs, job)(spark, path).collect(), label, value, series)
    got = out[chart]
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9)


def test_statistics_equal_their_reports(spark, charts):
    path, out = charts
    for job, measures in (("correlation_target", ("R", "P_VALUE", "N")), ("regression_target", ("SLOPE", "INTERCEPT", "R2"))):
        for r in getattr(jobs, job)(spark, path).collect():
            for m in measures:
                assert out[job][(r.FEATURE, m)] == pytest.approx(r[m], rel=1e-6, abs=1e-9)
    for job in ("correlation_pairs", "regression_pairs"):
        rows = getattr(jobs, job)(spark, path).collect()
        assert {label for label, _ in out[job]} == {f"{r.FEATURE_Y} ~ {r.FEATURE_X}" for r in rows}
    assert sum(out["feature_importance"].values()) > 0


def test_coverage_block_equals_report(spark, charts):
    path, out = charts
    cov = jobs.inspection_coverage(spark, path).collect()[0].asDict()
    assert {k[0]: v for k, v in out["inspection_coverage"].items()} == pytest.approx({k: float(v) for k, v in cov.items()})


def test_suspect_page_sections(spark):
    path = data_dir("sf0.01")
    rows = jobs.suspect_analytics(spark, path).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.SECTION, {})[r.LABEL] = r.VALUE
    total = jobs.total_locations(spark, path).collect()[0].TOTAL_LOCATIONS
    assert sections["readings"]["LOCATIONS"] == total
    classes = {r.CATEGORY: r.LOCATIONS for r in jobs.by_classification(spark, path).collect()}
    assert sections["classification"] == pytest.approx({k: float(v) for k, v in classes.items()})
    summary = jobs.repeat_summary(spark, path).collect()[0].asDict()
    assert sections["repeat_cases"] == pytest.approx({k: float(v) for k, v in summary.items()})
