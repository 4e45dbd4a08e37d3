"""Billing lists over all months, whole pages, literal search and odd values."""

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.functions import number_or_null
from meterwatch.plans import dlpd
from meterwatch.plans.warehouse import Facts
from meterwatch.sources import sinks
from meterwatch.sources.columns import standard_names
from meterwatch.streaming.common import read_if_exists
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def facts(spark):
    return Facts(spark, data_dir("sf0.001"))


def test_all_months_count_each_customer_once(spark, facts):
    units = jobs.dlpd_by_unit(spark, data_dir("sf0.001"), "ALL").collect()
    assert units and all(u["NORMAL"] + u["TEMUAN"] + u["BELUM"] == u["TOTAL"] for u in units)
    customers = jobs.dlpd_customers(spark, data_dir("sf0.001"), "ALL", page=1, size=100_000)
    ids = [r["IDPEL"] for r in customers.collect()]
    assert len(ids) == len(set(ids)) == facts.postpaid_core.select("IDPEL").distinct().count()


def test_search_text_is_literal(facts):
    found = dlpd.dlpd_customers_filtered(facts.postpaid_core, facts.latest_values, None, search="_")
    expected = facts.postpaid_core.where(F.concat_ws(" ", "IDPEL", "NAMA", "ALAMAT").contains("_")).select("IDPEL").distinct()
    assert found.count() <= expected.count()


def test_nan_text_is_no_number(spark):
    df = spark.createDataFrame([("NaN",), (" 35 ",), ("NORMAL",)], "v string")
    assert [r[0] for r in df.select(number_or_null("v")).collect()] == [None, 35.0, None]


def test_generated_names_are_unique():
    assert standard_names(["IDPEL", "A", "A", "A_1"]) == ["IDPEL", "A", "A_1", "A_1_1"]


def test_overwritten_table_keeps_no_old_month(spark, scratch_dir):
    path = f"{scratch_dir}/whole-table"
    for month in ("202601", "202602"):
        sinks.write_table(spark.createDataFrame([("a", month)], "ID string, MONTH string"), path, "MONTH")
    assert [str(r["MONTH"]) for r in spark.read.parquet(path).collect()] == ["202602"]


def test_store_without_data_files_counts_as_empty(spark, scratch_dir):
    path = f"{scratch_dir}/no-rows"
    spark.createDataFrame([], "ID string, MONTH string").write.partitionBy("MONTH").parquet(path)
    assert read_if_exists(spark, path) is None
