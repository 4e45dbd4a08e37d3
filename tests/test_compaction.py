"""Inspection batches in any order, and compaction that readers don't notice."""

import os
import tempfile

from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.plans.facts import build_location_master, ingest_billing_postpaid, ingest_field_inspections
from meterwatch.sources.landing import read_landed
from meterwatch.streaming.billing import compact_postpaid_table, merge_postpaid_batch, read_postpaid_table
from meterwatch.streaming.inspections import (
    compact_inspections_table,
    read_inspections_table,
    stream_ingest_inspections,
    upsert_inspections_batch,
)
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def test_inspections_in_any_order_with_restart_equal_the_batch_fact(spark):
    base, raw = tempfile.mkdtemp(prefix="inspections-"), read_landed(spark, data_dir("odd"), "field_inspections")
    landing, table, progress = (os.path.join(base, name) for name in ("landing", "table", "progress"))
    for part in (0, 1):  # the second half lands after the first run has stopped
        some = raw.where(F.pmod(F.xxhash64("ROW_NO"), F.lit(2)) == part)
        some.repartition(3, F.xxhash64("ROW_NO", "ID_P2TL")).write.mode("append").parquet(landing)
        stream_ingest_inspections(spark, landing, table, progress).awaitTermination()
    want = rows(ingest_field_inspections(raw))
    assert rows(read_inspections_table(spark, table)) == want
    assert compact_inspections_table(spark, table) and not compact_inspections_table(spark, table)
    assert rows(read_inspections_table(spark, table)) == want


def test_readers_see_a_state_only_when_complete(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="compaction-"), "billing")
    raw = read_landed(spark, data_dir("sf0.001"), "billing_postpaid")
    master = build_location_master(read_landed(spark, data_dir("sf0.001"), "location_sources")).checkpoint()
    part = lambda k: raw.where(F.pmod(F.xxhash64("SOURCE_FILE", "ROW_NO"), F.lit(4)) == k)
    for k in range(3):
        merge_postpaid_batch(spark, part(k), table, master, k)
    before = rows(read_postpaid_table(spark, table))
    assert compact_postpaid_table(spark, table)
    assert rows(read_postpaid_table(spark, table)) == before
    marker = [os.path.join(folder, "_SUCCESS") for folder, _, files in os.walk(f"{table}-compacted") if "_SUCCESS" in files]
    os.rename(marker[0], marker[0] + ".away")  # as if the compaction were still running
    assert rows(read_postpaid_table(spark, table)) == before
    os.rename(marker[0] + ".away", marker[0])
    merge_postpaid_batch(spark, part(3), table, master, 3)
    assert rows(read_postpaid_table(spark, table)) == rows(ingest_billing_postpaid(raw, master))
    plan = read_postpaid_table(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "-compacted" in plan and "PartitionFilters: [isnotnull(BATCH_ID" in plan


def test_pages_by_last_row_equal_numbered_pages(spark):
    landing = data_dir("odd")
    last = None
    for page in (1, 2, 3):
        numbered = jobs.suspect_detail_page(spark, landing, page=page, size=40).drop("POS")
        assert rows(jobs.suspect_detail_page(spark, landing, size=40, after=last).drop("POS")) == rows(numbered)
        last = jobs.suspect_detail_page(spark, landing, page=page, size=40).orderBy("POS").collect()[-1].asDict()
    customers = jobs.dlpd_customers(spark, landing, page=1, size=30).orderBy("UNITUP", "NAMA", "IDPEL").collect()
    following = jobs.dlpd_customers(spark, landing, size=30, after=customers[-1].asDict())
    assert rows(following) == rows(jobs.dlpd_customers(spark, landing, page=2, size=30))
