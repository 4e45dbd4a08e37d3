"""Incremental jobs give the batch result, also when a batch is replayed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterwatch.operators.dedup import first_per_key
from meterwatch.plans.facts import (
    READINGS_COLUMNS,
    build_location_master,
    ingest_billing_postpaid,
    ingest_meter_readings,
)
from meterwatch.sources.landing import read_landed
from meterwatch.streaming.billing import (
    DEDUP_COLUMNS,
    merge_postpaid_batch,
    read_dedup_table,
    read_postpaid_table,
    scoped,
    stream_dedup_first,
    stream_ingest_billing,
)
from meterwatch.streaming.master import read_master_table, stream_upsert_master
from meterwatch.streaming.readings import merge_readings_batch, read_readings_table, stream_ingest_readings
from tests.conftest import data_dir


def land(spark, sf_dir, table, folder):
    """One folder per source file, file times ascending in source-file order."""
    df = read_landed(spark, sf_dir, table)
    df.repartition("SOURCE_FILE").write.partitionBy("SOURCE_FILE").parquet(folder)
    names = sorted(os.listdir(folder))
    pairs = sorted((n.split("=", 1)[1], n) for n in names if n.startswith("SOURCE_FILE="))
    for i, (_, n) in enumerate(pairs):
        for f in os.listdir(os.path.join(folder, n)):
            os.utime(os.path.join(folder, n, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return len(pairs)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_stream_readings_equal_batch(spark, small):
    base = tempfile.mkdtemp(prefix="stream-readings-")
    landing = os.path.join(base, "landing")
    n = land(spark, small, "meter_readings", landing)
    table, keys = os.path.join(base, "t"), os.path.join(base, "k")
    q = stream_ingest_readings(spark, landing, table, keys, os.path.join(base, "cp"), max(1, n // 6))
    q.awaitTermination()
    got = rows(read_readings_table(spark, table), READINGS_COLUMNS)
    want = rows(ingest_meter_readings(read_landed(spark, small, "meter_readings")), READINGS_COLUMNS)
    assert got == want


def test_replayed_readings_batch_changes_nothing(spark, small):
    base = tempfile.mkdtemp(prefix="replay-")
    raw = read_landed(spark, small, "meter_readings")
    files = sorted(r[0] for r in raw.select("SOURCE_FILE").distinct().collect())
    half = files[len(files) // 2]
    table, keys = os.path.join(base, "t"), os.path.join(base, "k")
    merge_readings_batch(spark, raw.where(F.col("SOURCE_FILE") < half), 0, table, keys)
    second = raw.where(F.col("SOURCE_FILE") >= half)
    merge_readings_batch(spark, second, 1, table, keys)
    merge_readings_batch(spark, second, 1, table, keys)
    got = rows(read_readings_table(spark, table), READINGS_COLUMNS)
    assert got == rows(ingest_meter_readings(raw), READINGS_COLUMNS)


def test_stream_billing_equal_batch(spark, small):
    base = tempfile.mkdtemp(prefix="stream-billing-")
    landing = os.path.join(base, "landing")
    n = land(spark, small, "billing_postpaid", landing)
    master = build_location_master(read_landed(spark, small, "location_sources")).checkpoint(eager=True)
    table = os.path.join(base, "t")
    q = stream_ingest_billing(spark, landing, table, master, os.path.join(base, "cp"), max(1, n // 5))
    q.awaitTermination()
    want_df = ingest_billing_postpaid(read_landed(spark, small, "billing_postpaid"), master)
    assert rows(read_postpaid_table(spark, table), want_df.columns) == rows(want_df, want_df.columns)


def test_billing_batch_cut_off_while_publishing_loses_nothing(spark, small):
    """A crash leaves some months of a batch unpublished; its replay completes them."""
    table = os.path.join(tempfile.mkdtemp(prefix="billing-crash-"), "t")
    raw = read_landed(spark, small, "billing_postpaid")
    master = build_location_master(read_landed(spark, small, "location_sources")).checkpoint(eager=True)
    files = sorted(r[0] for r in raw.select("SOURCE_FILE").distinct().collect())
    first, second = (raw.where(c) for c in (F.col("SOURCE_FILE") < files[len(files) // 2], F.col("SOURCE_FILE") >= files[len(files) // 2]))
    merge_postpaid_batch(spark, first, table, master, 0)
    before = rows(read_postpaid_table(spark, table), ["IDPEL", "MONTH"])
    merge_postpaid_batch(spark, second.where(F.col("SOURCE_FILE") == files[-1]), table, master, 1)
    assert set(before) <= set(rows(read_postpaid_table(spark, table), ["IDPEL", "MONTH"]))
    merge_postpaid_batch(spark, second, table, master, 1)
    want = ingest_billing_postpaid(raw, master)
    assert rows(read_postpaid_table(spark, table), want.columns) == rows(want, want.columns)


def test_stream_dedup_first_equal_batch(spark, small):
    base = tempfile.mkdtemp(prefix="stream-dedup-")
    landing = os.path.join(base, "landing")
    n = land(spark, small, "billing_postpaid", landing)
    out = os.path.join(base, "out")
    q = stream_dedup_first(spark, landing, out, os.path.join(base, "cp"), max(1, n // 5))
    q.awaitTermination()
    raw = read_landed(spark, small, "billing_postpaid")
    want = first_per_key(scoped(raw), ["IDPEL", "SCOPE"], ["SOURCE_FILE", "ROW_NO"])
    assert rows(read_dedup_table(spark, out), DEDUP_COLUMNS) == rows(want, DEDUP_COLUMNS)


def test_stream_master_upsert_equal_batch(spark, small):
    base = tempfile.mkdtemp(prefix="stream-master-")
    landing = os.path.join(base, "landing")
    n = land(spark, small, "location_sources", landing)
    master = os.path.join(base, "m")
    q = stream_upsert_master(spark, landing, master, os.path.join(base, "cp"), max(1, n // 5))
    q.awaitTermination()
    want = build_location_master(read_landed(spark, small, "location_sources"))
    assert rows(read_master_table(spark, master), want.columns) == rows(want, want.columns)


def test_readings_restart_continues_without_loss_or_duplicates(spark, small):
    """A first run sees half of the landed files; files landing later are
    picked up by a restart from the same checkpoint."""
    base = tempfile.mkdtemp(prefix="stream-restart-")
    staged = os.path.join(base, "staged")
    land(spark, small, "meter_readings", staged)
    folders = sorted(d for d in os.listdir(staged) if d.startswith("SOURCE_FILE="))
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    half = len(folders) // 2
    for d in folders[:half]:
        os.rename(os.path.join(staged, d), os.path.join(landing, d))
    table, keys, cp = os.path.join(base, "t"), os.path.join(base, "k"), os.path.join(base, "cp")
    stream_ingest_readings(spark, landing, table, keys, cp, 3).awaitTermination()
    first = read_readings_table(spark, table).count()
    for d in folders[half:]:
        os.rename(os.path.join(staged, d), os.path.join(landing, d))
    stream_ingest_readings(spark, landing, table, keys, cp, 3).awaitTermination()
    got = rows(read_readings_table(spark, table), READINGS_COLUMNS)
    want = rows(ingest_meter_readings(read_landed(spark, small, "meter_readings")), READINGS_COLUMNS)
    assert 0 < first < len(got)
    assert got == want
