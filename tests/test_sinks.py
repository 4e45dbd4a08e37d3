"""Publishing month partitions, compaction and CSV export."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterwatch.sources.sinks import (
    EmptyRunError,
    compact_months,
    export_csv,
    export_frame,
    partition_file_counts,
    publish_months,
    read_table,
)

SCHEMA = "MONTH string, IDPEL string, NAMA string, DLPD string"


def table_rows(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path).select("MONTH", "IDPEL", "NAMA", "DLPD").collect())


def test_publish_replaces_only_months_of_the_run(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-"), "t")
    a = spark.createDataFrame([("202501", "1", "a", "0"), ("202502", "2", "b", "5"), ("202502", "3", "c", "7")], SCHEMA)
    publish_months(a, path)
    b = spark.createDataFrame([("202502", "9", "z", "1"), ("202503", "4", "d", "2")], SCHEMA)
    metrics = publish_months(b, path)
    assert metrics["rows"] == 2
    assert table_rows(spark, path) == [("202501", "1", "a", "0"), ("202502", "9", "z", "1"), ("202503", "4", "d", "2")]


def test_empty_run_fails_and_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-"), "t")
    a = spark.createDataFrame([("202501", "1", "a", "0")], SCHEMA)
    publish_months(a, path)
    before = sorted(glob.glob(os.path.join(path, "MONTH=*", "*.parquet")))
    with pytest.raises(EmptyRunError):
        publish_months(a.where(F.lit(False)), path)
    assert sorted(glob.glob(os.path.join(path, "MONTH=*", "*.parquet"))) == before
    assert table_rows(spark, path) == [("202501", "1", "a", "0")]


def test_compaction_keeps_rows_and_leaves_one_file_per_month(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = os.path.join(base, "src"), os.path.join(base, "dst")
    rows = [(f"2025{m:02d}", str(i), f"n{i}", str(i % 3)) for m in (1, 2, 3) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    df.write.partitionBy("MONTH").parquet(src)
    extra = spark.createDataFrame([("202503", "x", "extra", "1", 7.5)], SCHEMA + ", RPTAG double")
    extra.write.mode("append").partitionBy("MONTH").parquet(src)
    compact_months(spark, src, dst)
    counts = {r.MONTH: r.N_FILES for r in partition_file_counts(spark, dst).collect()}
    assert set(counts.values()) == {1}
    out = read_table(spark, dst)
    assert out.count() == len(rows) + 1
    assert "RPTAG" in out.columns
    assert out.where(F.col("RPTAG").isNotNull()).count() == 1


def test_export_keeps_table_column_order_and_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("202603", "1", "a", "5"), ("202602", "2", "b", "6")], SCHEMA)
    assert export_frame(df, ["DLPD", "IDPEL"], {"MONTH": " 202603 "}).columns == ["IDPEL", "DLPD"]
    with pytest.raises(ValueError):
        export_frame(df, ["IDPEL", "NOPE"])
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    export_csv(df, ["DLPD", "IDPEL"], path, {"MONTH": "202603"})
    data = []
    for f in sorted(glob.glob(os.path.join(path, "*.csv"))):
        lines = open(f).read().splitlines()
        assert lines[0] == "IDPEL,DLPD"
        data += lines[1:]
    assert data == ["1,5"]


def test_compaction_spreads_large_months(spark):
    from meterwatch.sources.sinks import files_for_size

    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = os.path.join(base, "src"), os.path.join(base, "dst")
    rows = [("202501" if i % 4 else "202502", str(i), f"name-{i}", str(i % 7)) for i in range(4000)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.partitionBy("MONTH").parquet(src)
    sizes = files_for_size(spark, src, target_bytes=1)
    assert set(sizes) == {"202501", "202502"} and all(v > 1 for v in sizes.values())
    compact_months(spark, src, dst, files_per_partition={"202501": 3})
    counts = {str(r.MONTH): r.N_FILES for r in partition_file_counts(spark, dst).collect()}
    assert counts["202502"] == 1 and 1 < counts["202501"] <= 3
    assert read_table(spark, dst).count() == len(rows)


def test_compaction_gives_each_month_a_task_of_its_own(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = os.path.join(base, "src"), os.path.join(base, "dst")
    rows = [(f"2025{i % 12 + 1:02d}" if i % 13 else None, str(i), f"n{i}", "0") for i in range(1300)]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("MONTH").parquet(src)
    before = sorted(map(repr, read_table(spark, src).collect()))
    compact_months(spark, src, dst)
    assert sorted(map(repr, read_table(spark, dst).collect())) == before
    files = glob.glob(os.path.join(dst, "MONTH=*", "*.parquet"))
    tasks = {os.path.basename(f).split("-")[1] for f in files}  # part-TASK-...
    assert len(files) == len(tasks) == 13
