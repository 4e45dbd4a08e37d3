"""The streamed worklist equals one worked out from the whole facts, in any order of arrival."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.sources.landing import read_landed
from meterwatch.streaming.open_cases import compact_open_cases, read_open_cases, stream_open_cases, with_last_inspection
from tests.conftest import data_dir


def expected(spark, folder):
    last, flags = {}, defaultdict(list)
    for i in jobs.ingest_field_inspections(spark, folder).where("WAKTU_PERIKSA IS NOT NULL").collect():
        last[i.IDPEL] = max(i.WAKTU_PERIKSA, last.get(i.IDPEL, i.WAKTU_PERIKSA))
    for r in jobs.ingest_meter_readings(spark, folder).where("READ_DATE IS NOT NULL").collect():
        if r.LOCATION_CODE not in last or r.READ_DATE > last[r.LOCATION_CODE]:
            flags[r.LOCATION_CODE].append(r)
    return sorted(
        (code, str(last.get(code)), str(min(r.READ_DATE for r in rows)), str(max(r.READ_DATE for r in rows)), len(rows),
         sorted({r.CATEGORY for r in rows if r.CATEGORY}))
        for code, rows in flags.items()
    )


def worklist(spark, path):
    return sorted((r[0], str(r[1]), str(r[2]), str(r[3]), r[4], r[5]) for r in read_open_cases(spark, path).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_worklist_does_not_depend_on_arrival(spark, scale):
    folder, base = data_dir(scale), tempfile.mkdtemp(prefix="cases-")
    at = lambda name: os.path.join(base, name)

    def land(part):
        """A third of both tables, mixed over all source files."""
        for table in ("meter_readings", "field_inspections"):
            rows = read_landed(spark, folder, table)
            rows.where(F.pmod(F.xxhash64("SOURCE_FILE", "ROW_NO"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(at(table))

    def run():
        stream_open_cases(spark, at("meter_readings"), at("field_inspections"), at("list"), at("checkpoint")).awaitTermination()

    land(2), land(0), run()
    land(1), land(2), run()  # a restart; some rows arrive twice
    want = expected(spark, folder)
    assert worklist(spark, at("list")) == want
    assert compact_open_cases(spark, at("list")) and worklist(spark, at("list")) == want


def test_readings_of_one_location_are_dealt_to_several_tasks(spark):
    readings = spark.range(2400).select(
        F.lit("A").alias("LOCATION_CODE"), F.expr("timestamp_ntz'2025-01-01' + make_interval(0, id % 24)").alias("READ_DATE"), F.col("id").alias("N")
    )
    locations = spark.createDataFrame([("A",)], "LOCATION_CODE string")
    inspections = spark.sql("SELECT 'A' AS IDPEL, timestamp_ntz'2025-03-05' AS WAKTU_PERIKSA")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        joined = with_last_inspection(readings, locations, inspections)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("TASK")).count().collect()]
        assert joined.where("LAST_INSPECTION = timestamp_ntz'2025-03-05'").count() == sum(tasks) == 2400
        assert max(tasks) < 1200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
