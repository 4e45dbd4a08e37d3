"""A live worklist of meters to inspect, while readings and inspections keep arriving.

A case is open while its location has readings later than its last inspection. Each batch
adds what it brought to two logs and then judges anew every location that it touched, from
all that the logs know. So neither the order of arrival nor rows that come twice matter, and
an inspection whose time is corrected can reopen a case. Which row counts is settled when
the worklist is read; a replayed batch replaces only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.dedup import last_per_key
from meterwatch.plans.facts import FILE_ORDER, ingest_field_inspections, ingest_meter_readings
from meterwatch.sources.schemas import FIELD_INSPECTIONS, METER_READINGS
from meterwatch.streaming.common import landing_stream, publish_partitions, read_if_exists, run_batches
from meterwatch.streaming.compaction import compact, stored_rows

CASE_COLUMNS = ("LOCATION_CODE", "LAST_INSPECTION", "OPEN_SINCE", "LAST_READING", "N_READINGS", "CATEGORIES")


def _log(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a batch's rows to a log and return all that it holds, with BATCH_ID."""
    rows = rows.withColumn("BATCH_ID", F.lit(batch_id))
    publish_partitions(rows, path, ["BATCH_ID"])
    stored = read_if_exists(rows.sparkSession, path)
    return rows if stored is None else stored


def with_last_inspection(readings: DataFrame, locations: DataFrame, inspections: DataFrame) -> DataFrame:
    """The readings of `locations` with the LAST_INSPECTION of theirs.

    One location can hold a good part of all readings. They are joined month by month, so that
    no task gets them all."""
    last = inspections.groupBy(F.col("IDPEL").alias("LOCATION_CODE")).agg(F.max("WAKTU_PERIKSA").alias("LAST_INSPECTION"))
    dated = readings.withColumn("READ_MONTH", F.trunc("READ_DATE", "month"))
    months = dated.select("LOCATION_CODE", "READ_MONTH").distinct().join(locations, "LOCATION_CODE", "left_semi")
    return dated.join(months.join(last, "LOCATION_CODE", "left"), ["LOCATION_CODE", "READ_MONTH"])


def judge_locations(locations: DataFrame, readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """The case of each of `locations` that has readings; a closed one has N_READINGS 0."""
    own = with_last_inspection(readings, locations, inspections)
    is_open = F.col("LAST_INSPECTION").isNull() | (F.col("READ_DATE") > F.col("LAST_INSPECTION"))
    # Closed readings become one row a month. A reading can carry several anomalies at one time; each counts.
    reading = [F.when(is_open, F.col(c)).alias(c) for c in readings.columns if c != "LOCATION_CODE"]
    own = own.select("LOCATION_CODE", "READ_MONTH", "LAST_INSPECTION", *reading).distinct()
    # Categories are listed only when few rows of a location are left.
    by_category = own.groupBy("LOCATION_CODE", "CATEGORY").agg(
        F.max("LAST_INSPECTION").alias("LAST_INSPECTION"), F.min("READ_DATE").alias("OPEN_SINCE"),
        F.max("READ_DATE").alias("LAST_READING"), F.count("READ_DATE").alias("N_READINGS"),
    )
    return by_category.groupBy("LOCATION_CODE").agg(
        F.max("LAST_INSPECTION").alias("LAST_INSPECTION"), F.min("OPEN_SINCE").alias("OPEN_SINCE"),
        F.max("LAST_READING").alias("LAST_READING"), F.sum("N_READINGS").alias("N_READINGS"),
        F.array_sort(F.collect_set(F.when(F.col("CATEGORY") != "", F.col("CATEGORY")))).alias("CATEGORIES"),
    )


def update_cases_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Log the batch's rows and judge the locations that they touch. `batch` holds a landed
    row in either READING or INSPECTION."""
    landed = lambda column: batch.where(F.col(column).isNotNull()).select(f"{column}.*")
    flags = ingest_meter_readings(landed("READING")).where(F.col("READ_DATE").isNotNull())
    flags = flags.select("LOCATION_CODE", "READ_DATE", "SUSPECT_NAME", "CATEGORY")
    visits = ingest_field_inspections(landed("INSPECTION")).select("ID_P2TL", "IDPEL", "WAKTU_PERIKSA", *FILE_ORDER)
    readings, seen = _log(flags, f"{path}/readings", batch_id), _log(visits, f"{path}/inspections", batch_id)
    # What the batch brought is read from the logs, not worked out again.
    brought = F.col("BATCH_ID") == batch_id
    flagged, readings = readings.where(brought).select("LOCATION_CODE"), readings.drop("BATCH_ID")
    updated, seen = seen.where(brought).select(F.col("ID_P2TL").alias("UPDATED")), seen.drop("BATCH_ID")
    # An update can move an inspection to another customer: all its customers are judged again.
    moved = seen.join(updated, F.col("ID_P2TL").eqNullSafe(F.col("UPDATED")), "left_semi")
    touched = flagged.union(moved.select("IDPEL")).distinct()
    cases = judge_locations(touched, readings, last_per_key(seen, ["ID_P2TL"], FILE_ORDER))
    publish_partitions(cases.withColumn("BATCH_ID", F.lit(batch_id)), f"{path}/cases", ["BATCH_ID"])


def stream_open_cases(
    spark: SparkSession, readings_dir: str, inspections_dir: str, path: str, checkpoint_path: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the worklist below `path` (returns the running query)."""
    readings = landing_stream(spark, readings_dir, METER_READINGS, max_files_per_trigger).select(F.struct("*").alias("READING"))
    inspections = landing_stream(spark, inspections_dir, FIELD_INSPECTIONS, max_files_per_trigger).select(F.struct("*").alias("INSPECTION"))
    return run_batches(
        readings.unionByName(inspections, allowMissingColumns=True), lambda b, i: update_cases_batch(b, path, i), checkpoint_path,
        "open_cases", available_now,
    )


def _open(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["LOCATION_CODE"], ["BATCH_ID"]).where(F.col("N_READINGS") > 0)


def read_open_cases(spark: SparkSession, path: str) -> DataFrame:
    """The worklist: one row per location with an open case."""
    return _open(stored_rows(spark, f"{path}/cases")).select(*CASE_COLUMNS)


def compact_open_cases(spark: SparkSession, path: str) -> bool:
    """Fold the batches into one state that holds only open cases; see `streaming.compaction`."""
    return compact(spark, f"{path}/cases", _open, partition_col=None)
