"""Keeping the inspections fact current as inspection files land.

An inspection's last row by file order counts, whenever it arrives: each batch adds its
rows in a folder of its own, and which one counts is settled when the fact is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.dedup import last_per_key
from meterwatch.plans.facts import FILE_ORDER, INSPECTION_COLUMNS, ingest_field_inspections
from meterwatch.sources.schemas import FIELD_INSPECTIONS
from meterwatch.streaming.common import landing_stream, publish_partitions, run_batches
from meterwatch.streaming.compaction import compact, stored_rows


def upsert_inspections_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Add the batch's last row per inspection. Stored rows are never touched, and a replayed
    batch replaces only itself."""
    publish_partitions(ingest_field_inspections(batch).withColumn("BATCH_ID", F.lit(batch_id)), table_path, ["BATCH_ID"])


def stream_ingest_inspections(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental inspections ingest (returns the running query)."""
    stream = landing_stream(spark, landing_dir, FIELD_INSPECTIONS, max_files_per_trigger)
    return run_batches(
        stream, lambda b, i: upsert_inspections_batch(b, table_path, i), checkpoint_path, "ingest_inspections", available_now
    )


def _settled(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["ID_P2TL"], FILE_ORDER)


def read_inspections_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact: one row per inspection, with the batch fact's columns."""
    return _settled(stored_rows(spark, table_path)).select(*INSPECTION_COLUMNS)


def compact_inspections_table(spark: SparkSession, table_path: str) -> bool:
    """Fold the batches into one state without replaced rows; see `streaming.compaction`."""
    return compact(spark, table_path, _settled, partition_col=None)
