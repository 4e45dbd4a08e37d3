"""Keeping the coordinate master current as location files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.dedup import first_per_key
from meterwatch.plans.facts import MASTER_COLUMNS, build_location_master
from meterwatch.sources.schemas import LOCATION_SOURCES
from meterwatch.streaming.common import landing_stream, publish_partitions, run_batches
from meterwatch.streaming.compaction import compact, stored_rows


def upsert_master_batch(spark: SparkSession, batch: DataFrame, master_path: str, batch_id: int) -> None:
    """Add the batch's best row per (MONTH, IDPEL), one folder per month and batch.

    Stored rows are never touched, so a crash can't lose any, and a replayed batch replaces
    only itself."""
    best = build_location_master(batch).withColumn("BATCH_ID", F.lit(batch_id))
    publish_partitions(best, master_path, ["MONTH", "BATCH_ID"])


def stream_upsert_master(
    spark: SparkSession, landing_dir: str, master_path: str, checkpoint_path: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    stream = landing_stream(spark, landing_dir, LOCATION_SOURCES, max_files_per_trigger)
    return run_batches(
        stream, lambda b, i: upsert_master_batch(spark, b, master_path, i), checkpoint_path, "upsert_master", available_now
    )


def _settled(rows: DataFrame) -> DataFrame:
    order = [F.col("VALID").desc(), F.col("PRIORITY").desc(), F.col("BATCH_ID")]
    return first_per_key(rows, ["MONTH", "IDPEL"], order)


def read_master_table(spark: SparkSession, master_path: str) -> DataFrame:
    """The master: a later batch's row counts only when strictly better (valid beats
    invalid, then higher priority); on a tie the earlier one stays."""
    return _settled(stored_rows(spark, master_path)).select(*MASTER_COLUMNS)


def compact_master_table(spark: SparkSession, master_path: str) -> bool:
    """Fold the batches into one state with the best rows; see `streaming.compaction`."""
    return compact(spark, master_path, _settled)
