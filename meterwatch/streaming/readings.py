"""Incremental readings ingest: the first row per reading key wins across batches.

Layout: the fact table is partitioned by MONTH and BATCH_ID; the seen-key
table by READ_MONTH (month of the reading time, '-' when unknown) and BATCH_ID.
A key can only repeat a key with the same reading time, so batch b reads only
the seen-key partitions of the reading months it carries (partition pruning:
recent months, not the whole history) and of batches before b. It replaces
exactly its own BATCH_ID partitions, so a replay of b is harmless. Readers
select the fact's columns (BATCH_ID is bookkeeping); compaction folds a month's
batch files into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.operators.dedup import first_per_key
from meterwatch.plans.facts import FILE_ORDER, READINGS_COLUMNS, clean_readings, valid_readings
from meterwatch.sources.schemas import METER_READINGS
from meterwatch.sources.sinks import read_table
from meterwatch.operators.materialize import materialize
from meterwatch.streaming.common import landing_stream, publish_partitions, read_if_exists, run_batches, touched_values

KEY = ("LOCATION_CODE", "READ_DATE", "_SUSPECT_KEY")


def new_readings(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Rows of a batch that become facts: valid rows, first per key within the
    batch, minus keys seen in earlier batches (NULL matches NULL)."""
    clean = clean_readings(valid_readings(batch))
    first = first_per_key(clean, list(KEY), FILE_ORDER)
    if seen is None:
        return first
    cond = [first[k].eqNullSafe(seen[k]) for k in KEY]
    return first.join(seen, cond, "left_anti")


def _read_month(read_date) -> "F.Column":
    return F.coalesce(F.date_format(read_date, "yyyyMM"), F.lit("-"))


def merge_readings_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, keys_path: str) -> None:
    candidates = materialize(new_readings(batch, None).withColumn("READ_MONTH", _read_month(F.col("READ_DATE"))))
    seen_all = read_if_exists(spark, keys_path)
    rows = candidates
    if seen_all is not None:
        months = touched_values(candidates, "READ_MONTH")
        seen = seen_all.withColumn("READ_MONTH", F.col("READ_MONTH").cast("string")).where(
            F.col("READ_MONTH").isin(*months) & (F.col("BATCH_ID") < batch_id)
        )
        cond = [candidates[k].eqNullSafe(seen[k]) for k in KEY] + [candidates["READ_MONTH"] == seen["READ_MONTH"]]
        rows = candidates.join(seen, cond, "left_anti")
    rows = rows.withColumn("BATCH_ID", F.lit(batch_id))
    # Cut the plan here: both writes below reuse the computed rows instead of
    # re-running the anti-join, and the batch's files are read once.
    rows = rows.checkpoint(eager=True)
    publish_partitions(rows.select(*KEY, "READ_MONTH", "BATCH_ID"), keys_path, ["READ_MONTH", "BATCH_ID"])
    publish_partitions(rows.select(*READINGS_COLUMNS, "BATCH_ID"), table_path, ["MONTH", "BATCH_ID"])


def stream_ingest_readings(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    keys_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental readings ingest (returns the running query)."""
    stream = landing_stream(spark, landing_dir, METER_READINGS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_readings_batch(spark, batch, batch_id, table_path, keys_path)

    return run_batches(stream, handle, checkpoint_path, "ingest_readings", available_now)


def read_readings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed readings fact with the batch fact's columns."""
    return read_table(spark, table_path).select(*READINGS_COLUMNS)
