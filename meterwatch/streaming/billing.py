"""Incremental postpaid billing: first-row dedup and month-partition upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwatch.functions import month_of, normalize_id, normalize_month
from meterwatch.operators.dedup import first_per_key
from meterwatch.operators.materialize import materialize
from meterwatch.plans.facts import FILE_ORDER, POSTPAID_COLUMNS, ingest_billing_postpaid
from meterwatch.sources.schemas import BILLING_POSTPAID
from meterwatch.sources.sinks import read_table
from meterwatch.streaming.common import (
    landing_stream,
    publish_partitions,
    read_if_exists,
    run_batches,
    touched_values,
)
from meterwatch.streaming.compaction import compact, stored_rows

DEDUP_COLUMNS = ("IDPEL", "SCOPE", "THBLREK", "DLPD_TGLBACA", "DLPD", "SOURCE_FILE", "ROW_NO")


def scoped(batch: DataFrame) -> DataFrame:
    """Billing rows with normalised IDPEL and SCOPE = month of the read date,
    else the normalised billing month, else ''; blank ids dropped."""
    return batch.withColumn("IDPEL", normalize_id("IDPEL")).where(F.col("IDPEL") != "").withColumn(
        "SCOPE", F.coalesce(month_of("DLPD_TGLBACA"), normalize_month("THBLREK"), F.lit(""))
    )


def _scope_key(scope) -> "F.Column":
    # '' would come back as NULL from a partition folder name
    return F.when(scope == "", F.lit("-")).otherwise(scope)


def dedup_first_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str) -> None:
    """First rows of a batch whose (IDPEL, SCOPE) no earlier batch kept. The
    output is partitioned by scope, so only the scopes the batch carries are
    read back (partition pruning), not the whole history."""
    rows = first_per_key(scoped(batch), ["IDPEL", "SCOPE"], FILE_ORDER).select(*DEDUP_COLUMNS)
    rows = materialize(rows.withColumn("SCOPE_KEY", _scope_key(F.col("SCOPE"))))
    stored = read_if_exists(spark, out_path)
    if stored is not None:
        scopes = touched_values(rows, "SCOPE_KEY")
        seen = (
            stored.withColumn("SCOPE_KEY", F.col("SCOPE_KEY").cast("string"))
            .where(F.col("SCOPE_KEY").isin(*scopes) & (F.col("BATCH_ID") < batch_id))
            .select("IDPEL", "SCOPE")
        )
        rows = rows.join(seen, ["IDPEL", "SCOPE"], "left_anti")
    publish_partitions(rows.withColumn("BATCH_ID", F.lit(batch_id)), out_path, ["SCOPE_KEY", "BATCH_ID"])


def stream_dedup_first(
    spark: SparkSession, landing_dir: str, out_path: str, checkpoint_path: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first billing row per (IDPEL, SCOPE) across all batches; the
    seen keys are the output table itself (durable across restarts)."""
    stream = landing_stream(spark, landing_dir, BILLING_POSTPAID, max_files_per_trigger)
    return run_batches(
        stream, lambda b, i: dedup_first_batch(spark, b, i, out_path), checkpoint_path, "dedup_billing", available_now
    )


def read_dedup_table(spark: SparkSession, out_path: str) -> DataFrame:
    return read_table(spark, out_path).select(*DEDUP_COLUMNS)


def _settled(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["IDPEL", "MONTH"], FILE_ORDER)


def read_postpaid_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact: of all batches' rows the first per (IDPEL, MONTH) by file order."""
    return _settled(stored_rows(spark, table_path)).select(*POSTPAID_COLUMNS)


def compact_postpaid_table(spark: SparkSession, table_path: str) -> bool:
    """Fold the batches into one state with the rows that count; see `streaming.compaction`."""
    return compact(spark, table_path, _settled)


def merge_postpaid_batch(spark: SparkSession, batch: DataFrame, table_path: str, master: DataFrame, batch_id: int) -> None:
    """Add a batch of landed postpaid rows to the month-partitioned fact.

    Every month in the batch gets one folder of its own for it, put in place by a single
    rename; stored rows are never touched, so a crash can't lose any, and a replayed batch
    replaces only itself. Which row of a customer counts is settled when the fact is read."""
    fact = ingest_billing_postpaid(batch, master).withColumn("BATCH_ID", F.lit(batch_id))
    publish_partitions(fact, table_path, ["MONTH", "BATCH_ID"])


def stream_ingest_billing(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    master: DataFrame,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Incremental postpaid ingest adding only to the months each batch touches.
    `master` is the coordinate master (see build_location_master)."""
    stream = landing_stream(spark, landing_dir, BILLING_POSTPAID, max_files_per_trigger)
    return run_batches(
        stream,
        lambda b, i: merge_postpaid_batch(spark, b, table_path, master, i),
        checkpoint_path,
        "ingest_billing",
        available_now,
    )
