"""Compaction of tables that streams extend by one folder per batch.

Beside a table lie its compacted states, each complete when Spark has put its _SUCCESS
marker there, which takes one step. Readers take the newest complete state and the
batches after it, so they see the table as it was before or after a compaction, never in
between. Older states and batches are no longer read; whoever runs the table may delete
them when no reader is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.sources.sinks import read_table


def _newest_state(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    """Last batch and folder of the newest complete state."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}-compacted/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() for f in files]
    return max(((int(f.getName().split("-")[0]), f.toString()) for f in folders), default=None)


def stored_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows that may count: the newest compacted state and the batches after it, with BATCH_ID."""
    state, rows = _newest_state(spark, table_path), read_table(spark, table_path)
    if state is None:
        return rows
    return read_table(spark, state[1]).unionByName(rows.where(F.col("BATCH_ID") > state[0]))


def compact(spark: SparkSession, table_path: str, settle: Callable[[DataFrame], DataFrame], partition_col: str | None = "MONTH") -> bool:
    """Write a new state that holds only the rows which `settle` keeps. False if there is nothing to do.

    The newest batch stays out, because it may still be being written or replayed."""
    state = _newest_state(spark, table_path)
    last = read_table(spark, table_path).agg(F.max("BATCH_ID")).first()[0]
    if last is None or last - 1 <= (state[0] if state else -1):
        return False
    rows = settle(stored_rows(spark, table_path).where(F.col("BATCH_ID") < last))
    writer = (rows.repartition(partition_col) if partition_col else rows).write
    writer = writer.partitionBy(partition_col) if partition_col else writer
    writer.parquet(f"{table_path.rstrip('/')}-compacted/{last - 1:012d}-{uuid.uuid4().hex}")
    return True
