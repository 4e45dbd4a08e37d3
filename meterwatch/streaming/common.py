"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterwatch.sources.landing import path_exists


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None before the first batch that had any: a batch without
    valid rows leaves a folder without data files."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int) -> DataFrame:
    """New landed Parquet files of one source, oldest first, in bounded batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the batches cut lineage into: the session's
    `spark.checkpoint.dir`. A job that cannot find one stops before reading."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise ValueError("incremental jobs need spark.checkpoint.dir set to a shared folder")
    sc.setCheckpointDir(named)
    return named


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start `handle` on every micro-batch with a durable checkpoint. With
    `available_now` the query processes what has landed and stops."""
    ensure_checkpoint_dir(stream.sparkSession)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_path).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def publish_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in `df` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def touched_values(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a partition column in a batch (a calendar-bounded list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
