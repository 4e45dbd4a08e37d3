"""Resumable loads over (dataset, month) work groups.

A progress table records the outcome of every group (DONE / FAILED, attempts,
rows). A restarted load skips DONE groups, sets FAILED groups aside and runs the
rest; each group's outcome is written as its own partition, so recording is
idempotent and concurrent-safe per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.streaming.common import publish_partitions, read_if_exists

PROGRESS_SCHEMA = "DATASET string, MONTH string, STATUS string, ATTEMPTS int, N_ROWS bigint, MESSAGE string, UPDATED_AT timestamp"


def resume_plan(groups: DataFrame, progress: DataFrame | None) -> DataFrame:
    """DATASET, MONTH, ACTION: SKIP for finished groups, SET_ASIDE for failed
    ones, RUN for the rest."""
    if progress is None:
        return groups.select("DATASET", "MONTH", F.lit("RUN").alias("ACTION"))
    p = progress.select("DATASET", "MONTH", "STATUS")
    return groups.select("DATASET", "MONTH").join(p, ["DATASET", "MONTH"], "left").select(
        "DATASET",
        "MONTH",
        F.when(F.col("STATUS") == "DONE", "SKIP").when(F.col("STATUS") == "FAILED", "SET_ASIDE").otherwise("RUN").alias("ACTION"),
    )


def run_groups(
    spark: SparkSession,
    groups: Sequence[tuple[str, str]],
    work: Callable[[str, str], int],
    progress_path: str,
    stop_after: int | None = None,
    side_by_side: bool = False,
) -> DataFrame:
    """Run `work(dataset, month)` (a distributed job returning rows written) for
    every group still to do, recording each outcome as it finishes. A failing
    group is recorded FAILED and the load goes on. `stop_after` ends the run
    after that many groups (an interrupted load). The groups run in the given order;
    with `side_by_side` only those of one dataset do, while other datasets are loaded at
    the same time, so that small jobs leave no executor idle. Returns the progress table."""
    progress = read_if_exists(spark, progress_path)
    done: dict[tuple[str, str], tuple[str, int]] = {}
    if progress is not None:
        for r in progress.select("DATASET", "MONTH", "STATUS", "ATTEMPTS").collect():
            done[(r.DATASET, r.MONTH)] = (r.STATUS, r.ATTEMPTS)
    todo = [g for g in groups if done.get(g, (None, 0))[0] not in ("DONE", "FAILED")][:stop_after]

    def run(some: Sequence[tuple[str, str]]) -> None:
        for dataset, month in some:
            try:
                n, outcome, message = work(dataset, month), "DONE", None
            except Exception as exc:
                n, outcome, message = 0, "FAILED", f"{type(exc).__name__}: {exc}"
            attempts = done.get((dataset, month), (None, 0))[1] + 1
            row = [(dataset, month, outcome, attempts, n, message, datetime.now(timezone.utc).replace(tzinfo=None))]
            record = spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1)
            record = record.withColumns({"P_DATASET": F.col("DATASET"), "P_MONTH": F.col("MONTH")})
            publish_partitions(record, progress_path, ["P_DATASET", "P_MONTH"])

    if side_by_side and todo:
        lanes = [[g for g in todo if g[0] == dataset] for dataset in dict.fromkeys(d for d, _ in todo)]
        with ThreadPoolExecutor(len(lanes)) as pool:
            list(pool.map(inheritable_thread_target(spark)(run), lanes))
    else:
        run(todo)
    return read_progress(spark, progress_path)


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    df = read_if_exists(spark, progress_path)
    if df is None:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return df.drop("P_DATASET", "P_MONTH")
