"""Materialising a shared intermediate that several outputs read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once for several consumers.

    With a checkpoint folder named for the session (the cluster's shared
    `spark.checkpoint.dir`), the rows are written there and the lineage is cut,
    so a lost executor does not recompute the upstream plan. Without one, the
    rows are persisted in memory and on local disk for the rest of the session.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
