"""Key-set diagnostics between two frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.scalar import attach


def id_intersection(left: DataFrame, right: DataFrame, left_id: str = "IDPEL", right_id: str = "IDPEL") -> DataFrame:
    """ID: ids present on both sides (each side reduced to distinct ids first)."""
    a = left.select(F.col(left_id).alias("ID")).where(F.col("ID").isNotNull()).distinct()
    b = right.select(F.col(right_id).alias("ID")).where(F.col("ID").isNotNull()).distinct()
    return a.intersect(b)


def coverage(left: DataFrame, right: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """MATCHED, UNMATCHED: distinct left ids found / not found on the right
    (a semi and an anti join over distinct ids)."""
    a = left.select(F.col(left_id).alias("ID")).distinct()
    b = right.select(F.col(right_id).alias("ID")).distinct()
    matched = a.join(b, "ID", "left_semi").agg(F.count(F.lit(1)).alias("MATCHED"))
    unmatched = a.join(b, "ID", "left_anti").agg(F.count(F.lit(1)).alias("UNMATCHED"))
    return attach(matched, unmatched)
