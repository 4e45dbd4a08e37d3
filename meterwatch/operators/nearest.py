"""Nearest snapshot month.

Coordinate masters exist for a few snapshot months only; a billing month uses
the snapshot whose YYYYMM number is closest (least absolute difference of the
numbers, so 202512 -> 202601 counts as 89; ties go to the earlier snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_month_map(months: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(MONTH, SNAPSHOT): for every month key, its nearest snapshot month.

    Both inputs hold one column MONTH. Only the distinct month keys take part (a
    set bounded by the calendar, not by data volume). The nearest snapshot on
    each side is found with a running last / first over the merged month line, so
    no pairs of months are formed.
    """
    m = months.select(F.col("MONTH")).where(F.col("MONTH").isNotNull()).distinct()
    s = snapshots.select(F.col("MONTH")).where(F.col("MONTH").isNotNull()).distinct()
    line = m.select("MONTH", F.lit(False).alias("is_snap")).unionByName(
        s.select("MONTH", F.lit(True).alias("is_snap"))
    ).withColumn("num", F.col("MONTH").cast("long"))
    snap_num = F.when(F.col("is_snap"), F.col("num"))
    order = Window.orderBy("num", F.col("is_snap").desc())
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("num", F.col("is_snap").desc()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    line = line.withColumn("prev", F.last(snap_num, ignorenulls=True).over(before)).withColumn(
        "next", F.first(snap_num, ignorenulls=True).over(after)
    )
    choose_prev = F.col("next").isNull() | (
        F.col("prev").isNotNull() & ((F.col("num") - F.col("prev")) <= (F.col("next") - F.col("num")))
    )
    chosen = F.when(choose_prev, F.col("prev")).otherwise(F.col("next"))
    return (
        line.where(~F.col("is_snap"))
        .select("MONTH", F.lpad(chosen.cast("string"), 6, "0").alias("SNAPSHOT"))
        .where(F.col("SNAPSHOT").isNotNull())
    )
