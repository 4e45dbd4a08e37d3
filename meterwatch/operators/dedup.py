"""Row selection per key by an explicit order.

"Keep the first row per key" has no meaning on a distributed table unless the
order is spelled out; here it always is (normally SOURCE_FILE, ROW_NO).

The selection is `row_number() == 1` over a window partitioned by the key. Spark
plans this with a partial WindowGroupLimit before the shuffle, so every map task
sends at most one row per key: exact copies and hot keys are collapsed map-side
and never pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[str | Column], descending: bool) -> list[Column]:
    """Column names sort ascending (descending for "last"); Columns are taken as
    already carrying their direction."""
    out = []
    for c in order_by:
        if isinstance(c, str):
            out.append(F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first())
        else:
            out.append(c)
    return out


def first_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    last: bool = False,
) -> DataFrame:
    """One row per key: the first (or last) by `order_by`. NULL keys match NULL."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, last))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """One row per key: the last by `order_by`."""
    return first_per_key(df, keys, order_by, last=True)


def ranked(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Adds `name` = 1, 2, ... in `order_by` order within each key."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))
