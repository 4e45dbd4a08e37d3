"""Shards that all have the mixture of the whole corpus.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; rank divided by the source's size is the row's place between
0 and 1. Sorting all rows by that place mixes the sources evenly, and cutting the
sorted row into equal runs gives shards that each hold every source in proportion.

No rank is computed in one task. Ranks are counted inside small hash ranges of a
source and shifted by the sizes of the ranges before; the final order is handled
the same way, in slices of the line from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hash ranges of a source, and slices of the final order; a power of two.
PARTS_BITS = 12
PARTS = 1 << PARTS_BITS


def interleave(
    df: DataFrame, shards: int, key: str = "doc_id", stratum: str = "source", seed: int = 17
) -> DataFrame:
    """`df` with `shard` (0 to shards - 1) and `slot` (the row's place in its shard, from 0).

    Shard sizes differ by one row at most, and a source's rows in two shards by two
    or so. The outcome depends only on the rows and the seed. Rows without a source
    form a source of their own; rows with equal or missing keys are told apart by
    their other columns, and fully equal rows take neighbouring places. Columns named
    shard or slot are replaced. An empty table stays empty.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    hashed = [F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string")), 1)
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{stratum}`").cast("string")), F.lit("")).alias("stratum"),
        draw.alias("draw"),
        F.shiftright(draw, 63 - PARTS_BITS).alias("part"),
        F.xxhash64(*hashed).alias("tie"),
    )

    ordered = Window.partitionBy("stratum").orderBy("part")
    parts = (
        rows.groupBy("stratum", "part").agg(F.count(F.lit(1)).alias("n"))
        .select(
            "stratum", "part", "n",
            (F.sum("n").over(ordered) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy("stratum")).alias("total"),
            # Where a source starts in its first gap: without it, all small sources would meet in the middle.
            F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(PARTS)).alias("start"),
        )
    )
    # Of a source's rank r (from 0), r * PARTS + start over its size is the place on a line of PARTS slices.
    first_rank = lambda slice_: F.greatest(
        F.col("before"), F.least(F.col("before") + F.col("n"), F.ceil((slice_ * F.col("total") - F.col("start")) / PARTS))
    )
    place = lambda rank: rank * PARTS + F.col("start")
    slices = (
        parts.withColumn("slice", F.explode(F.sequence(
            F.expr(f"(before * {PARTS} + start) div total"),
            F.expr(f"((before + n - 1) * {PARTS} + start) div total"),
        )))
        .groupBy("slice")
        .agg(F.sum(first_rank(F.col("slice") + 1) - first_rank(F.col("slice"))).alias("n"))
        .select(
            "slice",
            (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("rows_before"),
            F.sum("n").over(Window.partitionBy()).alias("rows"),
        )
    )

    in_part = Window.partitionBy("stratum", "part").orderBy("draw", "tie")
    placed = (
        rows.withColumn("rank", F.row_number().over(in_part) - 1)
        .join(parts.drop("n"), ["stratum", "part"])
        .withColumn("place", place(F.col("rank") + F.col("before")))
        .withColumn("slice", F.expr("place div total"))
        .withColumn("share", F.col("place") / F.col("total"))
    )
    in_slice = Window.partitionBy("slice").orderBy("share", "stratum", "draw", "tie")
    return (
        placed.withColumn("nth", F.row_number().over(in_slice) - 1)
        .join(slices, "slice")
        .withColumn("nth", F.col("nth") + F.col("rows_before"))
        .withColumn("shard", F.expr(f"(nth * {shards}) div rows"))
        .select(
            "row.*",
            F.col("shard").cast("int").alias("shard"),
            (F.col("nth") - F.expr(f"(shard * rows + {shards} - 1) div {shards}")).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order; a large shard becomes several files."""
    (
        sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
