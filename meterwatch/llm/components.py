"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component_id` (the smallest id reachable) for every id in columns a and b.

    Each round links every node's neighbours to the smallest node among them, first
    the larger neighbours, then the smaller ones (Kiveris et al., 2014), until each
    component is a star around its smallest id. The number of rounds grows with the
    logarithm of the longest path. Self-links and repeated links change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(smallest).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.union(edges.select("b", "b").distinct())
