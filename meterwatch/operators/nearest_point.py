"""Nearest point on the map.

Both sets are cut into map cells, from coarse to fine. A pair of cells goes on to the next
level only if it may hold a nearest pair: its least possible distance must not exceed the
greatest possible distance to any other cell. So each cell meets a few others, near or far,
and no set of points is compared as a whole with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.operators.materialize import materialize

EARTH_RADIUS_M = 6_371_000.0
#: Cell sizes as halvings of the grid, coarsest first; the finest cell is a thousandth of a degree wide.
LEVELS = (8, 6, 4, 2, 0)
CELLS_PER_DEGREE = 1000
SIDES = ("S", "N", "W", "E")


def _haversine(latitudes: Column, longitudes: Column, cosines: Column) -> Column:
    """Grows with the distance; takes differences in degrees."""
    half = lambda degrees: F.sin(F.radians(degrees) / 2)
    return half(latitudes) * half(latitudes) + cosines * half(longitudes) * half(longitudes)


def _cell(level: int) -> Column:
    place = lambda column, offset: F.shiftright(F.floor((F.col(column) + offset) * CELLS_PER_DEGREE).cast("long"), level)
    return place("LATITUDE", 90) * (1 << 20) + place("LONGITUDE", 180)


def _boxes(points: DataFrame, level: int, above: int | None, side: str) -> DataFrame:
    """The cells of a level that hold points, the cell above each, and the box around its points."""
    parent = F.lit(0).alias("WORLD") if above is None else _cell(above).alias(f"{side}_CELL")
    edges = [F.min("LATITUDE"), F.max("LATITUDE"), F.min("LONGITUDE"), F.max("LONGITUDE")]
    return points.groupBy(parent, _cell(level).alias(f"{side}_NEXT")).agg(*[e.alias(f"{side}_{n}") for e, n in zip(edges, SIDES)])


def _bounds() -> tuple[Column, Column]:
    """Least and greatest haversine between the points of box A and those of box B."""
    a, b = ({n: F.col(f"{side}_{n}") for n in SIDES} for side in "AB")
    gap = lambda low, high: F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))
    span = lambda low, high: F.greatest(a[high] - b[low], b[high] - a[low])
    cosines = lambda box: [F.cos(F.radians(box[n])) for n in ("S", "N")]
    least = F.least(*cosines(a)) * F.least(*cosines(b))
    widest = lambda box: F.when(box["S"] * box["N"] <= 0, 1.0).otherwise(F.greatest(*cosines(box)))
    return _haversine(gap("S", "N"), gap("W", "E"), least), _haversine(span("S", "N"), span("W", "E"), widest(a) * widest(b))


def nearest_point(points: DataFrame, targets: DataFrame) -> DataFrame:
    """LATITUDE, LONGITUDE, ID, DISTANCE_M: for each distinct position in `points` the nearest of
    `targets` (ID, LATITUDE, LONGITUDE), the smaller ID at equal distance.

    Exact for any distance, for points less than half a turn of longitude apart. No rows
    without targets. Positions must not be NULL."""
    points = materialize(points.select("LATITUDE", "LONGITUDE").distinct())
    targets = materialize(targets.groupBy("LATITUDE", "LONGITUDE").agg(F.min("ID").alias("ID")))
    pairs = None
    for level, above in zip(LEVELS, (None, *LEVELS)):
        a, b = _boxes(points, level, above, "A"), _boxes(targets, level, above, "B")
        # The coarsest cells are a quarter of a degree wide: their number depends on the area served, not on the data.
        met = a.join(b, "WORLD") if pairs is None else pairs.join(a, "A_CELL").join(b, "B_CELL")
        least, greatest = _bounds()
        reach = F.min("GREATEST").over(Window.partitionBy("A_NEXT"))
        pairs = (
            met.select(F.col("A_NEXT").alias("A_NEXT"), "B_NEXT", least.alias("LEAST"), greatest.alias("GREATEST"))
            .withColumn("REACH", reach)
            .where(F.col("LEAST") <= F.col("REACH") * (1 + 1e-9))  # room for rounding, so that ties stay
            .select(F.col("A_NEXT").alias("A_CELL"), F.col("B_NEXT").alias("B_CELL"))
        )
    ends = targets.select(_cell(LEVELS[-1]).alias("B_CELL"), "ID", F.col("LATITUDE").alias("T_LAT"), F.col("LONGITUDE").alias("T_LON"))
    met = pairs.join(points.withColumn("A_CELL", _cell(LEVELS[-1])), "A_CELL").join(ends, "B_CELL")
    cosines = F.cos(F.radians("LATITUDE")) * F.cos(F.radians("T_LAT"))
    h = _haversine(F.col("LATITUDE") - F.col("T_LAT"), F.col("LONGITUDE") - F.col("T_LON"), cosines)
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    best = met.groupBy("LATITUDE", "LONGITUDE").agg(F.min(F.struct(distance.alias("DISTANCE_M"), "ID")).alias("BEST"))
    return best.select("LATITUDE", "LONGITUDE", "BEST.ID", "BEST.DISTANCE_M")
