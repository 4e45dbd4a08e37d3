"""Suspect locations on the map: counts per map tile, and the nearest known violation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.status import is_finding
from meterwatch.operators.nearest_point import nearest_point
from meterwatch.plans.suspect import month_slice, with_position

#: Deepest zoom of the map; tiles of smaller zooms are put together from these.
DEEPEST_ZOOM = 15


def suspect_map_tiles(readings: DataFrame, latest: DataFrame, master: DataFrame) -> DataFrame:
    """Locations, inspected ones and their mean position per month, zoom and web-map tile.

    A location takes its position once, with all its months, and is counted once in the
    deepest tile; the other zooms add up tiles, not locations. Locations without a
    position are left out."""
    months = readings.groupBy("LOCATION_CODE").agg(F.collect_set("MONTH").alias("MONTHS"))  # no longer than the calendar
    placed = with_position(months, latest, master, "LOCATION_CODE").where(F.col("LATITUDE").isNotNull())
    size, angle = 2.0**DEEPEST_ZOOM, F.radians("LATITUDE")
    across = F.floor((F.col("LONGITUDE") + 180) / 360 * size).cast("int")
    down = F.floor((1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2 * size).cast("int")
    total = lambda column: F.sum(column).alias(column)
    deepest = (
        placed.select(F.explode("MONTHS").alias("MONTH"), across.alias("X"), down.alias("Y"), "HAS_INSPECTION", "LATITUDE", "LONGITUDE")
        .groupBy("MONTH", "X", "Y")
        .agg(F.count(F.lit(1)).alias("LOCATIONS"), F.count_if("HAS_INSPECTION").alias("INSPECTED"), total("LATITUDE"), total("LONGITUDE"))
    )
    tile = lambda zoom: F.struct(
        F.lit(zoom).alias("ZOOM"), F.shiftright("X", DEEPEST_ZOOM - zoom).alias("TILE_X"), F.shiftright("Y", DEEPEST_ZOOM - zoom).alias("TILE_Y")
    )
    every = deepest.select("*", F.inline(F.array(*[tile(z) for z in range(DEEPEST_ZOOM + 1)])))
    mean = lambda column: (F.sum(column) / F.sum("LOCATIONS")).alias(column)
    return every.groupBy("MONTH", "ZOOM", "TILE_X", "TILE_Y").agg(
        total("LOCATIONS"), total("INSPECTED"), mean("LATITUDE"), mean("LONGITUDE")
    )


def nearest_finding(readings: DataFrame, inspections: DataFrame, latest: DataFrame, master: DataFrame, month: str) -> DataFrame:
    """The month's suspect locations that nobody ever inspected, each with the nearest customer
    where an inspection found something. Locations without a position are left out; without
    any finding the last two columns are NULL."""
    suspects = with_position(month_slice(readings, month).select("LOCATION_CODE").distinct(), latest, master, "LOCATION_CODE")
    open_ones = suspects.where(~F.col("HAS_INSPECTION") & F.col("LATITUDE").isNotNull()).select("LOCATION_CODE", "LATITUDE", "LONGITUDE")
    found = inspections.where((F.col("IDPEL") != "") & is_finding("DLPD")).select("IDPEL").distinct()
    findings = with_position(found, latest, master).where(F.col("LATITUDE").isNotNull()).withColumnRenamed("IDPEL", "ID")
    nearest = nearest_point(open_ones, findings).withColumnRenamed("ID", "FINDING_IDPEL")
    return open_ones.join(nearest, ["LATITUDE", "LONGITUDE"], "left").select(
        "LOCATION_CODE", "LATITUDE", "LONGITUDE", "FINDING_IDPEL", "DISTANCE_M"
    )
