"""The cube of suspect locations: its counts, and how its rows are dealt out."""

from meterwatch.plans import suspect


def test_cube_rows_move_before_locations_are_counted(spark):
    """Counted where they arise, all choices of a task's readings would be held in memory at once."""
    readings = spark.createDataFrame(
        [("202501", "1", "A", "AB", "ABC", "R1", c) for c in ("X", "Y")], "MONTH string, LOCATION_CODE string, UNITUPI string, UNITAP string, UNITUP string, TARIFF string, CATEGORY string"
    )
    cube = suspect.suspect_cube(readings)
    whole = cube.where("LEVEL = 'ALL' AND TARIFF IS NULL AND CATEGORY IS NULL").collect()
    assert [(r.LOCATIONS, r.READINGS) for r in whole] == [(1, 2)]
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan.split("Generate")[0]
