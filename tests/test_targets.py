"""The ranking of locations to inspect: learns from the past only, and beats the base rate on later months."""

import random

import pytest
from pyspark.sql import functions as F

from meterwatch import jobs
from meterwatch.plans import targets
from meterwatch.vocab import CATEGORIES
from tests.conftest import data_dir

MONTHS = [f"2025{m:02d}" for m in range(1, 13)]


@pytest.fixture(scope="module")
def town(spark):
    """Made up: 600 flagged locations of which every third reports reversals; inspections find a violation at most of those."""
    rng = random.Random(9)
    readings, inspections = [], []
    for i in range(600):
        code, bad, start = f"{i:012d}", i % 3 == 0, rng.randrange(9)
        for k, month in enumerate(MONTHS[start : start + 3]):
            readings.append((code, month, CATEGORIES[4] if bad else CATEGORIES[k % 3], 0.8, "64110", None, "f", i * 10 + k))
        if i % 4:
            inspections.append((code, MONTHS[start + rng.randint(1, 3)], "P II" if rng.random() < (0.85 if bad else 0.15) else "NORMAL"))
    columns = "LOCATION_CODE string, MONTH string, CATEGORY string, POWER_FACTOR_TOTAL double, UNITUP string, READ_DATE timestamp_ntz, SOURCE_FILE string, ROW_NO long"
    return spark.createDataFrame(readings, columns).cache(), spark.createDataFrame(inspections, "IDPEL string, MONTH string, DLPD string").cache()


def test_ranking_beats_the_base_rate_on_later_months(town):
    history = targets.location_history(*town)
    model = targets.learn(targets.examples(history, last="202507"))
    rates = targets.hit_rates(targets.examples(history, first="202508"), model, share=0.25).first()
    assert rates["INSPECTED"] > 100 and rates["TOP_RATE"] > rates["BASE_RATE"] + 0.25


def test_later_months_change_nothing(town):
    readings, inspections = town
    known = lambda df: df.where(F.col("MONTH") <= "202507")
    rows = lambda df: sorted((r["LOCATION_CODE"], r["RANK"], round(r["CHANCE"], 6)) for r in df.collect())
    assert rows(targets.inspection_targets(readings, inspections, "202507")) == rows(
        targets.inspection_targets(known(readings), known(inspections), "202507"))


def test_only_locations_without_inspection_are_ranked(spark, town):
    readings, inspections = town
    found = {r["LOCATION_CODE"] for r in targets.inspection_targets(readings, inspections, "202507").collect()}
    flagged = {r[0] for r in readings.where("MONTH = '202507'").select("LOCATION_CODE").collect()}
    assert found == flagged - {r[0] for r in inspections.where("MONTH <= '202507'").select("IDPEL").collect()}
    first = targets.inspection_targets(readings, inspections, "202501")
    assert first.count() and first.where("CHANCE is not null").count() == 0


def test_every_unit_gets_its_own_ranking(spark):
    rows = jobs.inspection_targets(spark, data_dir("odd")).collect()
    for unit in {r["UNITUP"] for r in rows}:
        own = sorted((r["RANK"], -r["CHANCE"]) for r in rows if r["UNITUP"] == unit)
        assert [r for r, _ in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda x: x[1])


def test_readings_are_worked_through_once(spark, town):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    readings, inspections = town
    assert targets.inspection_targets(readings.mapInArrow(counted, readings.schema), inspections, MONTHS[-1]).count() >= 0
    assert seen.value == readings.count()
