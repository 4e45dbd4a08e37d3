"""Reports that pass over the readings many times work them out from the landed rows only once."""

import pytest

from meterwatch import jobs
from meterwatch.plans.warehouse import Facts
from tests.conftest import data_dir


@pytest.mark.parametrize("report", [jobs.feature_importance, jobs.executive_charts])
def test_readings_are_worked_out_once(spark, monkeypatch, report):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    facts = Facts(spark, data_dir("sf0.001"))
    rows = facts.readings
    facts.readings = rows.mapInArrow(counted, rows.schema)
    monkeypatch.setattr(jobs, "open_facts", lambda *_: facts)
    assert report(spark, data_dir("sf0.001")).collect()
    assert seen.value == rows.count()
