"""The approximate monthly location count stays within 5 % of the exact one."""

import pytest

from meterwatch import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_within_five_percent(spark, sf):
    path = data_dir(sf)
    approx = {r.MONTH: r.APPROX_LOCATIONS for r in jobs.approx_monthly_locations(spark, path).collect()}
    exact = {r.MONTH: r.LOCATIONS for r in jobs.monthly_trend(spark, path, month="999912").collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n
