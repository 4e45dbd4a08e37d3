"""The search by map cells gives the same as comparing every pair of points."""

import math
import random

from meterwatch.operators.nearest_point import EARTH_RADIUS_M, nearest_point


def _distance(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def _made_up_points(seed):
    """Two dense towns, scattered farms and one far island, on both sides of the equator."""
    rng = random.Random(seed)
    town = lambda lat, lon, n: [(lat + rng.gauss(0, 0.01), lon + rng.gauss(0, 0.01)) for _ in range(n)]
    farms = [(rng.uniform(-3, 3), rng.uniform(100, 106)) for _ in range(60)]
    return town(-0.001, 103.2, 80) + town(2.5, 105.9, 80) + farms + [(-9.0, 120.0)]


def test_same_as_all_pairs(spark):
    points, targets = _made_up_points(1), _made_up_points(2)[80:]
    points.append(targets[5])
    ids = {f"{i:03d}": t for i, t in enumerate(targets)} | {"000b": targets[0]}  # two ids at one place
    df = spark.createDataFrame(points + points[:3], "LATITUDE double, LONGITUDE double")
    got = nearest_point(df, spark.createDataFrame([(i, *t) for i, t in ids.items()], "ID string, LATITUDE double, LONGITUDE double")).collect()
    assert len(got) == len(set(points))
    for r in got:
        distance, best = min((_distance((r.LATITUDE, r.LONGITUDE), t), i) for i, t in ids.items())
        assert r.ID == best and math.isclose(r.DISTANCE_M, distance, rel_tol=1e-9, abs_tol=1e-6)


def test_without_targets_there_is_nothing_near(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "LATITUDE double, LONGITUDE double")
    none = spark.createDataFrame([], "ID string, LATITUDE double, LONGITUDE double")
    assert nearest_point(points, none).count() == 0
