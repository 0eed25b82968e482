"""Encounters, places and moments against plain SQL and plain searches; made-up rows cover the odd cases."""

import random

import pytest

from tests.helpers import assert_same, duck
from tripline.operators import nearby
from tripline.operators.positions import latest_positions
from tripline.operators.sequencing import SplitPolicy
from tripline.plans import encounters, encounters_sql as q

CASES = [
    ("device_meetings", q.DEVICE_MEETINGS),
    ("nearest_devices", q.NEAREST_DEVICES),
    ("positions_at_times", q.POSITIONS_AT_TIMES),
    ("area_peak_occupancy", q.AREA_PEAK_OCCUPANCY),
    ("traffic_slowdowns", q.TRAFFIC_SLOWDOWNS),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, name, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(getattr(encounters, name)(spark, folder), duck(folder), sql)


def test_split_devices_are_at_the_same_places(spark, data_root):
    folder = f"{data_root}/odd"
    policy = SplitPolicy(rows_per_part=40, part_ms=60_000)
    assert_same(encounters.positions_at_times(spark, folder, policy=policy), duck(folder), q.POSITIONS_AT_TIMES)


def _scattered(seed, n, far):
    """Positions in a few crowded spots, at the antimeridian and at a pole, and strewn around them."""
    pick = random.Random(seed)
    spots = [(45.0, 9.0), (0.0, 180.0), (0.0, -180.0), (89.999, 10.0), (89.999, -170.0), (45.01, 9.0)]
    for _ in range(n):
        lat, lon = pick.choice(spots)
        lat, lon = lat + pick.choice([0, 0, pick.uniform(-far, far)]), lon + pick.choice([0, 0, pick.uniform(-far, far)])
        yield pick, min(lat, 90.0), lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon


def test_latest_positions_compare_only_points_of_the_latest_time(spark):
    rows = [("a", 1, 5.0, 5.0), ("a", 9, 1.0, 2.0), ("a", 9, 2.0, 1.0), ("a", 9, 2.0, 1.0), (None, 3, 0.0, 0.0), (None, 2, 9.0, 9.0)]
    latest = latest_positions(spark.createDataFrame(rows, "id string, time_ms long, lon_d double, lat_d double"))
    assert {tuple(r) for r in latest.collect()} == {("a", 9, 1.0, 2.0), (None, 3, 0.0, 0.0)}
    assert "LeftSemi" in latest._jdf.queryExecution().optimizedPlan().toString()


def test_fixes_are_not_shuffled_again_to_be_compared(spark):
    fixes = spark.createDataFrame([("a", 0, 45.0, 9.0), ("b", 30, 45.0, 9.001)], "id string, timestamp long, latitude double, longitude double")
    with nearby.joined_in_place(spark):
        pairs = nearby.close_in_time(fixes, 200.0, 60)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert pairs.count() == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert spark.conf.get(nearby.ALL_KEYS) == "true"
