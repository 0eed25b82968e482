"""Visits of devices to areas, on a few fixes made up for these tests."""

import pytest

from tests.helpers import multiset
from tripline.operators import geofence
from tripline.operators.fixes import to_points
from tripline.operators.sequencing import SplitPolicy

AREAS = [(1, 0.0, 0.0, 1.0, 1.0), (2, 0.5, 0.0, 2.0, 1.0)]


def _visits(spark, fixes, policy=None):
    """Visits of fixes given as device, second and longitude."""
    rows = spark.createDataFrame([(i, s * 1000, 0.5, x) for i, s, x in fixes], "device_id string, time long, latitude double, longitude double")
    areas = spark.createDataFrame(AREAS, "area_id long, min_x double, min_y double, max_x double, max_y double")
    return geofence.area_visits(to_points(rows), areas, policy=policy)


@pytest.mark.parametrize("policy", [None, SplitPolicy(rows_per_part=3, part_ms=2000)])
def test_visits_end_outside_and_at_pauses(spark, policy):
    fixes = [("a", 0, 0.2), ("a", 1, 0.7), ("a", 2, 0.7), ("a", 2, 0.7), ("a", 3, 1.5), ("a", 4, 0.2),
             ("a", 303, 0.2), ("a", 603, 0.2), ("a", 604, 5.0), (None, 7, 0.1), (None, 8, 0.1), ("b", 0, 9.0)]
    assert multiset(_visits(spark, fixes, policy).collect()) == multiset([
        (1, "a", 1, 0, 2, 4), (1, "a", 2, 4, 303, 2), (1, "a", 3, 603, 603, 1), (2, "a", 1, 1, 3, 4), (1, None, 1, 7, 8, 2)])


def test_only_the_ends_of_visits_are_gathered_by_area(spark, monkeypatch):
    gathered, sequence = {}, geofence.sequence_points

    def noted(points, keys=("id",), *args, **kwargs):
        gathered[tuple(keys)] = points.count()
        return sequence(points, keys, *args, **kwargs)
    monkeypatch.setattr(geofence, "sequence_points", noted)
    visits = _visits(spark, [("a", s, 0.2) for s in range(500)]).collect()
    assert multiset(visits) == multiset([(1, "a", 1, 0, 499, 500)])
    assert gathered == {("id",): 500, ("area_id", "id"): 2}
