"""Smoothed trips against the solution of the whole system of equations."""

import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tripline.operators.fixes import bbox_filter
from tripline.operators.sequencing import SplitPolicy
from tripline.operators.smoothing import smoothed, smoothed_lists, smoothed_trips
from tripline.operators.trajectories import sequence_fixes
from tripline.plans import encounters, fleet
from tripline.schemas import DEFAULT_BOX_TEXT


def plain(values, accuracy, reach):
    n = len(values)
    system = np.diag(np.array(accuracy) ** -2.0)
    for i, r in enumerate(reach):
        system[i:i + 2, i:i + 2] += np.array([[1, -1], [-1, 1]]) * r ** -2.0
    return np.linalg.solve(system, np.array(values) / np.array(accuracy).reshape(n, 1) ** 2)


@pytest.mark.parametrize("seed", range(3))
def test_equals_the_whole_system(seed):
    made = np.random.default_rng(seed)
    n = int(made.integers(2, 80))
    values, accuracy, reach = made.normal(45, 0.01, (n, 2)), made.uniform(0.5, 200, n), 15 * made.integers(1, 300, n - 1)
    assert np.allclose(smoothed(values, accuracy, reach), plain(values, accuracy, reach), rtol=0, atol=1e-9)
    same = np.repeat(values[:1], n, axis=0)
    assert np.array_equal(smoothed(same, accuracy, reach), same)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_trips_of_the_fleet(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    flat = {(r.id, r.start_ts, r.pos): r for r in fleet.trajectory_points_flat(spark, folder).collect()}
    got = encounters.smoothed_trips(spark, folder).collect()
    assert {(r.id, r.start_ts, r.pos): r.timestamp for r in got} == {k: r.timestamp for k, r in flat.items()} and len(got) == len(flat)
    accuracy = defaultdict(list)
    for r in fleet.fixes(spark, folder).where("time is not null").select("device_id", "time", "latitude", "longitude", "accuracy_m").collect():
        a = r.accuracy_m
        place = tuple(float(np.float32(c)) if c is not None else None for c in (r.latitude, r.longitude))
        accuracy[r.device_id, int(r.time / 1000), *place].append(a if a is not None and math.isfinite(a) and a > 0 else 10.0)
    trips = defaultdict(list)
    for r in sorted(got, key=lambda r: r.pos):
        trips[r.id, r.start_ts].append(r)
    checked = 0
    for trip in trips.values():
        raw = [flat[r.id, r.start_ts, r.pos] for r in trip]
        known = [set(accuracy[r.id, r.timestamp, r.latitude, r.longitude]) for r in raw]
        if all(len(k) == 1 for k in known):  # elsewhere the order of equal fixes matters
            checked += 1
            want = plain([(r.latitude, r.longitude) for r in raw], [k.pop() for k in known],
                         [15 * max(b.timestamp - a.timestamp, 1) for a, b in zip(raw, raw[1:])])
            assert np.allclose([(r.latitude, r.longitude) for r in trip], want, rtol=0, atol=1e-7)
    assert checked > 10


def test_split_devices_are_smoothed_alike(spark, data_root):
    fixes = bbox_filter(fleet.fixes(spark, f"{data_root}/odd"), DEFAULT_BOX_TEXT)
    whole, cut = ({tuple(r)[:4]: (round(r.latitude, 9), round(r.longitude, 9)) for r in smoothed_trips(sequence_fixes(fixes, policy=p, keep=("accuracy_m",))).collect()}
                  for p in (None, SplitPolicy(rows_per_part=40, part_ms=60_000)))
    assert whole == cut


def test_smoothing_keeps_no_object_for_each_point():
    n = 20_000
    columns = [pa.array([np.linspace(1.0, 2.0, n)]), pa.array([np.linspace(3.0, 4.0, n)]), pa.array([np.full(n, 10.0)]), pa.array([np.arange(n)])]
    tracemalloc.start()
    try:
        found = smoothed_lists(tuple(columns), 15.0)
        assert tracemalloc.get_traced_memory()[1] < 200 * n
    finally:
        tracemalloc.stop()
    assert len(found) == 1 and len(found[0]) == n
