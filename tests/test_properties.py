"""Trajectory building against a brute-force Python version, on random fixes.

The fixes are made up for these tests: a few devices (one of them null)
with times drawn around the 300-second threshold, repeated fixes, ties
within a second, and unusable rows.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripline.operators import build_trajectories
from tripline.operators.sequencing import SplitPolicy

SCHEMA = "device_id string, time bigint, latitude double, longitude double"


def _random_fixes(seed, n=400):
    rng = random.Random(seed)
    devices = [None, "a", "b", "c", "A"]
    clock = {d: rng.randrange(-5_000_000, 5_000_000) for d in devices}
    rows = []
    for _ in range(n):
        d = rng.choice(devices)
        clock[d] += rng.choice([0, 0, 1, 500, 999, 1000, 299_000, 299_999, 300_000, 300_999, 301_000, 3_600_000])
        lat = rng.choice([0.5, 0.25, 41.55, None, math.nan])
        lon = rng.choice([0.5, 0.75, 10.0])
        t = clock[d] if rng.random() > 0.03 else None
        rows.append((d, t, lat, lon))
        if rng.random() < 0.05:
            rows.append((d, t, lat, lon))
    rng.shuffle(rows)
    return rows


def _f32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def _brute_force(rows, gap=300, min_points=2, keep_last=False):
    """The trip rules written out directly, one device at a time."""
    by_dev = defaultdict(list)
    for d, t, lat, lon in rows:
        if t is None or lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            continue
        by_dev[d].append((t, lon, lat))
    trips = []
    for d, pts in by_dev.items():
        pts.sort()
        segments, current, prev = [], [], None
        for t, lon, lat in pts:
            sec = int(t / 1000)  # toward zero
            if prev is not None and sec - prev >= gap:
                segments.append(current)
                current = []
            current.append((d, _f32(lat), _f32(lon), sec))
            prev = sec
        segments.append(current)
        if not keep_last:
            segments = segments[:-1]
        trips += [(d, tuple(s)) for s in segments if len(s) >= min_points]
    return Counter(trips)


def _spark_trips(df):
    return Counter((r["id"], tuple((p["id"], p["latitude"], p["longitude"], p["timestamp"]) for p in r["points"]))
                   for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keep_last", [False, True])
def test_matches_brute_force(spark, seed, keep_last):
    rows = _random_fixes(seed)
    got = _spark_trips(build_trajectories(spark.createDataFrame(rows, SCHEMA), keep_last=keep_last))
    assert got == _brute_force(rows, keep_last=keep_last)


@pytest.mark.parametrize("seed", [4, 5])
def test_order_partitioning_and_splitting_do_not_matter(spark, seed):
    rows = _random_fixes(seed)
    base = _spark_trips(build_trajectories(spark.createDataFrame(rows, SCHEMA)))
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7, F.rand(seed))
    assert _spark_trips(build_trajectories(shuffled)) == base
    split = SplitPolicy(rows_per_part=5, part_ms=600_000)
    assert _spark_trips(build_trajectories(shuffled, policy=split)) == base


@pytest.mark.parametrize("seed", [6])
def test_gaps_inside_trips_stay_under_threshold(spark, seed):
    rows = _random_fixes(seed)
    trips = build_trajectories(spark.createDataFrame(rows, SCHEMA)).collect()
    for r in trips:
        ts = [p["timestamp"] for p in r["points"]]
        assert ts == sorted(ts)
        assert all(b - a < 300 for a, b in zip(ts, ts[1:]))


def test_keep_last_with_one_point_keeps_every_usable_fix(spark):
    rows = _random_fixes(7)
    df = spark.createDataFrame(rows, SCHEMA)
    trips = build_trajectories(df, min_points=1, keep_last=True)
    n_points = trips.select(F.sum(F.size("points"))).first()[0]
    usable = sum(1 for d, t, lat, lon in rows
                 if t is not None and lat is not None and not math.isnan(lat) and lon is not None)
    assert n_points == usable
