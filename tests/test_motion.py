"""Stops and thinned trips against plain versions, on random walks made up for these tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline.operators.sequencing import SplitPolicy, find_large_groups
from tripline.operators.simplify import shaping_points, simplify_trajectories
from tripline.operators.trajectories import build_trajectories, sequence_fixes

SCHEMA = "device_id string, time bigint, latitude double, longitude double"


def _walks(seed, n=1500):
    """Devices that creep, rest and jump; coordinates are exact as float32."""
    rng = random.Random(seed)
    rows, place, clock = [], defaultdict(lambda: [45.0, 9.0]), defaultdict(int)
    for _ in range(n):
        d = rng.choice([None, "a", "a", "a", "b"])
        clock[d] += rng.choice([0, 1, 20, 60, 100, 400]) * 1000
        step = rng.choice([0, 0, 0, 2 ** -12, -2 ** -12, 2 ** -11, 2 ** -6])
        place[d][rng.randrange(2)] += step
        rows.append((d, clock[d], *place[d]))
    return rows


def _plain_thinning(points, tolerance):
    if len(points) < 3:
        return points
    (x0, y0), (x1, y1) = points[0], points[-1]

    def distance(p):
        dx, dy = x1 - x0, y1 - y0
        along = max(0, min(1, ((p[0] - x0) * dx + (p[1] - y0) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return ((p[0] - x0 - along * dx) ** 2 + (p[1] - y0 - along * dy) ** 2) ** 0.5
    far = max(range(1, len(points) - 1), key=lambda i: (distance(points[i]), -i))
    if distance(points[far]) <= tolerance:
        return [points[0], points[-1]]
    return _plain_thinning(points[:far + 1], tolerance)[:-1] + _plain_thinning(points[far:], tolerance)


def test_thinned_trips_match_a_plain_version(spark):
    trips = build_trajectories(spark.createDataFrame(_walks(3), SCHEMA))
    thinned = simplify_trajectories(trips, 0.0005)

    def lines(df):
        return [[(p.longitude, p.latitude) for p in r.points] for r in df.orderBy("id", F.col("points")[0]["timestamp"]).collect()]
    whole = lines(trips)
    assert lines(thinned) == [_plain_thinning(t, 0.0005) for t in whole]
    assert sum(map(len, lines(thinned))) < sum(map(len, whole))


def test_ends_stay_in_short_and_closed_lines():
    assert shaping_points(np.array([1.0]), np.array([1.0]), 0.1).tolist() == [True]
    closed = np.array([0.0, 0.0, 1.0, 1.0, 0.0]), np.array([0.0, 1.0, 1.0, 0.0, 0.0])
    assert shaping_points(*closed, 0.1).all()


def test_no_part_exceeds_its_limit_but_for_one_millisecond(spark):
    rows = [("d", t, 1.0, 1.0) for t in [*range(0, 100_000, 100), *[200_000] * 30]] + [("e", t, 1.0, 1.0) for t in range(0, 600_000, 6000)]
    points = sequence_fixes(spark.createDataFrame(rows, SCHEMA)).select("id", "time_ms")
    for limit in (20, 50, 99):
        large = find_large_groups(points, policy=SplitPolicy(rows_per_part=limit))
        parts = points.join(large.rows, large.matching(points)).groupBy("id", F.floor(F.col("time_ms") / F.col("__width"))).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("time_ms").alias("times"))
        assert parts.where((F.col("n") > limit) & (F.col("times") > 1)).count() == 0
