"""Similar trips against a fine-grained comparison; the lines are made up for these tests."""

import random
from math import hypot

import pytest

from tests.helpers import duck
from tripline.operators.similarity import same_way, similar_trips
from tripline.plans import encounters, fleet_sql


def _fine(line, step):
    out = [line[0]]
    for a, b in zip(line, line[1:]):
        n = max(1, int(hypot(b[0] - a[0], b[1] - a[1]) / step) + 1)
        out += [(a[0] + (b[0] - a[0]) * i / n, a[1] + (b[1] - a[1]) * i / n) for i in range(1, n + 1)]
    return out


def plain_distance(p, q, step):
    """Greatest distance of two travellers who hop along closely spaced points; within ``step`` of the true one."""
    p, q = _fine(p, step), _fine(q, step)
    row = []
    for i, a in enumerate(p):
        new = []
        for j, b in enumerate(q):
            before = [row[j]] if i else []
            before += [new[j - 1]] if j else []
            before += [row[j - 1]] if i and j else []
            new.append(max(hypot(a[0] - b[0], a[1] - b[1]), min(before, default=0)))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", range(4))
def test_same_way_equals_fine_comparison(seed):
    pick, step, seen = random.Random(seed), 0.02, set()
    for _ in range(150):
        p = [(0.0, 0.0)]
        for _ in range(pick.randrange(1, 7)):
            p.append((p[-1][0] + pick.choice([0, 0.5, 1, -0.6]), p[-1][1] + pick.choice([0, 0, 0.5, -0.5])))
        q = [(x + pick.uniform(-0.3, 0.3), y + pick.uniform(-0.3, 0.3)) for x, y in p]
        q = [v for v in q for _ in range(pick.choice([1, 1, 2]))]
        if len(q) > 2 and pick.random() < 0.5:
            q.pop(pick.randrange(1, len(q) - 1))
        distance = plain_distance(p, q, step)
        for reach in (distance - 1.5 * step, distance + 1e-9):
            if reach > 0:
                assert same_way(p, q, reach) == same_way(q, p, reach) == (reach > distance), (p, q, reach)
                seen.add(reach > distance)
    assert seen == {True, False}
    assert not same_way(p, p[::-1], 0.01) or p[0] == p[-1]


def test_pairs_equal_a_comparison_of_all(spark):
    pick, lines = random.Random(3), {}
    ways = [[(9 + i * 0.01, 45 + k * 0.02) for i in range(12)] for k in range(3)]
    for n in range(60):
        way = pick.choice(ways)[:pick.choice([12, 12, 11])]
        way = [(x + pick.uniform(-0.003, 0.003), y + pick.uniform(-0.003, 0.003)) for x, y in (way if n % 5 else way[::-1])]
        lines[f"d{n % 7}", n // 2] = way
    rows = [(i, s, [(y, x) for x, y in way]) for (i, s), way in lines.items()]
    trips = spark.createDataFrame(rows, "id string, start_ts long, points array<struct<latitude: double, longitude: double>>")
    want = {(*a, *b) for a in lines for b in lines if (a[1], a[0]) < (b[1], b[0]) and same_way(lines[a], lines[b], 0.005)}
    got = [tuple(r) for r in similar_trips(trips).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_pairs_of_the_fleet(spark, data_root):
    """All pairs with close ends, of the trips that plain SQL builds and measures."""
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    world = "(SELECT * FROM gps_fixes WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)"
    trips = con.sql(fleet_sql._with(fleet_sql._SEGMENTS, "SELECT id, start_ts, points FROM segs WHERE n_points >= 2 AND NOT is_last AND id IS NOT NULL", world)).fetchall()
    far = {r[:2] for r in con.sql(fleet_sql.TRIP_SPEED_PROFILE).fetchall() if r[2] >= 1000}
    lines = sorted((s, i, [(p["longitude"], p["latitude"]) for p in points]) for i, s, points in trips if (i, s) in far)
    want = {(a[1], a[0], b[1], b[0]) for n, a in enumerate(lines) for b in lines[n + 1:]
            if hypot(a[2][0][0] - b[2][0][0], a[2][0][1] - b[2][0][1]) <= 0.005 and same_way(a[2], b[2], 0.005)}
    got = [tuple(r) for r in encounters.similar_trips(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)
