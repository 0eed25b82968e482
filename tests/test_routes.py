"""Shared routes against a plain count of all stretches of all trips."""

import math
import random
from collections import defaultdict

from tripline.operators import routes
from tripline.operators.fixes import wgs84_filter
from tripline.operators.sequencing import SplitPolicy
from tripline.operators.trajectories import build_trajectories
from tripline.plans import encounters, fleet


def _plain_routes(ways, min_trips=3, min_cells=3):
    """``ways`` has the device and the cells of each trip."""
    shared, length = {}, 1
    while True:
        trips = defaultdict(set)
        for n, (_, way) in enumerate(ways):
            for i in range(len(way) - length + 1):
                stretch = tuple(way[i:i + length])
                if length == 1 or stretch[1:] in shared:
                    trips[stretch].add(n)
        more = {s: of for s, of in trips.items() if len(of) >= min_trips}
        if not more:
            break
        shared |= more
        length += 1
    inner = {(part, len(of)) for s, of in shared.items() for part in (s[1:], s[:-1])}
    return sorted((s, len(of), len({ways[n][0] for n in of})) for s, of in shared.items() if len(s) >= min_cells and (s, len(of)) not in inner)


def _rows(df):
    return sorted((tuple(map(tuple, r.cells)), r.n_trips, r.n_devices) for r in df.collect())


def _way(points):
    cells = [(math.floor(p.longitude * 128), math.floor(p.latitude * 128)) for p in points]
    return [c for n, c in enumerate(cells) if not n or cells[n - 1] != c]


def test_routes_of_the_fleet(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        trips = build_trajectories(wgs84_filter(fleet.fixes(spark, folder))).collect()
        want = _plain_routes([(t.id, _way(t.points)) for t in trips])
        assert _rows(encounters.frequent_routes(spark, folder)) == want and want
    cut = encounters.frequent_routes(spark, folder, policy=SplitPolicy(rows_per_part=40, part_ms=60_000))
    assert _rows(cut) == want


def test_made_up_ways(spark):
    pick = random.Random(3)
    road = [(pick.randrange(4), pick.randrange(3)) for _ in range(60)]
    ways = []
    for n in range(60):
        a = pick.randrange(50)
        way = road[a:a + pick.randrange(1, 40)] + [(pick.randrange(4), pick.randrange(3)) for _ in range(pick.randrange(4))]
        ways.append((pick.choice(["a", "A", "b", None]), way if n % 5 else way[::-1]))
    ways += [("c", [(1, 1), (2, 2)] * 20)] * 3
    table = spark.createDataFrame([(i, n, place, *c) for n, (i, way) in enumerate(ways) for place, c in enumerate(way, 1)],
                                  "id string, trip long, place long, cell_x long, cell_y long")
    for min_trips, min_cells, block in ((3, 3, 4096), (2, 1, 8), (5, 4, 8)):
        want = _plain_routes(ways, min_trips, min_cells)
        assert _rows(routes.frequent_routes(table, min_trips, min_cells, block)) == want and want
    assert routes.frequent_routes(table.limit(0)).collect() == []
    assert routes.frequent_routes(table, min_trips=1000).collect() == []
