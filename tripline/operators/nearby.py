"""What lies close together on the globe: meetings, places and nearest devices.

Positions are taken to a sphere in space and filed in cubes, so nothing has to
be said about the antimeridian or the poles.  Pairs within a distance share a
cube or stand in neighbouring ones, which makes the search an equi-join; the
exact distance is then measured for the few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.operators.components import connected_components
from tripline.operators.motion import EARTH_RADIUS_M, haversine_m
from tripline.operators.sequencing import BROADCAST_MAX_ROWS, SplitPolicy, sequence_points
from tripline.sources.workspace import ensure_checkpoint_dir

AXES = ("x", "y", "z")
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
#: Fixes are dealt to regions so many times as wide as the distance, in space and time, within which they are compared.
REGION_REACHES = 32
#: Neighbours are first looked for in cubes of this width, then in ones of twice the width, and so on.
NEAREST_CUBE_M = 1000.0
#: Cubes of the last level are wider than the globe.
NEAREST_LEVELS = 15
#: From the number of a small cube to those of all others that may hold positions within the radius.
SHIFTS = [(x * (1 << 21) + y) * (1 << 21) + z for x, y, z in product(range(-2, 3), repeat=3) if x or y or z]


def in_space(lat: Column, lon: Column) -> list[Column]:
    """Coordinates in metres of a position on the sphere, as columns x, y and z."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [(EARTH_RADIUS_M * c).alias(a) for a, c in zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]


def plain_id(device_id: str | Column) -> Column:
    """A device id without outer spaces and in lower case."""
    return F.lower(F.trim(device_id))


def touched(rows: DataFrame, reach: dict[str, float], edge: dict[str, float]) -> DataFrame:
    """Each row once for every cell that lies within reach, with cells ``c_x``, ``c_y``, ..."""
    for axis, r in reach.items():
        first, last = (F.floor((F.col(axis) + d) / edge[axis]) for d in (-r, r))
        rows = rows.withColumn(f"c_{axis}", F.explode(F.sequence(first, last)))
    return rows


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Joins that run within this context leave rows in their partitions if those were dealt by some of the join's keys."""
    before = spark.conf.get(ALL_KEYS)
    spark.conf.set(ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(ALL_KEYS, before)


def close_in_time(fixes: DataFrame, radius_m: float, window_s: int) -> DataFrame:
    """Pairs of fixes of different devices within the window, and in cubes near each other: columns a_id, b_id, a_timestamp, ...

    Planned within :func:`joined_in_place`, it shuffles each fix little more than twice.
    """
    place = ["id", "timestamp", "latitude", "longitude"]
    reach = {**dict.fromkeys(AXES, radius_m + 0.01), "t": float(window_s)}
    edge, wide = ({a: n * r for a, r in reach.items()} for n in (4, REGION_REACHES))
    region, cell = [f"r_{a}" for a in reach], [f"c_{a}" for a in reach]

    def located(rows: DataFrame) -> DataFrame:
        return rows.select("*", *in_space(F.col("latitude"), F.col("longitude")), F.col("timestamp").alias("t"))

    # Only fixes near the border of a region are sent to several; the many copies for small cells are made where they are compared.
    dealt = touched(located(fixes.where(F.col("id").isNotNull()).select(*place)), reach, wide).select(
        *place, *[F.col(f"c_{a}").alias(f"r_{a}") for a in reach]).repartition(*region).distinct()
    known = located(dealt)
    here = known.where(reduce(and_, [F.floor(F.col(a) / wide[a]) == F.col(f"r_{a}") for a in reach])).select(
        "*", *[F.floor(F.col(a) / edge[a]).alias(f"c_{a}") for a in reach])
    there = touched(known, reach, edge)
    a, b = (rows.select(*[F.col(c).alias(f"{side}_{c}") for c in place], *region, *cell) for side, rows in (("a", here), ("b", there)))
    return a.hint("shuffle_hash").join(b, region + cell).where(
        (F.col("a_id") < F.col("b_id")) & (F.abs(F.col("a_timestamp") - F.col("b_timestamp")) <= window_s))


def device_meetings(fixes: DataFrame, radius_m: float = 200.0, window_s: int = 60, pause_s: int = 300, policy: SplitPolicy | None = None) -> DataFrame:
    """When and how closely any two devices met: id_a, id_b, start_ts, end_ts, min_distance_m.

    ``fixes`` has id, timestamp, latitude and longitude.  Two fixes of
    different devices are a contact if they lie within ``radius_m`` and
    ``window_s`` of each other; the later one gives its time.  A new meeting
    starts when a pair had no contact for ``pause_s``.  Repeated fixes change
    nothing, and null ids take no part.
    """
    pairs = close_in_time(fixes, radius_m, window_s)
    distance = haversine_m(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    contacts = (pairs.select("a_id", "b_id", F.greatest("a_timestamp", "b_timestamp").alias("timestamp"), distance.alias("lon_d"))
                .where(F.col("lon_d") <= radius_m).groupBy("a_id", "b_id", "timestamp").agg(F.min("lon_d").alias("lon_d")))
    ensure_checkpoint_dir(fixes.sparkSession)
    # A pair's contacts are cut into meetings just as a device's fixes are into trips.
    with joined_in_place(fixes.sparkSession):
        ordered = contacts.select("*", (F.col("timestamp") * 1000).alias("time_ms"), F.lit(0.0).alias("lat_d")).checkpoint()
    return sequence_points(ordered, ("a_id", "b_id"), pause_s, policy).groupBy("a_id", "b_id", "segment").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.min("lon_d").alias("min_distance_m")).select(
        F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"), "start_ts", "end_ts", "min_distance_m")


def _cube(level: Column) -> list[Column]:
    edge = F.pow(F.lit(2.0), level) * NEAREST_CUBE_M
    return [F.floor(F.col(a) / edge).alias(f"c_{a}") for a in AXES]


def _around(rows: DataFrame) -> DataFrame:
    """Each row once for its own cube and each neighbour."""
    for a in AXES:
        rows = rows.withColumn(f"c_{a}", F.explode(F.sequence(F.col(f"c_{a}") - 1, F.col(f"c_{a}") + 1)))
    return rows


def nearest(places: DataFrame, positions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` positions nearest to each place, wherever they are.

    ``places`` has area_id, latitude and longitude; ``positions`` has one row
    per id with time, latitude and longitude.  Positions are counted in cubes
    of growing width.  The first width at which the cubes around a place hold
    ``k`` of them bounds the distance of the k-th nearest, and only cubes within
    that distance are searched.  Equal distances rank by id.
    """
    key = ["level", *[f"c_{a}" for a in AXES]]
    levels = F.explode(F.array(*[F.lit(n) for n in range(NEAREST_LEVELS)])).alias("level")
    placed = positions.select("*", *in_space(F.col("latitude"), F.col("longitude")))
    centres = places.select("area_id", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"), *in_space(F.col("latitude"), F.col("longitude")))
    counts = placed.select(*AXES, levels).select("level", *_cube(F.col("level"))).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    rings = _around(centres.select("*", levels).select("*", *_cube(F.col("level")))).join(counts, key).groupBy("area_id", "level").agg(F.sum("n").alias("n"))
    # The farthest corner of the cubes around a place is less than four widths away.
    enough = F.coalesce(F.min(F.when(F.col("n") >= k, F.col("level"))) + 2, F.lit(NEAREST_LEVELS))
    widths = rings.groupBy("area_id").agg(F.least(enough, F.lit(NEAREST_LEVELS - 1)).alias("level"))
    ensure_checkpoint_dir(places.sparkSession)
    searched = _around(centres.join(widths, "area_id").select("*", *_cube(F.col("level")))).drop(*AXES).checkpoint()
    used = [r[0] for r in searched.select("level").distinct().collect()]
    if searched.count() <= BROADCAST_MAX_ROWS:
        searched = F.broadcast(searched)
    probes = placed.select("*", F.explode(F.array(*[F.lit(n) for n in used]).cast("array<int>")).alias("level")).select("*", *_cube(F.col("level")))
    found = probes.join(searched, key).select(
        "area_id", "id", "time", haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("latitude"), F.col("longitude")).alias("distance_m"))
    best = Window.partitionBy("area_id").orderBy("distance_m", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("area_id", "rank", "id", "time", "distance_m")


def small_cube(radius_m: float) -> Column:
    """Number of the cube of a position; all positions in a cube lie within the radius."""
    edge = 0.999 * radius_m / 3 ** 0.5
    x, y, z = (F.floor(F.col(a) / edge) + (1 << 20) for a in AXES)
    return (x * (1 << 21) + y) * (1 << 21) + z


def _near(a: Column, b: Column, radius_m: float) -> Column:
    return haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= radius_m


def linked_cubes(placed: DataFrame, around: Column, radius_m: float) -> DataFrame:
    """Pairs of cubes, as rows (cube, other), that hold positions within the radius of each other.

    ``around`` lists the cubes beside that in column ``cube``.  The outermost positions
    settle most pairs; only the others are compared position by position.
    """
    position = F.struct("latitude", "longitude")
    outermost = F.array(*[f(position, a) for a in AXES for f in (F.min_by, F.max_by)])
    cubes = placed.groupBy("cube").agg(outermost.alias("ends"))
    pairs = cubes.select("cube", "ends", F.explode(around).alias("other")).where("cube < other").join(
        cubes.select(F.col("cube").alias("other"), F.col("ends").alias("other_ends")), "other")
    judged = pairs.select("cube", "other", F.exists("ends", lambda a: F.exists("other_ends", lambda b: _near(a, b, radius_m))).alias("linked")).checkpoint()
    each = placed.select("cube", position.alias("at")).distinct()
    compared = (judged.where(~F.col("linked")).join(each, "cube").join(each.select(F.col("cube").alias("other"), F.col("at").alias("other_at")), "other")
                .where(_near(F.col("at"), F.col("other_at"), radius_m)).select("cube", "other").distinct())
    return judged.where("linked").select("cube", "other").unionByName(compared)


def place_clusters(stops: DataFrame, radius_m: float = 500.0, min_devices: int = 2) -> DataFrame:
    """Places where several devices stop, from stops as :func:`~tripline.operators.stops.find_stops` returns them.

    A stop is dense if ``min_devices`` devices, its own included, stop within
    ``radius_m``.  Dense stops within that distance belong together, and so do
    those linked by a chain of them.  Returns one row per place: first_ts and
    first_id (of its earliest stop), n_stops, n_devices, mean latitude and
    longitude, and stopped_s.  Null ids take no part.

    Stops are filed in cubes so small that all stops of one lie within the
    radius.  A cube with enough devices is dense as a whole, and cubes are
    linked as soon as any two of their outermost stops are near.  Only what this
    leaves open is compared stop by stop, so crowded places cost little.
    """
    ensure_checkpoint_dir(stops.sparkSession)
    placed = stops.where(F.col("id").isNotNull()).select("*", *in_space(F.col("latitude"), F.col("longitude")), plain_id("id").alias("device"))
    placed = placed.withColumn("cube", small_cube(radius_m)).checkpoint()
    position = F.struct("latitude", "longitude")

    crowded = placed.groupBy("cube").agg(F.count_distinct("device").alias("n")).where(F.col("n") >= min_devices).select("cube")
    open_stops = placed.join(crowded, "cube", "left_anti")
    seekers = open_stops.select("cube", "device", position.alias("at")).distinct()
    seekers = seekers.select("cube", "device", "at", F.explode(F.transform(F.lit([0, *SHIFTS]), lambda s: F.col("cube") + s)).alias("other"))
    others = placed.select(F.col("cube").alias("other"), F.col("device").alias("other_device"), position.alias("other_at")).distinct()
    seen = seekers.join(others, "other").where(_near(F.col("at"), F.col("other_at"), radius_m))
    dense = seen.groupBy("cube", "device", "at").agg(F.count_distinct("other_device").alias("n")).where(F.col("n") >= min_devices)
    dense_stops = (placed.join(crowded, "cube", "left_semi")
                   .unionByName(open_stops.withColumn("at", position).join(dense, ["cube", "device", "at"], "left_semi").select(*placed.columns))).checkpoint()

    links = linked_cubes(dense_stops, F.transform(F.lit(SHIFTS), lambda s: F.col("cube") + s), radius_m)
    places = connected_components(links.toDF("a", "b")).toDF("cube", "place")
    first = F.min(F.struct("start_ts", "id"))
    return dense_stops.join(places, "cube", "left").groupBy(F.coalesce("place", "cube").alias("place")).agg(
        first.alias("first"), F.count(F.lit(1)).alias("n_stops"), F.count_distinct("device").alias("n_devices"), F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"), F.sum(F.col("end_ts") - F.col("start_ts")).alias("stopped_s")).select(
        F.col("first.start_ts").alias("first_ts"), F.col("first.id").alias("first_id"), "n_stops", "n_devices", "latitude", "longitude", "stopped_s")
