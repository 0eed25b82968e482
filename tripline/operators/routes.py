"""Stretches of road that many trips share, as sequences of map cells.

Stretches are counted in rounds of doubling length.  Every stretch of up to
twice the last length is covered by two overlapping ones that already have
numbers, so it is known exactly by two numbers and its length, however long it
is.  Only positions where a shared stretch begins stay in the next round, and
the number of rounds grows with the logarithm of the longest route.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.points import widen_coord
from tripline.operators.motion import CELLS_PER_DEGREE
from tripline.operators.segments import trip_points
from tripline.operators.sequencing import DEFAULT_PART_MS, SplitPolicy, divided_groups, sequence_points, with_next
from tripline.sources.workspace import ensure_checkpoint_dir

TRIP = ("id", "trip")
STRETCH = ("length", "head", "tail")
# Long trips are read in blocks of at least this many cells.
BLOCK_CELLS = 4096
NEVER_S = 2**62


def trip_ways(sequenced: DataFrame, gap_seconds: int = 300, policy: SplitPolicy | None = None) -> DataFrame:
    """The map cells that each trip passes: id, trip, place (from 1), cell_x, cell_y.

    Equal cells in a row count once.  Devices cut into time parts stay cut.
    """
    cell_x, cell_y = (F.floor(widen_coord(c) * CELLS_PER_DEGREE) for c in ("longitude", "latitude"))
    points = trip_points(with_next(sequenced.withColumn("cell", F.struct(cell_x.alias("x"), cell_y.alias("y"))), "cell"), gap_seconds)
    leaves = (F.col("next_gap_s") >= gap_seconds) | (F.col("cell") != F.col("next.cell"))
    # The points that are left are numbered anew, in the order that they have.
    left = points.where(leaves).select("id", "split", F.col("segment").alias("trip"), "cell", F.col("seq").alias("time_ms"), F.lit(0).cast("long").alias("timestamp"),
                                       F.lit(0.0).alias("lon_d"), F.lit(0.0).alias("lat_d"))
    large = divided_groups(sequenced, part_ms=policy.part_ms if policy else DEFAULT_PART_MS)
    return sequence_points(left, TRIP, NEVER_S, policy, large, divided=True).select(*TRIP, F.col("seq").alias("place"), F.col("cell.x").alias("cell_x"), F.col("cell.y").alias("cell_y"))


def _shared(found: DataFrame, min_trips: int, *also: str) -> DataFrame:
    """Stretches of ``min_trips`` trips: n_trips, n_devices and the first position of each.

    Repeats within a trip, then trips of a device, are merged before devices are, so common stretches are spread over many tasks.
    """
    rest = [F.first(c).alias(c) for c in also]
    by_trip = found.groupBy(*STRETCH, *TRIP).agg(F.min("at").alias("at"), *rest)
    by_device = by_trip.groupBy(*STRETCH, "id").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"), *rest)
    return by_device.groupBy(*STRETCH).agg(F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_devices"), F.min("at").alias("at"), *rest).where(
        F.col("n_trips") >= min_trips)


def _with_following(starts: DataFrame, size: int, block: int) -> DataFrame:
    """Add ``ahead``: the starts at this place and up to ``size`` places on, in order."""
    own = F.floor(F.col("place") / block)
    # A block also gets the first places of the next one, so no task needs a whole trip.
    copies = starts.withColumn("block", F.explode(F.sequence(F.floor((F.col("place") - size) / block), own)))
    following = Window.partitionBy(*TRIP, "block").orderBy("place").rangeBetween(0, size)
    return copies.withColumn("ahead", F.collect_list(F.struct("place", "name")).over(following)).where(F.col("block") == own)


def frequent_routes(ways: DataFrame, min_trips: int = 3, min_cells: int = 3, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Sequences of at least ``min_cells`` cells in the ways of at least ``min_trips`` trips: cells, n_trips, n_devices.

    ``ways`` is as :func:`trip_ways` returns it.  A trip counts once for a
    route, and a route within a longer one of as many trips is left out.  The
    null id counts as one device.
    """
    ensure_checkpoint_dir(ways.sparkSession)
    cells = ways.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    cell = F.struct("cell_x", "cell_y")
    single = cells.groupBy("cell_x", "cell_y").agg(F.min("at").alias("name"))
    starts = cells.join(single, ["cell_x", "cell_y"]).select(*TRIP, "place", "at", "name")
    known = _shared(starts.select("*", F.lit(1).alias("length"), F.col("name").alias("head"), F.col("name").alias("tail")), min_trips).checkpoint()
    starts = starts.join(known.select(F.col("head").alias("name")), "name", "left_semi").checkpoint()

    size, routes = 1, []
    while not known.isEmpty():
        rows = _with_following(starts, size, max(block_cells, 8 * size))

        def name(at: int | Column) -> Column:
            return F.get("ahead", F.lit(at) if isinstance(at, int) else at)["name"]

        # A stretch can only be shared if shared ones begin at each of its places.
        steps = rows.select(*TRIP, "place", "at", "ahead", F.posexplode("ahead").alias("step", "last")).where(
            (F.col("step") > 0) & (F.col("last.place") == F.col("place") + F.col("step")))
        found = steps.select(*TRIP, "at", (F.col("step") + size).alias("length"), name(0).alias("head"), F.col("last.name").alias("tail"),
                             name(F.col("step") - 1).alias("tail_before"), name(1).alias("head_after"))
        longer = _shared(found, min_trips, "tail_before", "head_after").checkpoint()

        # What a longer stretch of as many trips contains, it also contains without its last or its first cell.
        contained = [longer.select((F.col("length") - 1).alias("length"), F.col(head).alias("head"), F.col(tail).alias("tail"), "n_trips")
                     for head, tail in (("head", "tail_before"), ("head_after", "tail"))]
        judged = known.unionByName(longer.where(F.col("length") < 2 * size).select(*known.columns)).where(F.col("length") >= min_cells)
        routes.append(judged.join(contained[0].unionByName(contained[1]), [*STRETCH, "n_trips"], "left_anti").select("length", "at", "n_trips", "n_devices"))

        # No two stretches of one length begin at the same position, so the first position serves as a number.
        doubled = longer.where(F.col("length") == 2 * size)
        known = doubled.select("length", F.col("at").alias("head"), F.col("at").alias("tail"), "n_trips", "n_devices", "at")
        ends = F.get("ahead", F.lit(size))
        pairs = rows.where(ends["place"] == F.col("place") + size).select(*TRIP, "place", "at", name(0).alias("head"), ends["name"].alias("tail"))
        starts = pairs.join(doubled.select("head", "tail", F.col("at").alias("name")), ["head", "tail"]).select(*TRIP, "place", "at", "name").checkpoint()
        size *= 2

    if not routes:
        routes = [known.select("length", "at", "n_trips", "n_devices")]
    first = reduce(DataFrame.unionByName, routes).join(cells.select("at", *TRIP, "place"), "at")
    passed = first.select("length", "at", "n_trips", "n_devices", F.col("id").alias("of"), F.col("trip").alias("of_trip"),
                          F.explode(F.sequence(F.col("place"), F.col("place") + F.col("length") - 1)).alias("of_place"))
    on = F.col("id").eqNullSafe(F.col("of")) & (F.col("trip") == F.col("of_trip")) & (F.col("place") == F.col("of_place"))
    drawn = passed.join(cells.drop("at"), on).groupBy("length", "at", "n_trips", "n_devices").agg(
        F.sort_array(F.collect_list(F.struct("place", cell.alias("cell")))).alias("way"))
    return drawn.select(F.col("way.cell").alias("cells"), "n_trips", "n_devices")
