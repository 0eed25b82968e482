"""Trips without what tells whose they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.points import widen_coord
from tripline.operators.motion import CELLS_PER_DEGREE
from tripline.operators.segments import trip_points
from tripline.operators.sequencing import BROADCAST_MAX_ROWS, DEFAULT_PART_MS, SplitPolicy, divided_groups, sequence_points
from tripline.sources.workspace import ensure_checkpoint_dir


def shareable_trips(sequenced: DataFrame, min_devices: int = 3, policy: SplitPolicy | None = None) -> DataFrame:
    """Stretches of trips through map cells in which ``min_devices`` devices drove: start_hour and points.

    A trip is cut wherever it leaves such cells; stretches of one point are
    dropped.  Points keep their order, position and the seconds since the first
    one.  Rows are dealt and ordered by their content, so neither their place
    nor their file tells which belong to one trip.
    """
    cell = [F.floor(widen_coord(c) * CELLS_PER_DEGREE).alias(f"cell_{a}") for a, c in (("x", "longitude"), ("y", "latitude"))]
    points = trip_points(sequenced).select(
        "id", "split", "lon_d", "lat_d", "latitude", "longitude", F.col("timestamp").alias("at"), (F.col("seq") + F.col("segment")).alias("step"), *cell)
    open_cells = points.select("cell_x", "cell_y", F.lower(F.trim("id")).alias("device")).groupBy("cell_x", "cell_y").agg(
        F.count_distinct("device").alias("n")).where(F.col("n") >= min_devices).select("cell_x", "cell_y")
    # Cells are few beside points, which stay in the partitions that they are in when cells are sent to them.
    ensure_checkpoint_dir(sequenced.sparkSession)
    open_cells = open_cells.checkpoint()
    if open_cells.count() <= BROADCAST_MAX_ROWS:
        open_cells = F.broadcast(open_cells)
    # Steps grow by one from point to point and by two from trip to trip, so missing ones are cut like pauses.
    inside = points.join(open_cells, ["cell_x", "cell_y"], "left_semi").withColumn("time_ms", F.col("step")).withColumnRenamed("step", "timestamp")
    large = divided_groups(sequenced, part_ms=policy.part_ms if policy else DEFAULT_PART_MS)
    runs = sequence_points(inside, gap_seconds=2, policy=policy, large=large, divided=True).groupBy("id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("seq", "at", "latitude", "longitude"))).alias("run")).where(F.size("run") > 1)
    start = F.get("run", F.lit(0))["at"]
    shared = runs.select(F.floor(start / 3600).alias("start_hour"), F.transform("run", lambda p: F.struct(
        p["latitude"].alias("latitude"), p["longitude"].alias("longitude"), (p["at"] - start).alias("offset_s"))).alias("points"))
    content = F.xxhash64("start_hour", "points")
    return shared.repartition(content).sortWithinPartitions(content)
