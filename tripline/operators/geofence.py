"""Visits of devices to areas, how full areas get, and trips between areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.areas import fix_area_pairs
from tripline.operators.segments import trip_points
from tripline.operators.sequencing import DEFAULT_PART_MS, SplitPolicy, find_large_groups, sequence_points


def area_visits(points: DataFrame, valid_areas: DataFrame, gap_seconds: int = 300, policy: SplitPolicy | None = None) -> DataFrame:
    """One row per visit: area_id, id, visit (from 1), enter_ts, exit_ts and n_fixes.

    A visit is a run of a device's neighbouring fixes inside the area without
    a pause of ``gap_seconds``.  Only the fixes that begin or end one are
    gathered by area: those whose neighbour is outside or a pause away.  In time
    order they are first and last in turn, which numbers the visits, and a
    visit's fixes are counted by their positions among those of the device.  A
    fix that is a visit of its own takes both turns.  ``valid_areas`` has each
    area_id once.
    """
    large = find_large_groups(points, policy=policy)
    ordered = sequence_points(points, gap_seconds=gap_seconds, policy=policy, large=large, beside=("lon_d", "lat_d"))
    near = {"previous": F.col("gap_s") < gap_seconds, "next": F.col("next_gap_s") < gap_seconds}
    steps = ordered.select("id", "split", "lon_d", "lat_d", F.col("timestamp").alias("at"), F.col("seq").alias("step"),
                           *[F.when(near[side], F.col(f"{side}_{c}")).alias(f"{side}_{c}") for side in near for c in ("lon_d", "lat_d")])
    inside = fix_area_pairs(steps, valid_areas, "lon_d", "lat_d", keep=("id", "split", "lon_d", "lat_d", "at", "step"),
                            also={"was_inside": ("previous_lon_d", "previous_lat_d"), "stays_inside": ("next_lon_d", "next_lat_d")})
    turns = F.when(F.col("was_inside") | F.col("stays_inside"), 1).otherwise(2)
    ends = inside.where("NOT (was_inside AND stays_inside)").select(
        "area_id", "id", "split", "lon_d", "lat_d", "at", F.col("step").alias("time_ms"), F.col("step").alias("timestamp"), F.explode(F.sequence(F.lit(1), turns)).alias("turn"))
    in_turn = sequence_points(ends.drop("turn"), ("area_id", "id"), policy=policy, large=large.with_width(policy.part_ms if policy else DEFAULT_PART_MS),
                              divided=True, beside=("at", "timestamp"))
    return in_turn.where("seq % 2 = 1").selectExpr(
        "area_id", "id", "(seq + 1) div 2 AS visit", "at AS enter_ts", "next_at AS exit_ts", "next_timestamp - timestamp + 1 AS n_fixes")


def area_trip_flows(sequenced: DataFrame, valid_areas: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Trips per pair of areas that hold their first and last fix: number, devices and mean duration.

    Areas can overlap; a trip counts in every pair that fits.
    """
    place = F.struct("seq", "lon_d", "lat_d")
    trips = trip_points(sequenced, gap_seconds).groupBy("id", "segment").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), (F.max("timestamp") - F.min("timestamp")).alias("duration_s"))
    trips = trips.select("id", "duration_s", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("lon_d", "lat_d")])
    left = fix_area_pairs(trips, valid_areas, "first_lon_d", "first_lat_d").withColumnRenamed("area_id", "from_area_id")
    flows = fix_area_pairs(left, valid_areas, "last_lon_d", "last_lat_d", keep=("from_area_id", "id", "duration_s"))
    by_device = flows.groupBy("from_area_id", F.col("area_id").alias("to_area_id"), "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_s").alias("total_s"))
    return by_device.groupBy("from_area_id", "to_area_id").agg(
        F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_devices"), (F.sum("total_s") / F.sum("n")).alias("mean_duration_s"))


def area_peak_occupancy(visits: DataFrame, part_s: int = 86_400) -> DataFrame:
    """The most devices in each area at the same second, and the first such second: area_id, peak_devices, peak_ts.

    ``visits`` are those of :func:`area_visits`; a device is in the area from
    enter_ts to exit_ts, both included, and counts once where two of its visits
    share a second.  Arrivals and departures are added up in time order, in time
    parts that start from the number of devices left by those before.
    """
    of_device = Window.partitionBy("area_id", "id").orderBy("visit")
    start = F.greatest("enter_ts", F.lag("exit_ts").over(of_device) + 1)
    stays = visits.select("area_id", start.alias("start"), (F.col("exit_ts") + 1).alias("end")).where("start < end")
    changes = (stays.select("area_id", F.explode(F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("change")),
                                                         F.struct(F.col("end").alias("ts"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("area_id", "c.ts").agg(F.sum("c.change").alias("change")).withColumn("part", F.floor(F.col("ts") / part_s)))
    before = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (changes.groupBy(F.col("area_id").alias("of"), F.col("part").alias("of_part")).agg(F.sum("change").alias("net"))
             .select("of", "of_part", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("already")))
    so_far = Window.partitionBy("area_id", "part").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = changes.join(parts, (F.col("area_id") == F.col("of")) & (F.col("part") == F.col("of_part"))).select(
        "area_id", "ts", (F.col("already") + F.sum("change").over(so_far)).alias("n"))
    peak = F.max(F.struct("n", (-F.col("ts")).alias("earliest")))
    return inside.groupBy("area_id").agg(peak.alias("peak")).select(
        "area_id", F.col("peak.n").alias("peak_devices"), (-F.col("peak.earliest")).alias("peak_ts"))
