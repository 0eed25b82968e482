"""Reports on devices that are near each other, near places or together in areas, and on the ways they take.

Like those of :mod:`tripline.plans.fleet`, every function takes a session and
the folder that holds the fleet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.bbox import BoundingBox
from tripline.operators import convoys as together
from tripline.operators import geofence, motion, nearby, positions, quality, routes, similarity, smoothing
from tripline.operators.fixes import bbox_filter, split_invalid_fixes, to_points, wgs84_filter
from tripline.operators.segments import collect_segments, trip_points
from tripline.operators.sequencing import SplitPolicy, find_large_groups, sequence_points
from tripline.operators.trajectories import sequence_fixes
from tripline.plans import fleet
from tripline.schemas import DEFAULT_BOX_TEXT, WGS84_BOX_TEXT


def _curated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the curated fixes that have a device id."""
    clean, _ = split_invalid_fixes(fleet.fixes(spark, folder))
    return to_points(quality.curate_fixes(clean, fleet.devices(spark, folder)).where(F.col("device_id").isNotNull()))


def device_meetings(spark: SparkSession, folder: str, policy: SplitPolicy | None = None) -> DataFrame:
    """When and how closely any two devices met."""
    clean, _ = split_invalid_fixes(fleet.fixes(spark, folder))
    points = to_points(clean).select(nearby.plain_id("id").alias("id"), "timestamp", F.col("lat_d").alias("latitude"), F.col("lon_d").alias("longitude"))
    return nearby.device_meetings(points, policy=policy)


def nearest_devices(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The devices whose latest known position is nearest to the centre of each area on the globe."""
    world = BoundingBox.coerce(WGS84_BOX_TEXT)
    areas = fleet.valid_areas(spark, folder).where("min_x <= max_x and min_y <= max_y")
    areas = areas.where(world.contains("min_x", "min_y") & world.contains("max_x", "max_y"))
    centres = areas.select("area_id", ((F.col("min_y") + F.col("max_y")) / 2).alias("latitude"), ((F.col("min_x") + F.col("max_x")) / 2).alias("longitude"))
    return nearby.nearest(centres, positions.latest_positions(_curated_points(spark, folder)), k)


def place_clusters(spark: SparkSession, folder: str, radius_m: float = 500.0, min_devices: int = 2) -> DataFrame:
    """Places where several devices stop."""
    return nearby.place_clusters(fleet.stop_detection(spark, folder), radius_m, min_devices)


def positions_at_times(spark: SparkSession, folder: str, step_s: int = 60, policy: SplitPolicy | None = None) -> DataFrame:
    """Each device's position at every full minute, except in long silences."""
    # Large devices are found before repeats are merged, which would cost a shuffle of all fixes.
    clean, _ = split_invalid_fixes(fleet.fixes(spark, folder))
    known = to_points(quality.with_registered_ids(clean, fleet.devices(spark, folder)).where(F.col("device_id").isNotNull()))
    large = find_large_groups(known, policy=policy)
    return positions.positions_at_times(sequence_points(_curated_points(spark, folder), policy=policy, large=large), step_s)


def convoys(spark: SparkSession, folder: str, radius_m: float = 500.0, min_devices: int = 2, min_times: int = 3) -> DataFrame:
    """Groups of devices that travel or wait together for a while."""
    return together.convoys(positions_at_times(spark, folder), radius_m, min_devices, min_times)


def area_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The most devices that were in each valid area at once, and when."""
    return geofence.area_peak_occupancy(fleet.area_visits(spark, folder))


def traffic_slowdowns(spark: SparkSession, folder: str, share: float = 0.5, min_devices: int = 2) -> DataFrame:
    """Cells and hours in which traffic was much slower than usual there."""
    return motion.traffic_slowdowns(fleet.fixes(spark, folder), share, min_devices)


def similar_trips(spark: SparkSession, folder: str, tolerance: float = 0.005, min_distance_m: float = 1000.0) -> DataFrame:
    """Pairs of trips on the globe that follow the same way in the same direction, of those at least ``min_distance_m`` long."""
    ordered = sequence_fixes(wgs84_filter(fleet.fixes(spark, folder)).where(F.col("device_id").isNotNull()))
    far = motion.trip_speed_profile(ordered).where(F.col("distance_m") >= min_distance_m).select("id", "start_ts")
    trips = collect_segments(trip_points(ordered)).select("id", "start_ts", "points")
    return similarity.similar_trips(trips.join(far, ["id", "start_ts"], "left_semi"), tolerance)


def frequent_routes(spark: SparkSession, folder: str, min_trips: int = 3, min_cells: int = 3, policy: SplitPolicy | None = None) -> DataFrame:
    """Stretches of road that many trips on the globe share, as sequences of map cells."""
    ordered = sequence_fixes(wgs84_filter(fleet.fixes(spark, folder)), policy=policy)
    return routes.frequent_routes(routes.trip_ways(ordered, policy=policy), min_trips, min_cells)


def smoothed_trips(spark: SparkSession, folder: str, speed: float = 15.0, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """The batch job's trips inside ``box``, one row per point, with position noise removed."""
    return smoothing.smoothed_trips(sequence_fixes(bbox_filter(fleet.fixes(spark, folder), box), keep=("accuracy_m",)), speed)
