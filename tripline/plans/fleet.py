"""Fleet reports over a folder of Parquet tables.

Every function takes a session and the folder that holds the fleet tables
(``gps_fixes``, ``areas``, ``devices``, ``feed_lines`` as
``<name>.parquet``) and returns a DataFrame without collecting it.  The
functions read whole tables; box, gap and point-count parameters default
to the batch job's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.bbox import BoundingBox, bbox_bounds, bbox_is_valid
from tripline.functions.points import epoch_seconds, narrow_coord, utc_day
from tripline.operators import areas as area_ops
from tripline.operators import gaps as gap_ops
from tripline.operators import geofence, motion, quality, simplify, stops
from tripline.operators.fixes import bbox_filter as keep_inside
from tripline.operators.fixes import flag_inside, to_points
from tripline.operators.fixes import wgs84_filter as keep_on_globe
from tripline.operators.segments import (
    collect_segments as gather_segments,
    emitted,
    group_by_device as gather_devices,
    trip_points,
)
from tripline.operators.sequencing import SplitPolicy, find_large_groups, sequence_points
from tripline.operators.trajectories import build_trajectories as trips_of
from tripline.operators.trajectories import sequence_fixes
from tripline.schemas import DEFAULT_BOX_TEXT
from tripline.sources.files import read_table

SEGMENT_COLUMNS = ("id", "segment", "points", "n_points", "is_last")


def fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gps_fixes")


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "areas")


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "devices")


def _sequenced(spark, folder, gap_seconds=300, policy: SplitPolicy | None = None) -> DataFrame:
    return sequence_fixes(fixes(spark, folder), gap_seconds, policy)


def _segments(spark, folder, with_points=True, box=None, policy=None) -> DataFrame:
    fx = fixes(spark, folder)
    if box is not None:
        fx = keep_inside(fx, box)
    return gather_segments(sequence_fixes(fx, 300, policy), with_points=with_points)


# Row-level views of the fixes.

def bbox_contains(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """Every fix with an ``inside`` flag for ``box`` (edges inside, never null)."""
    return flag_inside(fixes(spark, folder), box).select("device_id", "time", "latitude", "longitude", "inside")


def bbox_filter(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """The fixes inside ``box``, all columns, repeats kept."""
    return keep_inside(fixes(spark, folder), box)


def wgs84_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The fixes with possible coordinates (inside the whole-world box)."""
    return keep_on_globe(fixes(spark, folder))


def project_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Device id, time, longitude and latitude of every fix."""
    return fixes(spark, folder).select("device_id", "time", "longitude", "latitude")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Usable fixes as trajectory points: id, float32 coordinates, seconds, milliseconds."""
    return to_points(fixes(spark, folder), with_order_keys=False)


def epoch_seconds_of_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Fix times in whole seconds, truncated toward zero."""
    fx = fixes(spark, folder)
    return fx.select("device_id", "time", epoch_seconds("time").alias("seconds"))


def narrowed_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates next to their float32 narrowing."""
    fx = fixes(spark, folder)
    return fx.select("device_id", "latitude", "longitude",
                     narrow_coord("latitude").alias("latitude_f"),
                     narrow_coord("longitude").alias("longitude_f"))


# Area boxes.

def validate_bboxes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each area's box text follows the box format."""
    return areas(spark, folder).select("area_id", "bbox", bbox_is_valid("bbox").alias("is_valid"))


def parse_bboxes(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Each area's four bounds; invalid texts give nulls, or fail when ``strict``."""
    b = bbox_bounds("bbox", strict=strict)
    return areas(spark, folder).select("area_id", b.min_x.alias("min_x"), b.min_y.alias("min_y"),
                                       b.max_x.alias("max_x"), b.max_y.alias("max_y"))


def parsed_or_null_bboxes(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's four bounds, null where its text breaks the box format."""
    return parse_bboxes(spark, folder, strict=False)


def area_box_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose box text is invalid, unchanged (area_id, name, bbox)."""
    _, bad = area_ops.split_areas(areas(spark, folder))
    return bad.select("area_id", "name", "bbox")


def valid_areas(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = area_ops.split_areas(areas(spark, folder))
    return valid


def fix_area_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (fix, area) pair whose box holds the fix; areas overlap."""
    return area_ops.fix_area_pairs(fixes(spark, folder), valid_areas(spark, folder),
                                   keep=("device_id", "time", "latitude", "longitude"))


def area_fix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid area: fixes inside and distinct device ids, zero when none."""
    pairs = fix_area_pairs(spark, folder)
    counts = pairs.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_fixes"),
                                          F.count_distinct("device_id").alias("n_devices"))
    return _per_valid_area(spark, folder, counts, ("n_fixes", "n_devices"), with_name=True)


def approx_distinct_devices_per_area(spark: SparkSession, folder: str, sketch_bits: int = 14) -> DataFrame:
    """Per valid area: approximate distinct devices, from sketches with ``2 ** sketch_bits`` cells."""
    pairs = fix_area_pairs(spark, folder)
    sketch = F.hll_sketch_agg("device_id", sketch_bits)
    counts = pairs.groupBy("area_id").agg(F.hll_sketch_estimate(sketch).alias("approx_devices"))
    return _per_valid_area(spark, folder, counts, ("approx_devices",))


def _per_valid_area(spark, folder, counts, cols, with_name=False) -> DataFrame:
    va = valid_areas(spark, folder).select("area_id", *(["name"] if with_name else []))
    out = va.join(counts, "area_id", "left")
    return out.select("area_id", *(["name"] if with_name else []),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def trajectories_per_area(spark: SparkSession, folder: str, policy: SplitPolicy | None = None) -> DataFrame:
    """The trip job run once per valid area, on the fixes inside its box alone."""
    trips = gather_segments(trip_points(_area_points(spark, folder, policy)), keys=("area_id", "id"))
    return trips.select("area_id", "id", "points")


def _area_points(spark, folder, policy=None) -> DataFrame:
    pairs = area_ops.fix_area_pairs(fixes(spark, folder), valid_areas(spark, folder),
                                    keep=("device_id", "time", "latitude", "longitude"))
    # Every fix is shuffled once for each area that holds it, so what follows from its other columns is left for afterwards.
    pts = to_points(pairs, keep=("area_id",)).drop("latitude", "longitude")
    # A fix is in an area once at most, so only large devices can be large within one.
    large = find_large_groups(to_points(fixes(spark, folder)), policy=policy)
    ordered = sequence_points(pts, keys=("area_id", "id"), policy=policy, large=large)
    return ordered.withColumns({"latitude": narrow_coord("lat_d"), "longitude": narrow_coord("lon_d")})


def area_trajectory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid area: trips completed inside it, their points and devices."""
    segs = gather_segments(trip_points(_area_points(spark, folder)), keys=("area_id", "id"), with_points=False)
    counts = segs.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_trajectories"), F.sum("n_points").alias("n_points"),
        F.count_distinct("id").alias("n_devices"))
    return _per_valid_area(spark, folder, counts, ("n_trajectories", "n_points", "n_devices"))


# Ordering, gaps and segments.

def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's usable fixes in time order with their 1-based position."""
    return _sequenced(spark, folder).select("id", "seq", "time_ms", "timestamp", "latitude", "longitude")


def time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole seconds since the device's previous fix (null for its first)."""
    return _sequenced(spark, folder).select("id", "seq", "timestamp", "gap_s")


def split_on_gaps(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Segment number of every fix: one more at each gap of ``gap_seconds`` or more."""
    return _sequenced(spark, folder, gap_seconds).select("id", "seq", "timestamp", "gap_s", "segment")


def group_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """All of each device's points in time order, with their count."""
    return gather_devices(_sequenced(spark, folder)).select("id", "points", "n_points")


def collect_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with its ordered points and whether it is the device's last."""
    return _segments(spark, folder).select(*SEGMENT_COLUMNS)


def drop_short_segments(spark: SparkSession, folder: str, min_points: int = 2) -> DataFrame:
    """Segments with at least ``min_points`` points."""
    ordered = _sequenced(spark, folder)
    segments = gather_segments(trip_points(ordered, keep_last=True) if min_points >= 2 else ordered)
    return segments.where(F.col("n_points") >= min_points).select(*SEGMENT_COLUMNS)


def drop_last_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segments closed by a later fix of their device."""
    return gather_segments(_sequenced(spark, folder).where(~F.col("is_last"))).select(*SEGMENT_COLUMNS)


def build_trajectories(spark: SparkSession, folder: str, keep_last: bool = False,
                       policy: SplitPolicy | None = None) -> DataFrame:
    """Trips of every device over the whole fixes table."""
    return trips_of(fixes(spark, folder), keep_last=keep_last, policy=policy)


def trajectories_in_box(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """Trips of every device built from the fixes inside ``box`` alone."""
    return trips_of(keep_inside(fixes(spark, folder), box))


def build_trajectories_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Trips including each device's final segment when it has two points."""
    return build_trajectories(spark, folder, keep_last=True)


def trajectory_points_flat(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """The batch job's trips inside ``box``, one row per point with its position."""
    return motion.flat_trip_points(sequence_fixes(keep_inside(fixes(spark, folder), box))).drop("segment")


def trip_speed_profile(spark: SparkSession, folder: str, max_kmh: float = 250.0) -> DataFrame:
    """Distance and speeds of every trip on the globe, and its implausible jumps."""
    return motion.trip_speed_profile(sequence_fixes(keep_on_globe(fixes(spark, folder))), max_kmh)


def device_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every UTC day each device reported in."""
    return motion.device_day_coverage(to_points(fixes(spark, folder)))


def traffic_speed_map(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reported speed per map cell and hour of day."""
    return motion.traffic_speed_map(fixes(spark, folder))


def stop_detection(spark: SparkSession, folder: str, radius_m: float = 100.0, min_time_s: int = 300,
                   policy: SplitPolicy | None = None) -> DataFrame:
    """Where and when each device stayed within ``radius_m`` for ``min_time_s`` or longer."""
    return stops.find_stops(sequence_fixes(keep_on_globe(fixes(spark, folder)), policy=policy), radius_m, min_time_s)


def simplify_trajectories(spark: SparkSession, folder: str, tolerance: float = 0.0005) -> DataFrame:
    """Trips on the globe, thinned to the points that shape them."""
    return simplify.simplify_trajectories(trips_of(keep_on_globe(fixes(spark, folder))), tolerance)


def area_visits(spark: SparkSession, folder: str, policy: SplitPolicy | None = None) -> DataFrame:
    """When each device entered and left each valid area."""
    return geofence.area_visits(to_points(fixes(spark, folder)), valid_areas(spark, folder), policy=policy)


def area_trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips lead from each area to each other, and how long they take."""
    return geofence.area_trip_flows(_sequenced(spark, folder), valid_areas(spark, folder))


def narrowed_points_outside_box(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT) -> DataFrame:
    """Trip points whose float32 position falls just outside the box their fix passed."""
    b = BoundingBox.coerce(box)
    flat = trajectory_points_flat(spark, folder, box)
    return flat.where(~b.contains("longitude", "latitude")).select(
        "id", "start_ts", "pos", "latitude", "longitude")


def trajectory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: start, end, duration, points and extent."""
    segs = _segments(spark, folder, with_points=False).where(emitted())
    return segs.select(
        "id", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_s"),
        "n_points", "min_lat", "max_lat", "min_lon", "max_lon")


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment with its span, size, last flag and whether it becomes a trip."""
    segs = _segments(spark, folder, with_points=False)
    return segs.select("id", "segment", "start_ts", "end_ts", "n_points", "is_last",
                       emitted().alias("emitted"))


def lost_last_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Final segments of two or more points, which the default rules hold back."""
    segs = _segments(spark, folder, with_points=False)
    return segs.where(F.col("is_last") & (F.col("n_points") >= 2)).select(
        "id", "start_ts", "end_ts", "n_points")


def device_trajectory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: usable fixes, segments, trips, trip points, and a lost last trip."""
    segs = _segments(spark, folder, with_points=False)
    is_trip = emitted()
    return segs.groupBy("id").agg(
        F.sum("n_points").cast("bigint").alias("n_fixes"),
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(is_trip).alias("n_trajectories"),
        F.coalesce(F.sum(F.when(is_trip, F.col("n_points"))), F.lit(0)).cast("bigint")
        .alias("n_trajectory_points"),
        F.bool_or(F.col("is_last") & (F.col("n_points") >= 2)).alias("lost_last"),
    )


def daily_trajectory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per UTC day of their first point, with points and device groups; the day is null where no calendar has it."""
    segs = _segments(spark, folder, with_points=False).where(emitted())
    return segs.groupBy(utc_day(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_trajectories"),
        F.sum("n_points").cast("bigint").alias("n_points"),
        F.count_distinct(F.struct("id")).alias("n_devices"),
    )


def trajectories_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per owning fleet; unknown, unregistered and unassigned go to null."""
    per_dev = (_segments(spark, folder, with_points=False).where(emitted())
               .groupBy("id").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("n_points").alias("n_pts")))
    reg = devices(spark, folder).select(F.col("device_id").alias("__rid"), "fleet_id")
    j = per_dev.join(reg, per_dev["id"] == reg["__rid"], "left")
    return j.groupBy("fleet_id").agg(
        F.sum("n_trips").cast("bigint").alias("n_trajectories"),
        F.sum("n_pts").cast("bigint").alias("n_points"),
        F.count_distinct("id").alias("n_devices"),
    )


def gap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many consecutive fix pairs have each whole-second gap."""
    return gap_ops.gap_counts(_sequenced(spark, folder))


def device_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per device with a gap: gap count, breaks, zero gaps, smallest and largest."""
    return gap_ops.device_gap_stats(_sequenced(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 gap per device, with the exact count."""
    return gap_ops.approx_gap_quantiles(_sequenced(spark, folder))


def gap_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, points and devices for each candidate pause threshold."""
    return gap_ops.gap_threshold_sweep(_sequenced(spark, folder))


# Quality.

def fix_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of fixes failing each basic check."""
    return quality.fix_validation_report(fixes(spark, folder))


def duplicate_fix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: rows, exact repeats and repeats of the same fix."""
    return quality.duplicate_fix_report(fixes(spark, folder))


def unregistered_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids sending fixes without a registry row, with a near-match hint."""
    return quality.unregistered_devices(fixes(spark, folder), devices(spark, folder))
