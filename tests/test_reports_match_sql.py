"""Every fleet report equals its brute-force DuckDB statement, on regular and odd tables."""

import pytest

from tests.helpers import assert_same, duck
from tripline.operators.fixes import bbox_filter, wgs84_filter
from tripline.operators.quality import curate_fixes
from tripline.operators.sequencing import SplitPolicy
from tripline.plans import fleet, staged
from tripline.plans import fleet_sql as q

CASES = [
    ("bbox_contains", q.BBOX_CONTAINS),
    ("bbox_filter", q.BBOX_FILTER),
    ("wgs84_filter", q.WGS84_FILTER),
    ("project_fixes", q.PROJECT_FIXES),
    ("points", q.TO_POINTS),
    ("epoch_seconds_of_fixes", q.EPOCH_SECONDS),
    ("narrowed_coords", q.NARROW_COORDS),
    ("validate_bboxes", q.VALIDATE_BBOXES),
    ("parsed_or_null_bboxes", q.PARSE_BBOXES),
    ("area_box_quarantine", q.AREA_BOX_QUARANTINE),
    ("fix_area_pairs", q.FIX_AREA_PAIRS),
    ("area_fix_counts", q.AREA_FIX_COUNTS),
    ("order_by_time", q.ORDER_BY_TIME),
    ("time_gaps", q.TIME_GAPS),
    ("split_on_gaps", q.SPLIT_ON_GAPS),
    ("group_by_device", q.GROUP_BY_DEVICE),
    ("collect_segments", q.COLLECT_SEGMENTS),
    ("drop_short_segments", q.DROP_SHORT_SEGMENTS),
    ("drop_last_segment", q.DROP_LAST_SEGMENT),
    ("build_trajectories", q.BUILD_TRAJECTORIES),
    ("build_trajectories_keep_last", q.BUILD_TRAJECTORIES_KEEP_LAST),
    ("trajectories_in_box", q.TRAJECTORIES_IN_BOX),
    ("trajectory_points_flat", q.TRAJECTORY_POINTS_FLAT),
    ("narrowed_points_outside_box", q.NARROWED_POINTS_OUTSIDE_BOX),
    ("trajectory_summary", q.TRAJECTORY_SUMMARY),
    ("segment_summary", q.SEGMENT_SUMMARY),
    ("lost_last_segments", q.LOST_LAST_SEGMENTS),
    ("device_trajectory_counts", q.DEVICE_TRAJECTORY_COUNTS),
    ("daily_trajectory_counts", q.DAILY_TRAJECTORY_COUNTS),
    ("trajectories_by_fleet", q.TRAJECTORIES_BY_FLEET),
    ("gap_counts", q.GAP_COUNTS),
    ("device_gap_stats", q.DEVICE_GAP_STATS),
    ("gap_threshold_sweep", q.GAP_THRESHOLD_SWEEP),
    ("trajectories_per_area", q.TRAJECTORIES_PER_AREA),
    ("area_trajectory_counts", q.AREA_TRAJECTORY_COUNTS),
    ("device_day_coverage", q.DEVICE_DAY_COVERAGE),
    ("area_visits", q.AREA_VISITS),
    ("area_trip_flows", q.AREA_TRIP_FLOWS),
    ("trip_speed_profile", q.TRIP_SPEED_PROFILE),
    ("traffic_speed_map", q.TRAFFIC_SPEED_MAP),
    ("fix_validation_report", q.FIX_VALIDATION_REPORT),
    ("duplicate_fix_report", q.DUPLICATE_FIX_REPORT),
    ("unregistered_device_counts", q.UNREGISTERED_DEVICE_COUNTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(getattr(fleet, name)(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_devices_give_the_same_trips(spark, data_root, tables):
    # Force every device with more than 40 points into 10-minute parts.
    folder = f"{data_root}/{tables}"
    policy = SplitPolicy(rows_per_part=40, part_ms=600_000)
    got = fleet.build_trajectories(spark, folder, policy=policy)
    assert_same(got, duck(folder), q.BUILD_TRAJECTORIES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_devices_visit_the_same_areas(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(fleet.area_visits(spark, folder, SplitPolicy(rows_per_part=40, part_ms=60_000)), duck(folder), q.AREA_VISITS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_curated_fixes_match_sql_and_stay_as_they_are(spark, data_root, tmp_path, tables):
    folder = f"{data_root}/{tables}"
    curated = staged.curate_fixes(spark, folder, str(tmp_path))
    assert_same(curated, duck(folder), q.CURATE_FIXES)
    again = curate_fixes(curated, fleet.devices(spark, folder))
    assert again.drop("n_rows").exceptAll(curated.drop("n_rows")).count() == 0 and again.count() == curated.count()
