"""Physical plan shape: pushed-down box bounds, pruned columns, one shuffle, no Python UDF."""

import io
from contextlib import redirect_stdout

from tripline.operators import bbox_filter, build_trajectories
from tripline.operators.sequencing import SplitPolicy, sequence_points
from tripline.plans import fleet


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_box_bounds_reach_the_scan(spark, sf001):
    plan = _plan(bbox_filter(fleet.fixes(spark, sf001), "9.19,41.9,12.5,45.46"))
    assert "GreaterThanOrEqual(longitude,9.19)" in plan
    assert "LessThanOrEqual(latitude,45.46)" in plan
    assert "Exchange" not in plan


def test_trajectories_read_four_columns_and_shuffle_once(spark, sf001):
    plan = _plan(fleet.build_trajectories(spark, sf001))
    assert "ReadSchema: struct<device_id:string,time:bigint,latitude:double,longitude:double>" in plan
    exchanges = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Exchange")]
    assert len(exchanges) == 1, exchanges
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trips_per_area_shuffle_each_position_once(spark, sf001):
    plan = fleet.trajectories_per_area(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange hashpartitioning", 1)[1]
    assert "lon_d" in below and "as float" in plan and "as float" not in below


def test_split_devices_shuffle_ordinary_rows_once(spark, sf001):
    policy = SplitPolicy(rows_per_part=1000, part_ms=3_600_000)
    trips = build_trajectories(fleet.fixes(spark, sf001), policy=policy)
    plan = _plan(trips)
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    # One parquet scan feeds ordinary devices; hot devices are read from their checkpoint.
    assert len(scans) == 1, scans
    assert "EvalPython" not in plan and "PythonUDF" not in plan
