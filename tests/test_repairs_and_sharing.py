"""Repaired fixes and shareable trips against plain SQL, and on rows made up for these tests."""

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from tripline.operators.quality import repair_fixes
from tripline.operators.segments import trip_points
from tripline.operators.sequencing import SplitPolicy
from tripline.operators.sharing import shareable_trips
from tripline.operators.trajectories import sequence_fixes
from tripline.plans import encounters_sql as q, fleet, staged

RECEIVED = dt.datetime(2026, 3, 2)
MS = 1_772_409_600_000


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("repair_fixes", q.REPAIR_FIXES), ("shareable_trips", q.SHAREABLE_TRIPS)])
def test_job_matches_sql(spark, data_root, tmp_path, name, sql, tables):
    folder = f"{data_root}/{tables}"
    assert_same(getattr(staged, name)(spark, folder, out=str(tmp_path)), duck(folder), sql)


def test_any_time_and_position(spark):
    nan = float("nan")
    rows = [("a", MS, 45.0, 9.0), ("A ", MS // 1000, 45.1, 9.1), ("a", MS * 1000 + 7, 9.0, 45.0), ("a", MS * 10**6, 45.0, nan), ("a", 2**63 - 1, None, 9.0),
            ("a", -2**63, 45.0, 9.0), ("a", None, 120.0, 9.0), ("a", MS + 365 * 86_400_000, 45.0, 9.0), (None, 5, 9.0, 45.0)]
    df = spark.createDataFrame([(*r, RECEIVED, "x") for r in rows], "device_id string, time long, latitude double, longitude double, received_at timestamp, __note string")
    got = repair_fixes(df.coalesce(1))
    assert got.columns == [*df.columns, "time_repaired", "axes_swapped"]
    got = got.collect()
    assert [r.time for r in got] == [MS, MS, MS, MS, 2**63 - 1, -2**63, None, MS + 365 * 86_400_000, 5]
    assert [r.time_repaired for r in got] == [False, True, True, True, False, False, False, False, False]
    assert [r.axes_swapped for r in got] == [False, False, True, False, False, False, False, False, False]
    assert repair_fixes(df.limit(0)).count() == 0


def test_split_devices_share_the_same(spark, data_root):
    folder, policy = f"{data_root}/odd", SplitPolicy(rows_per_part=40, part_ms=60_000)
    ordered = sequence_fixes(fleet.wgs84_filter(spark, folder), policy=policy)
    assert trip_points(ordered).where("split").count()
    assert_same(shareable_trips(ordered, policy=policy), duck(folder), q.SHAREABLE_TRIPS)
