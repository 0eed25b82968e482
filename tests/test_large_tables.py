"""Steps that must not shuffle or hold more than they need when devices are large."""

from __future__ import annotations

import datetime as dt

from tripline.operators import quality, sequencing
from tripline.operators.sharing import shareable_trips
from tripline.operators.trajectories import sequence_fixes
from tripline.plans import encounters
from tripline.schemas import FIXES_SCHEMA


def fixes_of(spark, rows):
    """Fixes (device_id, time, latitude, longitude) received on one day."""
    received = dt.datetime(2026, 3, 2)
    filled = [{"device_id": i, "time": t, "latitude": y, "longitude": x, "source": "gps", "received_at": received} for i, t, y, x in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FIXES_SCHEMA.fields) for r in filled], FIXES_SCHEMA)


def test_repaired_ids_are_sent_to_the_fixes(spark):
    """A join on the id would bring all fixes of a large device into one task."""
    fixes = fixes_of(spark, [("a", 1000, 1.0, 2.0), ("A ", 1000, 1.0, 2.0), ("b", 1000, 1.0, 2.0), (None, 1000, 1.0, 2.0)])
    devices = spark.createDataFrame([("a",), ("c",)], "device_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        curated = quality.curate_fixes(fixes, devices)
        plan = curated._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.device_id or "", r.n_rows) for r in curated.collect()) == [("", 1), ("a", 2), ("b", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def not_again(*args, **kwargs):
    raise AssertionError("large groups are known already")


def test_large_devices_are_found_before_repeats_are_merged(spark, tmp_path, monkeypatch):
    """Counting the merged fixes would merge them once more for it."""
    rows = [("a", 60_000 * n, 1.0 + n, 2.0) for n in range(3)]
    fixes_of(spark, rows + rows[:1]).write.parquet(str(tmp_path / "gps_fixes.parquet"))
    spark.createDataFrame([("a",)], "device_id string").write.parquet(str(tmp_path / "devices.parquet"))
    monkeypatch.setattr(sequencing, "find_large_groups", not_again)
    found = encounters.positions_at_times(spark, str(tmp_path), policy=sequencing.SplitPolicy(rows_per_part=1)).collect()
    assert sorted(map(tuple, found)) == [("a", 60 * n, 1.0 + n, 2.0) for n in range(3)]


def test_shareable_trips_cut_the_same_devices_again(spark, monkeypatch):
    rows = [(i, t * 60_000, 1.0, 2.0) for i in "abc" for t in (0, 1, 20)]
    ordered = sequence_fixes(fixes_of(spark, rows), policy=sequencing.SplitPolicy(rows_per_part=1))
    monkeypatch.setattr(sequencing, "find_large_groups", not_again)
    shared = shareable_trips(ordered).collect()
    assert [(r.start_hour, [p.offset_s for p in r.points]) for r in shared] == [(0, [0, 60])] * 3
