"""Splitting, box and pipeline rules on small inputs built here.

The inputs are made up for these tests: one or two devices at fixed
positions, with times chosen to sit on each rule's edge.
"""

import math

import pytest
from pyspark.sql import functions as F

from tripline.functions.bbox import BoundingBox, bbox_bounds, bbox_is_valid, is_valid_box_text
from tripline.functions.points import epoch_seconds
from tripline.operators import bbox_filter, build_trajectories
from tripline.operators.sequencing import SplitPolicy

FIX_SCHEMA = "device_id string, time bigint, latitude double, longitude double"

SPLIT_CASES = {
    "gap_299": ([0, 299000, 900000], [[0, 299]], [[0, 299]]),
    "gap_300": ([0, 1000, 301000, 302000], [[0, 1]], [[0, 1], [301, 302]]),
    "truncate_first": ([0, 999, 300000, 301000], [[0, 0]], [[0, 0], [300, 301]]),
    "long_trip": ([0, 200000, 400000, 600000, 1000000], [[0, 200, 400, 600]], [[0, 200, 400, 600]]),
    "negative_time": ([-1500, -999, 999, 400000], [[-1, 0, 0]], [[-1, 0, 0]]),
    "singletons": ([0, 400000, 401000, 800000], [[400, 401]], [[400, 401]]),
    "duplicates": ([5000, 5000, 900000], [[5, 5]], [[5, 5]]),
    "one_fix": ([0], [], []),
    "no_break": ([0, 1000, 2000], [], [[0, 1, 2]]),
    "lone_last_fix": ([0, 1000, 400000, 401000, 800000], [[0, 1], [400, 401]], [[0, 1], [400, 401]]),
    "unsorted": ([351000, 1000, 350000, 0], [[0, 1]], [[0, 1], [350, 351]]),
}


def _fixes(spark, times, device="d"):
    return spark.createDataFrame([(device, t, 0.0, 0.0) for t in times], FIX_SCHEMA)


def _trip_times(df):
    return sorted([p["timestamp"] for p in r["points"]] for r in df.collect())


@pytest.mark.parametrize("case", sorted(SPLIT_CASES))
@pytest.mark.parametrize("split", [False, True], ids=["whole", "time-parts"])
def test_split_cases(spark, case, split):
    times, default, keep_last = SPLIT_CASES[case]
    # Splitting every device into 100-second parts must not change any result.
    policy = SplitPolicy(rows_per_part=0, part_ms=100_000) if split else None
    fixes = _fixes(spark, times)
    assert _trip_times(build_trajectories(fixes, policy=policy)) == default
    assert _trip_times(build_trajectories(fixes, keep_last=True, policy=policy)) == keep_last


def test_two_devices_two_bursts(spark):
    times = [0, 1000, 2000, 3000, 350000, 351000, 352000, 353000]
    rows = [(d, t, 0.0, 0.0) for d in ("device_1", "device_2") for t in times]
    fixes = spark.createDataFrame(rows, FIX_SCHEMA)
    kept = bbox_filter(fixes, "-180,-90,180,90")
    assert kept.count() == 16
    trips = build_trajectories(kept)
    assert sorted((r["id"], [p["timestamp"] for p in r["points"]]) for r in trips.collect()) == [
        ("device_1", [0, 1, 2, 3]), ("device_2", [0, 1, 2, 3])]
    assert build_trajectories(kept, keep_last=True).count() == 4


def test_point_record_layout(spark):
    trips = build_trajectories(_fixes(spark, [0, 1000, 400000]))
    assert trips.schema.simpleString() == (
        "struct<id:string,points:array<struct<id:string,latitude:float,longitude:float,timestamp:bigint>>>")


BOX_CASES = [
    ("10,40,20,50", [(15, 45), (10, 40), (20, 50)], True),
    ("10,40,20,50", [(45, 15), (20.0000001, 45), (math.nan, 45), (None, 45)], False),
    ("10,40,10,40", [(10, 40)], True),
    ("170,-10,-170,10", [(175, 0), (-175, 0), (0, 0)], False),
    ("-180,-90,180,90", [(181, 0), (0, -91)], False),
]


@pytest.mark.parametrize("box,points,kept", BOX_CASES)
def test_box_containment(spark, box, points, kept):
    df = spark.createDataFrame([(float(x) if x is not None else None, float(y)) for x, y in points],
                               "longitude double, latitude double")
    flags = [r[0] for r in df.select(BoundingBox.coerce(box).contains("longitude", "latitude")).collect()]
    assert flags == [kept] * len(points)
    assert bbox_filter(df, box).count() == (len(points) if kept else 0)


VALID_TEXTS = ["-180,-90,180,90", "1.,2.,3.,4.", "007,0,8,1", "10,10,0,0", "-999,0,999,0"]
INVALID_TEXTS = ["1, 2,3,4", "+1,2,3,4", ".5,2,3,4", "1e1,2,3,4", "1,2,3", "1,2,3,4,5", "1,2,3,4,",
                 "NaN,0,1,1", "", None, "1,2,3,4\n"]


def test_box_text_rules(spark):
    texts = VALID_TEXTS + INVALID_TEXTS
    df = spark.createDataFrame([(t,) for t in texts], "bbox string")
    got = [r[0] for r in df.select(bbox_is_valid("bbox")).collect()]
    assert got == [True] * len(VALID_TEXTS) + [False] * len(INVALID_TEXTS)
    assert [is_valid_box_text(t) for t in texts] == got
    bounds = df.select(bbox_bounds("bbox", strict=False).alias("b")).collect()
    assert tuple(bounds[1]["b"]) == (1.0, 2.0, 3.0, 4.0)
    assert all(r["b"] is None for r in bounds[len(VALID_TEXTS):])


def test_strict_box_parsing_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1,2,3",)], "bbox string")
    with pytest.raises(Exception):
        df.select(bbox_bounds("bbox", strict=True)).collect()


def test_epoch_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-1500,), (-999,), (999,), (1999,), (None,)], "t bigint")
    assert [r[0] for r in df.select(epoch_seconds("t")).collect()] == [-1, 0, 0, 1, None]


def test_filter_before_split(spark):
    # A fix outside the box cannot close a segment, and leaving the box splits only on time.
    rows = [("d", 0, 0.0, 0.0), ("d", 100000, 0.0, 50.0), ("d", 200000, 0.0, 0.0), ("d", 900000, 0.0, 0.0)]
    kept = bbox_filter(spark.createDataFrame(rows, FIX_SCHEMA), "-1,-1,1,1")
    assert _trip_times(build_trajectories(kept)) == [[0, 200]]
    rows = [("d", 0, 0.0, 0.0), ("d", 1000, 0.0, 0.0), ("d", 900000, 0.0, 50.0)]
    kept = bbox_filter(spark.createDataFrame(rows, FIX_SCHEMA), "-1,-1,1,1")
    assert _trip_times(build_trajectories(kept)) == []


def test_narrowing_after_filter(spark):
    rows = [("d", 0, 41.55, 10.0), ("d", 1000, 41.55, 10.0), ("d", 400000, 41.55, 10.0)]
    kept = bbox_filter(spark.createDataFrame(rows, FIX_SCHEMA), "9,41.55,11,42")
    assert kept.count() == 3
    pts = build_trajectories(kept).select(F.explode("points").alias("p")).select("p.latitude").collect()
    assert [r[0] for r in pts] == [pytest.approx(41.549999, abs=1e-6)] * 2
    assert all(r[0] < 41.55 for r in pts)


def test_unusable_fixes_never_reach_points(spark):
    rows = [("d", 0, 0.0, 0.0), ("d", None, 0.0, 0.0), ("d", 1000, None, 0.0), ("d", 2000, 0.0, math.nan),
            ("d", 400000, 0.0, 0.0), (None, 0, 0.0, 0.0), (None, 1000, 0.0, 0.0), (None, 400000, 0.0, 0.0)]
    trips = build_trajectories(spark.createDataFrame(rows, FIX_SCHEMA))
    got = sorted((r["id"] or "", [p["timestamp"] for p in r["points"]]) for r in trips.collect())
    assert got == [("", [0, 1])]


def test_integer_inputs_are_cast(spark):
    df = spark.createDataFrame([(7, 0, 1, 2), (7, 1000, 1, 2), (7, 400000, 1, 2)],
                               "device_id int, time int, latitude int, longitude int")
    trips = build_trajectories(df)
    assert [r["id"] for r in trips.collect()] == ["7"]
