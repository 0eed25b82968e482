"""Times in wrong units, and line breaks in CSV values; all rows are made up for these tests."""

import datetime as dt

import pytest

from tripline.operators.areas import split_areas
from tripline.plans import fleet
from tripline.schemas import FIXES_SCHEMA
from tripline.sources.files import has_quoted_breaks, scan_csv
from tripline.streaming import jobs

SECONDS = 1_772_500_000
DAY, HOUR = dt.date(2026, 3, 3), dt.datetime(2026, 3, 3, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Fixes with times in milliseconds, nanoseconds and at both ends of 64 bits."""
    times = [SECONDS * 1000, SECONDS * 1000 + 1000, SECONDS * 10**9, SECONDS * 10**9 + 10**6, 2**63 - 1, -2**63]
    rows = [("d", t, 0.5, 0.5, None, None, None, None, "gps", dt.datetime(2026, 3, 3), None) for t in times]
    spark.createDataFrame(rows, FIXES_SCHEMA).write.parquet(str(tmp_path / "gps_fixes.parquet"))
    return str(tmp_path)


def test_days_that_no_calendar_has_are_null(spark, tables):
    days = fleet.device_day_coverage(spark, tables)
    assert sorted((str(r.day), r.n_fixes) for r in days.collect()) == [(str(DAY), 2), ("None", 4)]
    trips = fleet.daily_trajectory_counts(spark, tables)
    assert [(r.day, r.n_points) for r in trips.collect()] == [(DAY, 2)]


def test_stream_survives_any_time(spark, tables, tmp_path):
    valid, _ = split_areas(spark.createDataFrame([(1, "0,0,1,1")], "area_id long, bbox string"))
    out = str(tmp_path / "counts")
    jobs.area_hour_counts_stream(spark, f"{tables}/gps_fixes.parquet", valid, out, str(tmp_path / "progress"))
    counts = {str(r.window_start): r.n_fixes for r in jobs.read_area_hour_counts(spark, out).collect()}
    assert counts == {str(HOUR): 2, "None": 4}


@pytest.mark.parametrize("note", ["one line", "two\nlines", 'a "quoted" word', '"\n"', "a\r\nb"])
def test_values_read_exactly_and_plain_files_are_split(spark, tmp_path, note):
    path = str(tmp_path / "csv")
    rows = [(str(i), i, note if i == 700 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "device_id string, time long, diag string").coalesce(1)
    df.write.options(header=True, escape='"').csv(path)
    broken = "\n" in note
    assert has_quoted_breaks(spark, path) == broken
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = scan_csv(spark, path, df.schema)
        assert (read.rdd.getNumPartitions() == 1) == broken
        assert sorted(map(tuple, read.collect()), key=lambda r: r[1]) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
