"""Streaming jobs and the incremental store on small inputs built here.

The fixes and feed lines below are made up for these tests.  Every job is
stopped and restarted on the same checkpoint halfway through its input; the
final result must not depend on that.
"""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset
from tripline.functions.bbox import bbox_is_valid
from tripline.operators import bbox_filter, build_trajectories
from tripline.operators.areas import fix_area_pairs, split_areas
from tripline.schemas import FIXES_SCHEMA
from tripline.sources import feed
from tripline.streaming import jobs
from tripline.streaming.store import TrajectoryStore

BOX = "0,0,1,1"


def _fix_rows(seed, n_devices=4, n=60):
    """Fixes of a few devices with gaps around 300 s, repeats and a null id."""
    rng = random.Random(seed)
    rows = []
    for d in range(n_devices):
        t = 1_700_000_000_000 + rng.randrange(0, 50_000)
        dev = None if d == 0 else f"dev-{d}"
        for _ in range(n):
            t += rng.choice([0, 1000, 60_000, 299_000, 299_999, 300_000, 301_000, 900_000])
            lon, lat = rng.choice([0.5, 0.25, 1.5]), rng.choice([0.5, 0.75])
            rows.append((dev, t + rng.randrange(0, 999), lat, lon))
    return rows


def _batches(spark, seed=1, n_batches=4):
    """Rows in arrival batches; a fifth of them arrive in a later batch than their time says."""
    import datetime as dt
    rng = random.Random(seed)
    rows = _fix_rows(seed)
    t0 = min(r[1] for r in rows)
    t1 = max(r[1] for r in rows)
    per = (t1 - t0) // n_batches + 1
    by_batch = {b: [] for b in range(n_batches)}
    for r in rows:
        b = min(n_batches - 1, (r[1] - t0) // per)
        if rng.random() < 0.2:
            b = rng.randrange(b, n_batches)
        by_batch[b].append(r)
    received = dt.datetime(2026, 3, 2)
    out = []
    for b in range(n_batches):
        full = [(d, t, la, lo, None, None, None, None, "gps", received + dt.timedelta(days=b), None)
                for d, t, la, lo in by_batch[b]]
        out.append((b, spark.createDataFrame(full, FIXES_SCHEMA)))
    return out


def _union(dfs):
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def test_store_equals_rebuild_after_every_batch(spark, tmp_path):
    batches = _batches(spark)
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=4)
    for i, (b, df) in enumerate(batches):
        store.merge(df, b)
        so_far = _union([d for _, d in batches[: i + 1]])
        assert multiset(store.trajectories().collect()) == multiset(build_trajectories(so_far).collect())


def test_store_replay_and_resume(spark, tmp_path):
    batches = _batches(spark, seed=7)
    root = str(tmp_path / "store")
    TrajectoryStore(spark, root, buckets=4).merge_all(batches[:2])
    resumed = TrajectoryStore(spark, root, buckets=4)
    assert resumed.merged_batches() == {0, 1}
    assert resumed.merge_all(batches) == [2, 3]
    before = multiset(resumed.trajectories().collect())
    resumed.merge(batches[1][1], batches[1][0])
    resumed.merge(batches[3][1], batches[3][0])
    after = multiset(resumed.trajectories().collect())
    assert before == after
    assert after == multiset(build_trajectories(_union([d for _, d in batches])).collect())


def _deliver(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_filter_stream_restarts_exactly_once(spark, tmp_path):
    batches = _batches(spark, seed=3)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for b, df in batches[:2]:
        _deliver(spark, df, src, f"a{b}")
    jobs.filter_fixes_stream(spark, src, out, ckpt, BOX, max_files_per_trigger=1)
    for b, df in batches[2:]:
        _deliver(spark, df, src, f"a{b}")
    jobs.filter_fixes_stream(spark, src, out, ckpt, BOX, max_files_per_trigger=1)
    jobs.filter_fixes_stream(spark, src, out, ckpt, BOX)
    want = bbox_filter(_union([d for _, d in batches]), BOX)
    assert multiset(jobs.read_filtered(spark, out).collect()) == multiset(want.collect())


@pytest.mark.parametrize("step", ["_new_version", "_commit"])
def test_a_merge_that_stops_leaves_the_table_and_can_be_repeated(spark, tmp_path, monkeypatch, step):
    batches = _batches(spark, seed=8, n_batches=2)
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=2)
    store.merge(batches[0][1], 0)
    before = multiset(store.trajectories().collect())

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(store, step, stop)
        store.merge(batches[1][1], 1)
    assert multiset(store.trajectories().collect()) == before
    store.merge_all(batches)
    want = build_trajectories(_union([d for _, d in batches]))
    assert multiset(store.trajectories().collect()) == multiset(want.collect())


def test_a_merge_reads_its_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(time):
        read.add(1)
        return time
    fixes = spark.createDataFrame([_at(20_000 * 86_400 + s) for s in (0, 10, 900)], FIXES_SCHEMA)
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=2)
    store.merge(fixes.withColumn("time", F.udf(counted, "long").asNondeterministic()("time")), 0)
    assert read.value == 3
    assert times(store.trajectories()) == [[20_000 * 86_400, 20_000 * 86_400 + 10]]


def test_batches_without_usable_fixes_change_nothing(spark, tmp_path):
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=2)
    fixes = spark.createDataFrame([_at(20_000 * 86_400 + s) for s in (0, 10, 900)], FIXES_SCHEMA)
    store.merge(fixes, 0)
    for batch, none in enumerate((fixes.limit(0), fixes.withColumn("time", F.lit(None).cast("long"))), 1):
        assert store.merge(none, batch) is None
    assert store.merged_batches() == {0, 1, 2}
    assert times(store.trajectories()) == [[20_000 * 86_400, 20_000 * 86_400 + 10]]


def test_an_old_fix_rewrites_only_what_it_changes(spark, tmp_path):
    day = 86_400
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=1)
    first = [_at(20_000 * day + d * day + s) for d in range(6) for s in (0, 10)]
    store.merge(spark.createDataFrame(first, FIXES_SCHEMA), 0)
    old = set((tmp_path / "store/segments").iterdir())
    store.merge(spark.createDataFrame([_at(20 * day)], FIXES_SCHEMA), 1)  # seconds taken for milliseconds, say
    new, = {p for p in (tmp_path / "store/segments").iterdir() if p.name.startswith("version=")} - old
    assert [p.name for p in (new / "bucket=0").iterdir()] == ["start_day=20"]


def test_a_new_trip_leaves_earlier_days_as_they_are(spark, tmp_path):
    day = 86_400
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=1)
    store.merge(spark.createDataFrame([_at(20_000 * day + s) for s in (0, 10)], FIXES_SCHEMA), 0)
    old = set((tmp_path / "store/segments").iterdir())
    assert times(store.trajectories()) == []
    store.merge(spark.createDataFrame([_at(20_003 * day), _at(20 * day)], FIXES_SCHEMA), 1)
    new, = {p for p in (tmp_path / "store/segments").iterdir() if p.name.startswith("version=")} - old
    assert {p.name for p in (new / "bucket=0").iterdir()} == {"start_day=20", "start_day=20003"}
    assert times(store.trajectories()) == [[20_000 * day, 20_000 * day + 10]]


def test_many_merges_leave_a_short_manifest_and_few_folders_to_read(spark, tmp_path):
    day = 86_400
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=1)
    store.manifest.fold_after = 3
    for batch in range(5):
        store.merge(spark.createDataFrame([_at(20_000 * day + 10 * batch)], FIXES_SCHEMA), batch)
    store.merge(spark.createDataFrame([_at(20_001 * day)], FIXES_SCHEMA), 5)
    assert store.manifest.read().count() == 2 and store.manifest._parts()[1] < 3
    assert times(store.trajectories()) == [[20_000 * day + 10 * n for n in range(5)]]
    folders = {name.split("/start_day=")[0] for name in store.segments().inputFiles()}
    assert len(folders) <= 2  # of the six versions
    later = store.segments({0: 20_001}).collect()
    assert [row.start_ts for row in later] == [20_001 * day]


def test_trajectory_stream_equals_rebuild(spark, tmp_path):
    batches = _batches(spark, seed=5)
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    for b, df in batches[:2]:
        _deliver(spark, df, src, f"a{b}")
    jobs.trajectories_stream(spark, src, root, ckpt, max_files_per_trigger=1, buckets=4)
    for b, df in batches[2:]:
        _deliver(spark, df, src, f"a{b}")
    jobs.trajectories_stream(spark, src, root, ckpt, max_files_per_trigger=1, buckets=4)
    want = build_trajectories(_union([d for _, d in batches]))
    got = TrajectoryStore(spark, root).trajectories()
    assert multiset(got.collect()) == multiset(want.collect())


def times(df):
    return sorted([p["timestamp"] for p in r["points"]] for r in df.collect())


def _at(t_s, dev="d", lat=0.5, lon=0.5):
    import datetime as dt
    return (dev, t_s * 1000, lat, lon, None, None, None, None, "gps", dt.datetime(2026, 3, 2), None)


def test_final_trips_drop_late_fixes_and_never_change(spark, tmp_path):
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    allowance = 1_000_000  # ms
    first = [_at(t) for t in (0, 10, 20, 1000, 1010, 2000, 2010, 5000, 5010)]
    # 15 s fits in the first trip, but arrives after the watermark passed it.
    # 5005 s is late too, yet inside the allowance: it joins the open segment.
    second = [_at(t) for t in (15, 5005, 9000, 9010, 20000)]
    _deliver(spark, spark.createDataFrame(first, FIXES_SCHEMA), src, "a0")
    jobs.final_trajectories_stream(spark, src, root, ckpt, allowed_lateness_ms=allowance)
    store = jobs.FinalTripsStore(spark, root, allowed_lateness_ms=allowance)
    # Watermark 5010 - 1000 = 4010 s: trips ending at or before 3710 s are final.
    assert times(store.emitted()) == [[0, 10, 20], [1000, 1010], [2000, 2010]]
    _deliver(spark, spark.createDataFrame(second, FIXES_SCHEMA), src, "a1")
    jobs.final_trajectories_stream(spark, src, root, ckpt, allowed_lateness_ms=allowance)
    # Watermark 20000 - 1000 = 19000 s.
    assert times(store.emitted()) == [[0, 10, 20], [1000, 1010], [2000, 2010],
                                      [5000, 5005, 5010], [9000, 9010]]
    late = spark.read.schema(FIXES_SCHEMA).parquet(f"{root}/late").select("time").collect()
    assert [r[0] for r in late] == [15_000]


def test_area_hour_counts_stream(spark, tmp_path):
    batches = _batches(spark, seed=11)
    areas = spark.createDataFrame(
        [(1, "a", "0,0,1,1"), (2, "b", "0.4,0.4,0.6,0.8"), (3, "bad", "1,2,3")],
        "area_id bigint, name string, bbox string")
    valid, _ = split_areas(areas)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for b, df in batches[:2]:
        _deliver(spark, df, src, f"a{b}")
    jobs.area_hour_counts_stream(spark, src, valid, out, ckpt, max_files_per_trigger=1)
    for b, df in batches[2:]:
        _deliver(spark, df, src, f"a{b}")
    jobs.area_hour_counts_stream(spark, src, valid, out, ckpt, max_files_per_trigger=1)
    allf = _union([d for _, d in batches])
    pairs = fix_area_pairs(allf.where(F.col("time").isNotNull()), valid, keep=("time",))
    want = pairs.groupBy(
        "area_id", F.timestamp_millis(F.floor(F.col("time") / 3_600_000) * 3_600_000).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("n_fixes"))
    got = jobs.read_area_hour_counts(spark, out)
    assert multiset(got.collect()) == multiset(want.collect())
    assert valid.where(~bbox_is_valid("bbox")).count() == 0


FEED_FILES = {
    # Made-up vendor files: CRLF layout, longitude-first layout, quoted ids and a byte-order mark.
    "incoming/2026-03-02/v1/a.csv": ["device_id,time,latitude,longitude\r", "x1,1000,45.1,9.5\r",
                                     "\r", "x1,abc,45.1,9.5\r", "device_id,time,latitude,longitude\r",
                                     "x1,2000,45,1,9.5\r"],
    "incoming/2026-03-02/v2/b.csv": ["device_id,time,longitude,latitude,speed_kmh", "y2,1000,9.5,45.1,10",
                                     "y2,1000,9.5,45.1,10", "null,3000,9.5,NaN,1", "#####"],
    "incoming/2026-03-03/v3/c.csv": ["﻿time,device_id,latitude,longitude,heading_deg",
                                     '5000,"z3",45.2,9.6,90', '6000,"",45.2,9.6,90', "7000,null,1.,-2,0"],
}


def test_feed_stream_equals_batch_parse(spark, tmp_path):
    rows = [(f, i + 1, line) for f, lines in FEED_FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    names = list(FEED_FILES)
    _deliver(spark, lines.where(F.col("file_name") == names[0]), src, "d0")
    jobs.ingest_feed_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    _deliver(spark, lines.where(F.col("file_name") != names[0]), src, "d1")
    jobs.ingest_feed_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    parsed = feed.parse_feed_lines(lines)
    assert multiset(jobs.read_feed_fixes(spark, out).collect()) == multiset(feed.feed_fixes(parsed).collect())
    assert multiset(jobs.read_feed_quarantine(spark, out).collect()) == multiset(
        feed.feed_quarantine(parsed).collect())
    fixes = sorted((r["file_name"][-5:], r["line_no"], r["device_id"], r["time"], r["latitude"], r["longitude"])
                   for r in jobs.read_feed_fixes(spark, out).collect())
    assert fixes == [("a.csv", 2, "x1", 1000, 45.1, 9.5), ("b.csv", 2, "y2", 1000, 45.1, 9.5),
                     ("b.csv", 3, "y2", 1000, 45.1, 9.5), ("c.csv", 2, "z3", 5000, 45.2, 9.6),
                     ("c.csv", 4, "null", 7000, 1.0, -2.0)]


@pytest.mark.parametrize("seed", [21, 22])
def test_store_handles_split_devices(spark, tmp_path, seed):
    from tripline.operators.sequencing import SplitPolicy
    batches = _batches(spark, seed=seed)
    store = TrajectoryStore(spark, str(tmp_path / "store"), buckets=2,
                            policy=SplitPolicy(rows_per_part=10, part_ms=1_800_000))
    store.merge_all(batches)
    want = build_trajectories(_union([d for _, d in batches]))
    assert multiset(store.trajectories().collect()) == multiset(want.collect())


def test_latest_positions_do_not_depend_on_arrival(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_at(50, "a"), _at(20, "b"), _at(99, None), _at(99, "a", lat=91.0)]
    second = [_at(10, "a"), _at(50, "a", lon=0.7), _at(50, "a", lon=0.7), _at(30, "b")]
    for name, rows in (("a0", first), ("a1", second)):
        _deliver(spark, spark.createDataFrame(rows, FIXES_SCHEMA), src, name)
        jobs.latest_positions_stream(spark, src, out, ckpt)
    assert sorted(map(tuple, jobs.read_latest_positions(spark, out).collect())) == [("a", 50_000, 0.5, 0.7), ("b", 30_000, 0.5, 0.5)]
