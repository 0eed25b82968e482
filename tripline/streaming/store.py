"""A trajectory table kept current as fixes arrive in batches.

After every merged batch the table equals a full rebuild of trajectories
over all fixes received so far, even when late fixes lengthen, split, join
or remove trajectories that were already stored.  The work per batch is
proportional to the batch and to the recent history of the devices it
touches, not to the whole table.

Layout under ``root`` (shared storage):

- ``fixes/``: usable points, partitioned by ``bucket`` (a hash of the
  device id), ``day`` (UTC day of the fix) and ``batch``.  A batch only
  ever writes its own ``batch`` partitions, so replaying it replaces
  exactly what it wrote before.
- ``segments/``: every segment of every device (emitted or not), with its
  points, partitioned by ``version``, ``bucket`` and ``start_day``.  A merge
  writes the partitions it changes under a version of its own.
- ``cuts/batch=<id>``: per device and day of the batch's fixes, the stretch that
  was rebuilt, and the time from which segments may have changed or been closed.
- ``manifest/``: the current version of every partition.  A merge updates it
  when all else is written, so one that stops before leaves the table as it
  was.  Its size depends on the number of partitions, not on that of merges.
- ``_commits/batch=<id>``: the batches that are merged.

Readers open the folders that the manifest names and list no others, so
superseded versions cost nothing but space, until storage rules expire them.

What a merge has to rebuild: the new fixes of a device and day can only change
the segments that they fall into, reach within the gap, or lie between.  That
stretch starts at the segment that the earliest of them joins, or at that fix, and
ends with the segment that the latest one joins, or with that fix.  Stored fixes
before and after it are a full gap away, so all other segments stay as they are.
Only the days of such stretches are read and written again, so a late fix, or one
with a wrong, old time, costs no more than a new one.  Which segment is a
device's last is not stored but found by readers, as it would change with each
trip.  A marker row in each partition gives a folder to those that a merge leaves
without segments.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.fixes import to_points
from tripline.operators.segments import collect_segments
from tripline.operators.sequencing import BROADCAST_MAX_ROWS, SplitPolicy, sequence_points
from tripline.schemas import POINT_TYPE
from tripline.sources.files import join_path
from tripline.sources.workspace import ensure_checkpoint_dir
from tripline.streaming.updates import UpdateLog

DAY_MS = 86_400_000

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("start_ts", T.LongType()),
        T.StructField("end_ts", T.LongType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("points", T.ArrayType(POINT_TYPE)),
        T.StructField("marker", T.BooleanType()),
        T.StructField("version", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("start_day", T.LongType()),
    ]
)

POINT_COLUMNS = ("id", "time_ms", "timestamp", "latitude", "longitude", "lon_d", "lat_d")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class TrajectoryStore:
    """Incrementally maintained trajectories under one storage folder."""

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 300, buckets: int = 64,
                 policy: SplitPolicy | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap_seconds = gap_seconds
        self.buckets = buckets
        self.policy = policy
        self.fixes_path = join_path(self.root, "fixes")
        self.segments_path = join_path(self.root, "segments")
        self.commits_path = join_path(self.root, "_commits")
        self.cuts_path = join_path(self.root, "cuts")
        self.manifest = UpdateLog(spark, join_path(self.root, "manifest"), "bucket int, start_day bigint, version string",
                                  lambda rows: rows.groupBy("bucket", "start_day").agg(F.max("version").alias("version")))

    # Bookkeeping.

    def _exists(self, path: str) -> bool:
        fs, hpath = _fs(self.spark, path)
        return bool(fs.exists(hpath))

    def merged_batches(self) -> set[int]:
        """Ids of the batches whose merge finished."""
        if not self._exists(self.commits_path):
            return set()
        fs, hpath = _fs(self.spark, self.commits_path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
        done = [n for n in names if n.startswith("batch=") and self._exists(join_path(self.commits_path, f"{n}/_SUCCESS"))]
        return {int(n.split("=", 1)[1]) for n in done}

    def _new_version(self) -> str:
        """A version that sorts after all current ones."""
        return f"{self.manifest.next_id():012d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, batch_id: int, version: str | None = None, changed: DataFrame | None = None) -> None:
        """Make a version current for the partitions that it changed, then note that the batch is merged."""
        if changed is not None:
            # One file, which appears at once or not at all.
            self.manifest.write(changed.withColumn("version", F.lit(version)).coalesce(1), int(version.split("-")[0]))
        fs, done = _fs(self.spark, join_path(self.commits_path, f"batch={batch_id}/_SUCCESS"))
        fs.create(done, True).close()

    def _bucket(self, id_col="id"):
        return F.pmod(F.xxhash64(F.col(id_col)), F.lit(self.buckets)).cast("int")

    # Reading.

    def _stored(self, wanted: Callable[[int, int], bool], current: list[Row] | None = None) -> DataFrame:
        """The stored segments of the partitions that are wanted, told by bucket and day of start.

        ``current`` holds the rows of the manifest, if they are read already.
        """
        parts = [p for p in (self.manifest.read().collect() if current is None else current) if wanted(p.bucket, p.start_day)]
        if not parts:
            return self.spark.createDataFrame([], SEGMENT_SCHEMA).drop("marker", "version")
        folders = [join_path(self.segments_path, f"version={p.version}/bucket={p.bucket}/start_day={p.start_day}") for p in parts]
        rows = self.spark.read.schema(SEGMENT_SCHEMA).option("basePath", self.segments_path).parquet(*folders)
        return rows.where(~F.col("marker")).drop("marker", "version")

    def segments(self, since: dict[int, float] | None = None) -> DataFrame:
        """Every stored segment, or those of some buckets that start on a given day or later.

        ``is_last`` marks the one that no later fix of its device has closed.
        """
        stored = self._stored(lambda bucket, day: since is None or day >= since.get(bucket, inf))
        ensure_checkpoint_dir(self.spark)
        last = stored.groupBy(F.col("id").alias("__lid")).agg(F.max("start_ms").alias("__last")).checkpoint()
        if last.count() <= BROADCAST_MAX_ROWS:
            last = F.broadcast(last)
        return stored.join(last, stored["id"].eqNullSafe(last["__lid"])).withColumn("is_last", F.col("start_ms") == F.col("__last")).drop("__lid", "__last")

    def _points(self, days: set[tuple[int, int]], schema: T.StructType) -> DataFrame:
        """Stored points of some buckets and days."""
        folders = []
        for bucket in {bucket for bucket, _ in days}:
            fs, path = _fs(self.spark, join_path(self.fixes_path, f"bucket={bucket}"))
            found = (status.getPath().getName().removeprefix("day=") for status in fs.listStatus(path))
            folders += [f"bucket={bucket}/day={day}" for day in found if (bucket, int(day)) in days]
        return self._fixes(folders, schema)

    def _fixes(self, folders: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", self.fixes_path).parquet(*[join_path(self.fixes_path, f) for f in folders])

    def trajectories(self, min_points: int = 2, keep_last: bool = False) -> DataFrame:
        """The current trajectory table: (id, points)."""
        seg = self.segments().where(F.col("n_points") >= min_points)
        if not keep_last:
            seg = seg.where(~F.col("is_last"))
        return seg.select("id", "points")

    # Merging.

    def merge(self, fixes: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge one batch of raw fixes; rerunning the same batch changes nothing.

        Returns the batch's cut table (id, bucket, cutoff, first_ms, last_ts), or
        None when the batch held no usable fix.
        """
        new = to_points(fixes).select(*POINT_COLUMNS)
        new = (new.withColumn("bucket", self._bucket())
               .withColumn("day", F.floor(F.col("time_ms") / F.lit(DAY_MS)))
               .withColumn("batch", F.lit(int(batch_id))))
        # Gathered by partition, so that each gets few files; large ones are divided.
        # Noting the partitions on the way lets the batch be read back from them, and not from its source again.
        filled = Observation()
        (new.hint("rebalance", "bucket", "day").observe(filled, F.collect_set(F.struct("bucket", "day")).alias("parts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "day", "batch").parquet(self.fixes_path))
        parts = [(p.bucket, p.day) for p in filled.get["parts"]]
        if not parts:
            self._commit(batch_id)
            return None
        stored = self._fixes([f"bucket={bucket}/day={day}/batch={batch_id}" for bucket, day in parts], new.schema)
        current = self.manifest.read().collect()
        cut = self._write_cut(stored, {bucket for bucket, _ in parts}, batch_id, current)
        between = F.sequence(F.floor(F.col("first_ms") / F.lit(DAY_MS)), F.floor(F.col("last_ts") / F.lit(DAY_MS // 1000)))
        days = {(r[0], r[1]) for r in cut.select("bucket", F.explode(between)).distinct().collect()}

        stretches = cut.select(F.col("id").alias("__cid"), F.col("bucket").alias("__cb"), "first_ms", "last_ts")
        if stretches.count() <= BROADCAST_MAX_ROWS:
            stretches = F.broadcast(stretches)

        def within(rows: DataFrame, ms: str, ts: str, how: str) -> DataFrame:
            """Rows in the stretches to rebuild, or with ``left_anti`` all others."""
            return rows.join(stretches, rows["id"].eqNullSafe(stretches["__cid"]) & (rows["bucket"] == stretches["__cb"])
                             & (rows[ms] >= stretches["first_ms"]) & (rows[ts] <= stretches["last_ts"]), how)

        points = within(self._points(days, new.schema), "time_ms", "timestamp", "left_semi")
        rebuilt = collect_segments(sequence_points(points, ("id",), self.gap_seconds, self.policy)).select(
            "id", "start_ms", "start_ts", "end_ts", "n_points", "points", self._bucket().alias("bucket"),
            F.floor(F.col("start_ms") / F.lit(DAY_MS)).alias("start_day"))
        version = self._new_version()
        changed = self.spark.createDataFrame(sorted(days), "bucket int, start_day bigint")
        markers = changed.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rebuilt.schema.fields if f.name not in changed.columns],
                                 *changed.columns, F.lit(True).alias("marker"))
        kept = within(self._stored(lambda bucket, day: (bucket, day) in days, current), "start_ms", "start_ts", "left_anti")
        replacement = kept.unionByName(rebuilt).withColumn("marker", F.lit(False)).unionByName(markers)
        (replacement.withColumn("version", F.lit(version)).repartition("bucket", "start_day")
         .write.mode("append").partitionBy("version", "bucket", "start_day").parquet(self.segments_path))
        self._commit(batch_id, version, changed)
        return cut

    def _write_cut(self, new: DataFrame, touched: set[int], batch_id: int, current: list[Row]) -> DataFrame:
        """Find and store the stretches that new points, in the touched buckets, can change."""
        arrived = new.groupBy("id", "bucket", "day").agg(
            F.min("time_ms").alias("m"), F.min("timestamp").alias("m_ts"), F.max("timestamp").alias("top_ts")).persist()
        old = self._stored(lambda bucket, _: bucket in touched, current).select(
            F.col("id").alias("__sid"), F.col("bucket").alias("__sb"), "start_ms", "start_ts", "end_ts")
        earlier, reached = F.col("start_ms") < F.col("m"), F.col("start_ts") - F.col("top_ts") < self.gap_seconds
        near = (arrived.join(old, arrived["id"].eqNullSafe(old["__sid"]) & (arrived["bucket"] == old["__sb"]), "left")
                .groupBy(*arrived.columns).agg(F.max(F.when(earlier, F.col("start_ms"))).alias("before_ms"),
                                               F.max(F.when(earlier, F.col("end_ts"))).alias("before_ts"),
                                               F.max(F.when(reached, F.col("end_ts"))).alias("reached_ts")))
        joins = F.col("m_ts") - F.col("before_ts") < self.gap_seconds
        # Keep the cut of this batch: it is read several times when merging, and later
        # steps see which segments can have changed.
        cut_path = join_path(self.cuts_path, f"batch={batch_id}")
        cut = near.select("id", "bucket", F.coalesce("before_ms", "m").alias("cutoff"), F.when(joins, F.col("before_ms")).otherwise(F.col("m")).alias("first_ms"),
                          F.greatest("top_ts", "reached_ts").alias("last_ts"))
        cut.write.mode("overwrite").parquet(cut_path)
        arrived.unpersist()
        return self.spark.read.schema(cut.schema).parquet(cut_path)

    def rebuilt_segments(self, cut: DataFrame) -> DataFrame:
        """Stored segments of the region a merge rebuilt (from each cutoff on)."""
        seg = self.segments()
        c = cut.select(F.col("id").alias("__cid"), F.col("bucket").alias("__cb"), "cutoff")
        on = seg["id"].eqNullSafe(c["__cid"]) & (seg["bucket"] == c["__cb"]) & (seg["start_ms"] >= c["cutoff"])
        return seg.join(c, on, "left_semi")

    def merge_all(self, batches) -> list[int]:
        """Merge ``(batch_id, fixes)`` pairs in order, skipping finished batches."""
        done = self.merged_batches()
        merged = []
        for batch_id, fixes in batches:
            if batch_id in done:
                continue
            self.merge(fixes, batch_id)
            merged.append(batch_id)
        return merged
