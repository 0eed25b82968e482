"""Structured Streaming jobs over arriving fixes and vendor feed files.

Every job reads a folder of Parquet files as a stream (new files are new
input), keeps its progress in a checkpoint folder and writes to sinks that
make a replayed micro-batch harmless, so a job stopped at any point and
started again with the same checkpoint ends with the same result, with
nothing lost or written twice:

- the file sink of :func:`filter_fixes_stream` commits each batch in its own
  metadata log, and readers see committed files only;
- the ``foreachBatch`` sinks write each batch into its own ``batch=<id>``
  folder in overwrite mode, so a replay replaces what the batch wrote.

The jobs run with ``trigger(availableNow=True)`` by default: they process
everything that has arrived, in bounded micro-batches, then stop; a caller
that wants a long-running job passes ``processing_time`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.bbox import BoundingBox
from tripline.functions.points import utc_hour
from tripline.operators.areas import fix_area_pairs
from tripline.operators.fixes import bbox_filter, split_invalid_fixes
from tripline.schemas import (
    DEFAULT_BOX_TEXT,
    FIXES_SCHEMA,
    POINT_TYPE,
)
from tripline.sources import feed
from tripline.sources.files import join_path
from tripline.streaming.store import TrajectoryStore
from tripline.streaming.updates import UpdateLog

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HOUR_MS = 3_600_000


def _read_stream(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None) -> DataFrame:
    # Receivers often drop files into dated subfolders; take files at any depth.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, processing_time: str | None, timeout_s: float | None = None):
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time is None:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


def _batch_folder(base: str, batch_id: int) -> str:
    return join_path(base, f"batch={int(batch_id)}")


# Box filter.

def filter_fixes_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        box: str | BoundingBox = DEFAULT_BOX_TEXT, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None):
    """Append the arriving fixes inside ``box`` to ``out``, all columns kept.

    A stateless filter: late rows are kept like any other, because the box
    test looks at no time.  Returns the streaming query (already finished
    for the default trigger).
    """
    box = BoundingBox.coerce(box)
    fixes = _read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger)
    writer = (bbox_filter(fixes, box).writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, processing_time)


def read_filtered(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """The committed rows of a box-filter sink."""
    return spark.read.format(fmt).schema(FIXES_SCHEMA).load(out)


# Vendor feed ingestion.

def ingest_feed_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       processing_time: str | None = None):
    """Parse arriving feed lines into typed fixes and a quarantine.

    Files must arrive whole (a file's lines together in one input file), as
    a receiver writes them; each line then lands in exactly one of the two
    partitions of its batch in ``out``.
    """
    def write_batch(lines: DataFrame, batch_id: int) -> None:
        feed.write_feed(feed.parse_feed_lines(lines), _batch_folder(out, batch_id))

    lines = _read_stream(spark, source, FEED_LINES_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, processing_time)


def read_feed_fixes(spark: SparkSession, out: str) -> DataFrame:
    """Typed fixes ingested so far."""
    return feed.read_feed(spark, out, valid=True)


def read_feed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined feed lines ingested so far."""
    return feed.read_feed(spark, out, valid=False)


# Trips.

def trajectories_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                        gap_seconds: int = 300, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None, buckets: int = 64):
    """Keep a trajectory table current as fixes arrive.

    Each micro-batch is merged into a :class:`TrajectoryStore`, which
    re-splits only the recent history of the devices in the batch.  Late
    fixes may lengthen, split, join or retract stored trips; read the
    current trips with ``TrajectoryStore(spark, store_root).trajectories()``.
    """
    store = TrajectoryStore(spark, store_root, gap_seconds=gap_seconds, buckets=buckets)
    fixes = _read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger)
    writer = fixes.writeStream.foreachBatch(lambda df, bid: store.merge(df, bid)) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, processing_time)


class FinalTripsStore(TrajectoryStore):
    """A trajectory store that drops fixes beyond a lateness allowance and
    appends trips to ``emitted/`` once no accepted fix can change them.

    The watermark after a batch is the largest fix time seen so far minus
    ``allowed_lateness_ms``.  A fix stamped later than it was received counts
    as of its receipt, so a wrong clock does not make all others late.  A fix older than the watermark of the batches
    before it is dropped (and kept under ``late/`` for inspection).  A
    segment is final when a later fix closes it and the watermark is at
    least ``gap_seconds`` past its last point: every fix still accepted lies
    at least that far after it, so none can join the segment.  Each final
    trip is emitted exactly once, by the batch in which it becomes final.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_lateness_ms: int = HOUR_MS,
                 gap_seconds: int = 300, min_points: int = 2, buckets: int = 64):
        super().__init__(spark, root, gap_seconds=gap_seconds, buckets=buckets)
        self.allowed_lateness_ms = int(allowed_lateness_ms)
        self.min_points = int(min_points)
        self.watermarks_path = join_path(self.root, "watermarks")
        self.emitted_path = join_path(self.root, "emitted")
        self.late_path = join_path(self.root, "late")

    def watermark_before(self, batch_id: int) -> int | None:
        """The watermark left by the last merged batch before ``batch_id``."""
        if not self._exists(self.watermarks_path):
            return None
        wm = (self.spark.read.schema("watermark_ms bigint, batch bigint").parquet(self.watermarks_path)
              .where(F.col("batch") < int(batch_id)))
        row = wm.orderBy(F.col("batch").desc()).select("watermark_ms").first()
        return None if row is None else row[0]

    def _final(self, watermark_ms) -> F.Column:
        closed = ~F.col("is_last") & (F.col("n_points") >= F.lit(self.min_points))
        if watermark_ms is None:
            return F.lit(False)
        # A bare range on end_ts, so that row groups can be skipped at the scan.
        return closed & (F.col("end_ts") <= F.lit(int(watermark_ms) // 1000 - self.gap_seconds))

    def merge_with_lateness(self, fixes: DataFrame, batch_id: int) -> None:
        spark = self.spark
        before = self.watermark_before(batch_id)
        t = F.col("time").cast("bigint")
        if before is None:
            accepted, late = fixes, fixes.limit(0)
        else:
            accepted = fixes.where(t.isNull() | (t >= F.lit(before)))
            late = fixes.where(t < F.lit(before))
        late.write.mode("overwrite").parquet(_batch_folder(self.late_path, batch_id))
        accepted = accepted.persist()
        try:
            top = accepted.agg(F.max(F.when(t.isNotNull(), F.least(t, F.unix_millis("received_at"))))).first()[0]
            cut = self.merge(accepted, batch_id)
        finally:
            accepted.unpersist()
        candidates = [before] if before is not None else []
        if top is not None:
            candidates.append(int(top) - self.allowed_lateness_ms)
        after = max(candidates) if candidates else None

        seg = self.segments()
        # Segments outside the rebuilt region did not change; they become
        # final now only if the watermark passed them in this batch.
        newly_aged = self._final(after)
        if before is not None:
            newly_aged = newly_aged & ~self._final(before)
        if cut is None:
            fresh = seg.where(newly_aged)
        else:
            c = cut.select(F.col("id").alias("__cid"), F.col("bucket").alias("__cb"), "cutoff")
            in_region = seg["id"].eqNullSafe(c["__cid"]) & (seg["bucket"] == c["__cb"]) \
                & (seg["start_ms"] >= c["cutoff"])
            outside = seg.join(c, in_region, "left_anti").where(newly_aged)
            # Rebuilt segments that are final now, minus those already emitted.
            rebuilt = seg.join(c, in_region, "left_semi").where(self._final(after))
            done = self.emitted(before_batch=batch_id).select(
                F.col("id").alias("__eid"), F.col("start_ms").alias("__es"))
            rebuilt = rebuilt.join(done, rebuilt["id"].eqNullSafe(done["__eid"])
                                   & (rebuilt["start_ms"] == done["__es"]), "left_anti")
            fresh = outside.unionByName(rebuilt)
        (fresh.select("id", "start_ms", "start_ts", "end_ts", "n_points", "points")
         .write.mode("overwrite").parquet(_batch_folder(self.emitted_path, batch_id)))
        (spark.createDataFrame([(after,)], "watermark_ms bigint")
         .write.mode("overwrite").parquet(_batch_folder(self.watermarks_path, batch_id)))

    def emitted(self, before_batch: int | None = None) -> DataFrame:
        """Trips emitted so far: id, start_ms, start_ts, end_ts, n_points, points."""
        schema = T.StructType([
            T.StructField("id", T.StringType()), T.StructField("start_ms", T.LongType()),
            T.StructField("start_ts", T.LongType()), T.StructField("end_ts", T.LongType()),
            T.StructField("n_points", T.LongType()),
            T.StructField("points", T.ArrayType(POINT_TYPE)),
            T.StructField("batch", T.LongType()),
        ])
        if not self._exists(self.emitted_path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.emitted_path)
        if before_batch is not None:
            df = df.where(F.col("batch") < int(before_batch))
        return df


def final_trajectories_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                              allowed_lateness_ms: int = HOUR_MS, gap_seconds: int = 300,
                              max_files_per_trigger: int | None = None,
                              processing_time: str | None = None, buckets: int = 64):
    """Trips with a bounded lateness allowance: emitted once, never revised.

    See :class:`FinalTripsStore`; read the result with
    ``FinalTripsStore(spark, store_root).emitted()``.
    """
    store = FinalTripsStore(spark, store_root, allowed_lateness_ms, gap_seconds, buckets=buckets)
    fixes = _read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger)
    writer = fixes.writeStream.foreachBatch(lambda df, bid: store.merge_with_lateness(df, bid)) \
        .option("checkpointLocation", checkpoint)
    return _run(writer, processing_time)


# Latest positions.

def _latest(spark: SparkSession, out: str) -> UpdateLog:
    return UpdateLog(spark, out, "device_id string, time bigint, longitude double, latitude double", lambda rows: rows.groupBy("device_id").agg(
        F.max(F.struct("time", "longitude", "latitude")).alias("fix")).select("device_id", "fix.*"))


def latest_positions_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Keep the last known fix of every device, in time order, whatever order fixes arrive in.

    The state is one row per device.  Each micro-batch writes the devices
    whose rows it touched; :func:`read_latest_positions` takes the last of
    each.  Unusable fixes and those without a device id are left out.
    """
    clean, _ = split_invalid_fixes(_read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger))
    latest = clean.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max(F.struct("time", "longitude", "latitude")).alias("fix")).select("device_id", "fix.*")

    writer = latest.writeStream.outputMode("update").foreachBatch(_latest(spark, out).write)
    return _run(writer.option("checkpointLocation", checkpoint), processing_time)


def read_latest_positions(spark: SparkSession, out: str) -> DataFrame:
    """One row per device: device_id, time, latitude and longitude of its last fix."""
    return _latest(spark, out).read().select("device_id", "time", "latitude", "longitude")


# Counts per area and hour.

def _area_hours(spark: SparkSession, out: str) -> UpdateLog:
    # Counts only grow, so the newest one is the largest.
    return UpdateLog(spark, out, "area_id bigint, window_start timestamp, n_fixes bigint",
                     lambda rows: rows.groupBy("area_id", "window_start").agg(F.max("n_fixes").alias("n_fixes")))


def area_hour_counts_stream(spark: SparkSession, source: str, valid_areas: DataFrame, out: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None):
    """Fix counts per (area, UTC hour of the fix time), updated as fixes arrive.

    A stateful streaming aggregation in update mode: each micro-batch emits
    the (area, hour) counts it changed, written to ``<out>/batch=<id>``;
    :func:`read_area_hour_counts` takes the newest count of every key.  No
    lateness limit applies, so every fix is counted whenever it arrives.
    Times that no calendar has share a null hour.
    """
    fixes = _read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger)
    timed = fixes.where(F.col("time").isNotNull()).withColumn("window_start", utc_hour(F.col("time")))
    pairs = fix_area_pairs(timed, valid_areas, keep=("window_start",))
    counts = pairs.groupBy("area_id", "window_start").agg(F.count(F.lit(1)).alias("n_fixes"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(_area_hours(spark, out).write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, processing_time)


def read_area_hour_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count of every (area, hour): the newest update of each key."""
    return _area_hours(spark, out).read()
