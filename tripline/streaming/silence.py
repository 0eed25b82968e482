"""Devices that stopped reporting, found while fixes stream in.

Time is cut into windows as long as the shortest silence to report.  Two signs
of life in one window are never that far apart, so of each device and window
only the first and last sign matter, and silences lie between windows.  These
firsts and lasts don't depend on the order of arrival, on repeated rows or on
where the stream was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.schemas import FIXES_SCHEMA
from tripline.streaming.jobs import _read_stream, _run
from tripline.streaming.updates import UpdateLog

SIGNS = "device_id string, window_start timestamp, first_at timestamp, last_at timestamp"
HALF_DAY_S = 12 * 3600


def _signs(spark: SparkSession, out: str) -> UpdateLog:
    return UpdateLog(spark, out, SIGNS, lambda rows: rows.groupBy("device_id", "window_start").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))


def silence_stream(spark: SparkSession, source: str, out: str, checkpoint: str, limit_s: int = HALF_DAY_S, lateness: str | None = None,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Note signs of life as fixes arrive; :func:`read_silences` tells at any moment who is silent.

    Every fix received from a device is a sign of life, whatever its time and
    position.  Each micro-batch writes the windows that it changed.  With
    ``lateness``, such as ``7 days``, windows that far behind the newest fix are
    forgotten and later fixes for them ignored, which bounds the stream's state.
    """
    fixes = _read_stream(spark, source, FIXES_SCHEMA, max_files_per_trigger).select("device_id", "received_at")
    if lateness:
        fixes = fixes.withWatermark("received_at", lateness)
    signs = fixes.groupBy(F.lower(F.trim("device_id")).alias("device_id"), F.window("received_at", f"{limit_s} seconds").alias("w")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")).select("device_id", F.col("w.start").alias("window_start"), "first_at", "last_at")

    writer = signs.writeStream.outputMode("update").foreachBatch(_signs(spark, out).write)
    return _run(writer.option("checkpointLocation", checkpoint), processing_time)


def read_silences(spark: SparkSession, out: str, limit_s: int = HALF_DAY_S) -> DataFrame:
    """One row per silence of at least ``limit_s``: device_id, last_received_at and resumed_at.

    ``resumed_at`` is null for devices that are silent still, as of the newest
    fix received from any.  Fixes without a device id count for that only.
    """
    windows = _signs(spark, out).read()
    newest = windows.agg(F.max("last_at").alias("newest"))
    of_device = Window.partitionBy("device_id").orderBy("window_start")
    spans = windows.where(F.col("device_id").isNotNull()).select("device_id", F.col("last_at").alias("last_received_at"), F.lead("first_at").over(of_device).alias("resumed_at"))
    until = F.unix_micros(F.coalesce("resumed_at", newest.scalar()))
    return spans.where(until - F.unix_micros("last_received_at") >= limit_s * 1_000_000)
