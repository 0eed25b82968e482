"""Reporting-gap statistics over sequenced points.

All of these start from the output of
:func:`tripline.operators.sequencing.sequence_points`, whose ``gap_s``
is the whole seconds since the previous point of the same group (null for
a group's first point), and reduce with map-side partial aggregation, so a
hot device costs a few partial rows per task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pause thresholds compared by the threshold sweep, in seconds.
SWEEP_THRESHOLDS = (60, 120, 180, 300, 600, 900, 1800, 3600)


def gap_counts(sequenced: DataFrame) -> DataFrame:
    """How often each whole-second gap occurs: (gap_s, n)."""
    return (sequenced.where(F.col("gap_s").isNotNull())
            .groupBy("gap_s").agg(F.count(F.lit(1)).alias("n")))


def device_gap_stats(sequenced: DataFrame, gap_seconds: int = 300,
                     keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Per group with at least one gap: gaps, breaks, zero gaps, min and max."""
    gaps = sequenced.where(F.col("gap_s").isNotNull())
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.count_if(F.col("gap_s") >= F.lit(gap_seconds)).alias("n_breaks"),
        F.count_if(F.col("gap_s") == F.lit(0)).alias("n_zero"),
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
    )


def approx_gap_quantiles(sequenced: DataFrame, accuracy: int = 10_000,
                         keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Approximate p50, p90 and p99 gap per group, with the exact gap count.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so very large devices never need a full sort.  The
    relative rank error is 1 / ``accuracy``.
    """
    gaps = sequenced.where(F.col("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy(*keys).agg(q.alias("__q"), F.count(F.lit(1)).alias("n_gaps")).select(
        *keys,
        F.col("__q")[0].cast("bigint").alias("p50_gap_s"),
        F.col("__q")[1].cast("bigint").alias("p90_gap_s"),
        F.col("__q")[2].cast("bigint").alias("p99_gap_s"),
        "n_gaps",
    )


def gap_threshold_sweep(sequenced: DataFrame, thresholds=SWEEP_THRESHOLDS,
                        keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Trips (two or more points, closed), their points and devices per threshold.

    Gaps do not depend on the threshold, so one sequencing serves every
    threshold, and the counts come from aggregations alone.  At threshold
    g a point starts a segment when its gap is null or at least g, and ends
    one when the gap to the next point is null or at least g.  A trip is a
    closed segment of two or more points, so:

    - its end is a point that ends a segment, has a next point and does
      not start one; counting those counts trips;
    - its size is end ``seq`` minus start ``seq`` plus one, so the points
      total is the sum of those ends' ``seq`` minus the sum of the starts
      that do not also end (dropping the group's last start, whose segment
      is open) plus the trip count.

    Only points that start or end a segment at the smallest threshold take
    part, and every aggregate is partial, so a hot device costs a few
    partial rows per task.
    """
    thresholds = sorted(int(t) for t in thresholds)
    gap, nxt = F.col("gap_s"), F.col("next_gap_s")
    edges = sequenced.select(*keys, "seq", "gap_s", "next_gap_s").where(
        gap.isNull() | (gap >= F.lit(thresholds[0])) | nxt.isNull() | (nxt >= F.lit(thresholds[0])))
    t = F.col("gap_seconds")
    per_t = edges.select(
        *keys, "seq", "gap_s", "next_gap_s",
        F.explode(F.array(*[F.lit(v) for v in thresholds])).alias("gap_seconds"),
    )
    starts = gap.isNull() | (gap >= t)
    ends = nxt.isNull() | (nxt >= t)
    per_t = per_t.where(starts | ends)
    trip_end = ends & nxt.isNotNull() & ~starts
    per_group = per_t.groupBy(*keys, "gap_seconds").agg(
        F.count_if(trip_end).alias("n_trips"),
        F.sum(F.when(trip_end, F.col("seq"))).alias("sum_end"),
        F.sum(F.when(starts & ~ends, F.col("seq"))).alias("sum_start"),
        F.max(F.when(starts, F.col("seq"))).alias("last_start"),
        F.max(F.when(nxt.isNull(), F.col("seq"))).alias("last_seq"),
    )
    open_start = F.when(F.col("last_start") < F.col("last_seq"), F.col("last_start")).otherwise(F.lit(0))
    points = (F.coalesce(F.col("sum_end"), F.lit(0))
              - (F.coalesce(F.col("sum_start"), F.lit(0)) - open_start) + F.col("n_trips"))
    counts = per_group.groupBy("gap_seconds").agg(
        F.sum("n_trips").alias("n_trajectories"),
        F.sum(points).alias("n_points"),
        F.count_if(F.col("n_trips") > 0).alias("n_devices"),
    )
    spark = sequenced.sparkSession
    all_t = spark.createDataFrame([(v,) for v in thresholds], "gap_seconds int")
    return all_t.join(counts, "gap_seconds", "left").select(
        F.col("gap_seconds").cast("int"),
        F.coalesce("n_trajectories", F.lit(0)).cast("bigint").alias("n_trajectories"),
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_devices", F.lit(0)).cast("bigint").alias("n_devices"),
    )
