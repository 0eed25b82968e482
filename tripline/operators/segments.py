"""Segments and trajectories built from sequenced points.

A segment is a maximal run of a device's points with every gap below the
threshold.  A trajectory is a segment that has at least ``min_points``
points and, by default, is not the device's last segment: a segment is
only known to be finished once a later fix closes it, so the open tail is
held back (``keep_last=True`` emits it too).

Segments are gathered where the sequencing shuffle already put them: rows
are grouped by (key, part, segment), which the window's hash partitioning
satisfies, so ordinary devices need no second shuffle.  Only the pieces of
segments that cross a time part of a split device are shuffled again and
concatenated in part order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.points import widen_coord
from tripline.operators.sequencing import has_split_groups


def point_struct() -> Column:
    """The trajectory point record, fields in stored order."""
    return F.struct(
        F.col("id").alias("id"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("timestamp").alias("timestamp"),
    )


def _piece_aggs(with_points: bool) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("n_points"),
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.min("time_ms").alias("start_ms"),
        F.min("seq").alias("start_seq"),
        F.bool_or("is_last").alias("is_last"),
        F.min("latitude").alias("min_lat_f"),
        F.max("latitude").alias("max_lat_f"),
        F.min("longitude").alias("min_lon_f"),
        F.max("longitude").alias("max_lon_f"),
        F.bool_or("needs_merge").alias("needs_merge"),
    ]
    if with_points:
        ordered = F.sort_array(F.collect_list(F.struct(F.col("seq").alias("k"), point_struct().alias("p"))))
        aggs.append(F.transform(ordered, lambda x: x["p"]).alias("points"))
    return aggs


def _merge_aggs(with_points: bool) -> list[Column]:
    aggs = [
        F.sum("n_points").alias("n_points"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.min("start_ms").alias("start_ms"),
        F.min("start_seq").alias("start_seq"),
        F.bool_or("is_last").alias("is_last"),
        F.min("min_lat_f").alias("min_lat_f"),
        F.max("max_lat_f").alias("max_lat_f"),
        F.min("min_lon_f").alias("min_lon_f"),
        F.max("max_lon_f").alias("max_lon_f"),
    ]
    if with_points:
        ordered = F.sort_array(F.collect_list(F.struct(F.col("part").alias("k"), F.col("points").alias("p"))))
        aggs.append(F.flatten(F.transform(ordered, lambda x: x["p"])).alias("points"))
    return aggs


def collect_segments(
    sequenced: DataFrame, keys: tuple[str, ...] | list[str] = ("id",), with_points: bool = True
) -> DataFrame:
    """One row per (key, segment) with its ordered points and statistics.

    Columns: keys, segment, n_points, start_ts, end_ts, start_ms (time of the
    first point in milliseconds), start_seq, is_last,
    min/max of the float32 coordinates widened to double, and ``points``
    when ``with_points``.  Nothing is dropped here.
    """
    keys = list(keys)
    def pieces(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "part", "segment").agg(*_piece_aggs(with_points))

    if has_split_groups(sequenced):
        # Rows are split before aggregating, on flags that are literals in
        # each branch of the sequenced union: Catalyst prunes the other
        # branch, so ordinary groups keep their window partitioning and are
        # aggregated without a second exchange.  needs_merge is constant
        # within a (key, part, segment) group.
        split, merge = F.col("split"), F.col("needs_merge")
        ordinary = pieces(sequenced.where(~split))
        done = pieces(sequenced.where(split & ~merge))
        stitched = (
            pieces(sequenced.where(split & merge))
            .groupBy(*keys, "segment")
            .agg(*_merge_aggs(with_points))
        )
        segments = (ordinary.unionByName(done).drop("part", "needs_merge")
                    .unionByName(stitched))
    else:
        segments = pieces(sequenced).drop("part", "needs_merge")
    return (
        segments.withColumn("min_lat", widen_coord("min_lat_f"))
        .withColumn("max_lat", widen_coord("max_lat_f"))
        .withColumn("min_lon", widen_coord("min_lon_f"))
        .withColumn("max_lon", widen_coord("max_lon_f"))
        .drop("min_lat_f", "max_lat_f", "min_lon_f", "max_lon_f")
    )


def trip_points(sequenced: DataFrame, gap_seconds: int = 300, keep_last: bool = False) -> DataFrame:
    """Only the points of segments that become trajectories of two or more points.

    A point with a pause on both sides is a segment of its own.  Segments
    stay whole, so they can be gathered from the rows that are left.
    """
    pause = F.lit(gap_seconds)
    alone = F.coalesce(F.col("gap_s") >= pause, F.lit(True)) & F.coalesce(F.col("next_gap_s") >= pause, F.lit(True))
    return sequenced.where(~alone if keep_last else ~alone & ~F.col("is_last"))


def drop_short_segments(segments: DataFrame, min_points: int = 2) -> DataFrame:
    """Keep segments with at least ``min_points`` points, repeats counted."""
    return segments.where(F.col("n_points") >= F.lit(min_points))


def drop_last_segment(segments: DataFrame) -> DataFrame:
    """Keep only segments closed by a later fix of the same device.

    ``is_last`` is decided before any segment is dropped, so a lone final
    fix still closes the segment before it.
    """
    return segments.where(~F.col("is_last"))


def emitted(min_points: int = 2, keep_last: bool = False) -> Column:
    """Column: whether a collected segment becomes a trajectory."""
    cond = F.col("n_points") >= F.lit(min_points)
    return cond if keep_last else cond & ~F.col("is_last")


def trajectories_from_segments(
    segments: DataFrame, min_points: int = 2, keep_last: bool = False
) -> DataFrame:
    """Project emitted segments to the trajectory record (id, points)."""
    return segments.where(emitted(min_points, keep_last)).select("id", "points")


def flatten_trajectories(segments: DataFrame, keys: tuple[str, ...] | list[str] = ("id",)) -> DataFrame:
    """One row per point of each segment: keys, start_ts, pos (0-based) and the point."""
    keys = list(keys)
    return segments.select(
        *keys, "start_ts", F.posexplode("points").alias("pos", "pt")
    ).select(
        *keys,
        "start_ts",
        F.col("pos").cast("int").alias("pos"),
        F.col("pt.timestamp").alias("timestamp"),
        widen_coord("pt.latitude").alias("latitude"),
        widen_coord("pt.longitude").alias("longitude"),
    )


def group_by_device(sequenced: DataFrame, keys: tuple[str, ...] | list[str] = ("id",)) -> DataFrame:
    """One row per group with all its points in order, and their count.

    Each time part is sorted where it already sits; only split groups have
    their part lists shuffled once more and concatenated in part order.
    """
    keys = list(keys)
    ordered = F.sort_array(F.collect_list(F.struct(F.col("seq").alias("k"), point_struct().alias("p"))))

    def per_part(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "part").agg(
            F.transform(ordered, lambda x: x["p"]).alias("points"), F.count(F.lit(1)).alias("n_points"))

    if not has_split_groups(sequenced):
        return per_part(sequenced).select(*keys, "points", "n_points")
    whole = per_part(sequenced.where(~F.col("split"))).select(*keys, "points", "n_points")
    by_part = F.sort_array(F.collect_list(F.struct(F.col("part").alias("k"), F.col("points").alias("p"))))
    stitched = (
        per_part(sequenced.where(F.col("split")))
        .groupBy(*keys)
        .agg(F.flatten(F.transform(by_part, lambda x: x["p"])).alias("points"),
             F.sum("n_points").alias("n_points"))
    )
    return whole.unionByName(stitched)
