"""End-to-end trajectory operators over raw fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripline.operators.fixes import to_points
from tripline.operators.segments import collect_segments, trajectories_from_segments, trip_points
from tripline.operators.sequencing import SplitPolicy, sequence_points
from tripline.schemas import ID_COL, LAT_COL, LON_COL, TIME_COL


def sequence_fixes(fixes: DataFrame, gap_seconds: int = 300, policy: SplitPolicy | None = None,
                   id_col: str = ID_COL, time_col: str = TIME_COL, lon_col: str = LON_COL,
                   lat_col: str = LAT_COL, keys: tuple[str, ...] = ("id",),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable fixes, ordered per group, with seq, gap_s, segment and is_last."""
    extra = tuple(k for k in keys if k != "id") + tuple(keep)
    points = to_points(fixes, id_col, time_col, lon_col, lat_col, keep=extra)
    return sequence_points(points, keys=keys, gap_seconds=gap_seconds, policy=policy)


def segments_of_fixes(fixes: DataFrame, gap_seconds: int = 300, with_points: bool = True,
                      policy: SplitPolicy | None = None, keys: tuple[str, ...] = ("id",),
                      **cols) -> DataFrame:
    """Every segment of every group, nothing dropped (see collect_segments)."""
    seq = sequence_fixes(fixes, gap_seconds, policy, keys=keys, **cols)
    return collect_segments(seq, keys=keys, with_points=with_points)


def build_trajectories(fixes: DataFrame, gap_seconds: int = 300, min_points: int = 2,
                       keep_last: bool = False, policy: SplitPolicy | None = None,
                       **cols) -> DataFrame:
    """Turn each device's fixes into trips.

    A new segment starts at every gap of at least ``gap_seconds`` whole
    seconds (300 splits, 299 does not).  A segment becomes a trajectory
    when it has ``min_points`` points and is closed by a later fix; with
    ``keep_last`` the device's final segment is emitted too.  Output is the
    nested record ``id string, points array<struct<id, latitude, longitude,
    timestamp>>``, points in time order.
    """
    sequenced = sequence_fixes(fixes, gap_seconds, policy, **cols)
    if min_points >= 2:
        sequenced = trip_points(sequenced, gap_seconds, keep_last)
    return trajectories_from_segments(collect_segments(sequenced), min_points, keep_last)
