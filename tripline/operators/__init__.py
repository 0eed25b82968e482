"""DataFrame-to-DataFrame steps of trajectory building and fleet reporting."""

from tripline.operators.fixes import (
    bbox_filter,
    flag_inside,
    project_fixes,
    split_invalid_fixes,
    to_points,
    wgs84_filter,
)
from tripline.operators.segments import (
    collect_segments,
    drop_last_segment,
    drop_short_segments,
    flatten_trajectories,
    group_by_device,
    trajectories_from_segments,
)
from tripline.operators.sequencing import SplitPolicy, sequence_points
from tripline.operators.trajectories import build_trajectories, segments_of_fixes, sequence_fixes

__all__ = [
    "SplitPolicy",
    "bbox_filter",
    "build_trajectories",
    "collect_segments",
    "drop_last_segment",
    "drop_short_segments",
    "flag_inside",
    "flatten_trajectories",
    "group_by_device",
    "project_fixes",
    "segments_of_fixes",
    "sequence_fixes",
    "sequence_points",
    "split_invalid_fixes",
    "to_points",
    "trajectories_from_segments",
    "wgs84_filter",
]
