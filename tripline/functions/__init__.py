"""Column-level functions: box text handling, containment and point conversions."""

from tripline.functions.bbox import (
    BOX_GRAMMAR,
    BoundingBox,
    InvalidBoxError,
    bbox_bounds,
    bbox_is_valid,
    box_contains,
    is_valid_box_text,
)
from tripline.functions.points import epoch_seconds, is_usable_fix, narrow_coord, widen_coord

__all__ = [
    "BOX_GRAMMAR",
    "BoundingBox",
    "InvalidBoxError",
    "bbox_bounds",
    "bbox_is_valid",
    "box_contains",
    "epoch_seconds",
    "is_usable_fix",
    "is_valid_box_text",
    "narrow_coord",
    "widen_coord",
]
