"""Thinning trips to the points that shape them, by the Douglas-Peucker rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distance_to_segment(x: np.ndarray, y: np.ndarray, a: tuple[float, float], b: tuple[float, float]) -> np.ndarray:
    """Planar distance of points to the straight segment from ``a`` to ``b``."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    length2 = dx * dx + dy * dy
    along = np.clip(((x - a[0]) * dx + (y - a[1]) * dy) / length2, 0, 1) if length2 else 0.0
    return np.hypot(x - (a[0] + along * dx), y - (a[1] + along * dy))


def shaping_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """True for the points that stay.

    The ends stay.  Between two points that stay, the farthest from the
    segment joining them stays if it is beyond the tolerance, the earliest on
    ties.
    """
    stays = np.zeros(len(x), dtype=bool)
    stays[:1] = stays[-1:] = True
    spans = [(0, len(x) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        distance = distance_to_segment(x[a + 1:b], y[a + 1:b], (x[a], y[a]), (x[b], y[b]))
        far = int(distance.argmax())
        if distance[far] > tolerance:
            stays[a + 1 + far] = True
            spans += [(a, a + 1 + far), (a + 1 + far, b)]
    return stays


def simplify_trajectories(trajectories: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Trajectories (id, points) without the points that lie within ``tolerance`` degrees of the line through the others.

    Only coordinates go through Python; the points themselves stay as they are.
    """
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lon, lat in columns:
            yield pa.array([shaping_points(*(c.values.to_numpy(zero_copy_only=False).astype(np.float64) for c in trip), tolerance)
                            for trip in zip(lon, lat, strict=True)], pa.list_(pa.bool_()))

    stays = F.arrow_udf(run, "array<boolean>").asNondeterministic()("points.longitude", "points.latitude")
    return trajectories.withColumn("stays", stays).select("id", F.filter("points", lambda _, i: F.get("stays", i)).alias("points"))
