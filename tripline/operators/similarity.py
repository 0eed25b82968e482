"""Trips that follow the same way, by the Fréchet distance of their lines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.points import widen_coord
from tripline.sources.workspace import ensure_checkpoint_dir

Point = Sequence[float]


def near_part(point: Point, a: Point, b: Point, reach: float) -> tuple[float, float] | None:
    """Shares of the way from ``a`` to ``b`` between which the segment is within reach of a point."""
    dx, dy, fx, fy = b[0] - a[0], b[1] - a[1], a[0] - point[0], a[1] - point[1]
    length2, along, beyond = dx * dx + dy * dy, fx * dx + fy * dy, fx * fx + fy * fy - reach * reach
    at_a, at_b = beyond <= 0, (b[0] - point[0]) ** 2 + (b[1] - point[1]) ** 2 <= reach * reach
    if at_a and at_b:
        return 0.0, 1.0
    root2 = along * along - length2 * beyond
    if root2 < 0 or not length2:
        return None
    first = 0.0 if at_a else (-along - sqrt(root2)) / length2
    last = 1.0 if at_b else (-along + sqrt(root2)) / length2
    return (max(first, 0.0), min(last, 1.0)) if first <= 1 and last >= 0 and first <= last else None


def same_way(p: Sequence[Point], q: Sequence[Point], reach: float) -> bool:
    """Whether two travellers can go along the lines, never backwards and never farther apart than ``reach``.

    Segment by segment of ``p``, remembers from where on each segment of ``q``
    can be entered.  Only pairs of segments that can be reached are looked at.
    """
    def apart(a: Point, b: Point) -> bool:
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 > reach * reach

    if apart(p[0], q[0]) or apart(p[-1], q[-1]):
        return False
    # While p waits at its first point, q goes on as long as it stays near.
    entered: dict[int, float] = {}
    for j in range(len(q) - 1):
        entered[j] = 0.0
        if near_part(p[0], q[j], q[j + 1], reach) != (0.0, 1.0):
            break
    waiting = True  # q is still at its first point
    for i in range(len(p) - 1):
        ahead: dict[int, float] = {}
        from_below = 0.0 if waiting else None
        todo = sorted(entered, reverse=True)
        j = 0 if waiting else todo.pop() if todo else len(q)
        while j < len(q) - 1:
            while todo and todo[-1] <= j:
                todo.pop()
            from_left = entered.get(j)
            right, top = near_part(p[i + 1], q[j], q[j + 1], reach), near_part(q[j + 1], p[i], p[i + 1], reach)
            if right:
                first = right[0] if from_below is not None else max(right[0], from_left)
                if first <= right[1]:
                    ahead[j] = first
            if top:
                first = top[0] if from_left is not None else max(top[0], from_below)
                from_below = first if first <= top[1] else None
            else:
                from_below = None
            if i == len(p) - 2 and j == len(q) - 2:
                return bool(j in ahead and right[1] == 1 or from_below is not None and top[1] == 1)
            j = j + 1 if from_below is not None else todo.pop() if todo else len(q)
        waiting = waiting and near_part(q[0], p[i], p[i + 1], reach) == (0.0, 1.0)
        if not ahead and not waiting:
            return False
        entered = ahead
    return False


def similar_trips(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Pairs of trips with a Fréchet distance of at most ``tolerance`` degrees: id_a, start_ts_a, id_b, start_ts_b.

    ``trips`` has id, start_ts and points.  The first of a pair starts first, or
    has the smaller id.  Similar trips begin close together and end close
    together, so pairs are found by joining on map cells of both ends; their
    extents must fit as well before the lines are compared.
    """
    edge = 4 * tolerance
    ends = {"x0": F.get("points", F.lit(0))["longitude"], "y0": F.get("points", F.lit(0))["latitude"],
            "x1": F.element_at("points", -1)["longitude"], "y1": F.element_at("points", -1)["latitude"]}
    extent = {f"{name}_{c}": of(F.col("points")[c]) for c in ("longitude", "latitude") for name, of in (("min", F.array_min), ("max", F.array_max))}
    ensure_checkpoint_dir(trips.sparkSession)
    known = trips.select("id", "start_ts", "points", *[widen_coord(v).alias(k) for k, v in (ends | extent).items()]).checkpoint()
    facts = known.drop("points")
    here = facts.select(*[F.col(c).alias(f"a_{c}") for c in facts.columns], *[F.floor(F.col(c) / edge).alias(f"cell_{c}") for c in ends])
    there = facts.select(*[F.col(c).alias(f"b_{c}") for c in facts.columns])
    slack = tolerance * 1.000001
    for c in ends:
        first, last = (F.floor((F.col(f"b_{c}") + d) / edge) for d in (-slack, slack))
        there = there.withColumn(f"cell_{c}", F.explode(F.sequence(first, last)))
    fits = F.struct("a_start_ts", "a_id") < F.struct(F.col("b_start_ts").alias("a_start_ts"), F.col("b_id").alias("a_id"))
    for c in (*ends, *extent):
        fits &= F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) <= slack
    pairs = here.join(there, [f"cell_{c}" for c in ends]).where(fits).select("a_id", "a_start_ts", "b_id", "b_start_ts")
    for side in "ab":
        lines = known.select(F.col("id").alias(f"{side}_id"), F.col("start_ts").alias(f"{side}_start_ts"), F.col("points").alias(f"{side}_points"))
        pairs = pairs.join(lines, [f"{side}_id", f"{side}_start_ts"])

    def compare(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for column in columns:
            lines = zip(*[[c.values.to_numpy(zero_copy_only=False).astype(np.float64).tolist() for c in of] for of in column], strict=True)
            yield pa.array([same_way(list(zip(ax, ay)), list(zip(bx, by)), tolerance) for ax, ay, bx, by in lines], pa.bool_())

    similar = F.arrow_udf(compare, "boolean")("a_points.longitude", "a_points.latitude", "b_points.longitude", "b_points.latitude")
    return pairs.where(similar).select(*[F.col(f"{side}_{c}").alias(f"{c}_{side}") for side in "ab" for c in ("id", "start_ts")])
