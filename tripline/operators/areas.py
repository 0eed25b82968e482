"""Named areas: box-text quarantine and assigning fixes to overlapping boxes.

Assigning fixes to areas is a range join (a fix belongs to every area whose
box contains it).  It is done as an equi-join on grid cells instead of a
cross product: each area is cut into at most ``MAX_CELLS_PER_AREA`` cells
of a grid level chosen for its size, each fix computes its cell at each
level in use, the two sides join on (level, cell), and the exact box test
runs on the few candidates.  A fix falls in exactly one cell per level and
an area's cells do not overlap, so every (fix, area) pair is produced once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.bbox import bbox_bounds, bbox_is_valid, box_contains

# Cell edge of grid level 0, in degrees; level k has edge BASE_CELL_DEG * 2**k.
BASE_CELL_DEG = 0.001
# Boxes that reach beyond this many degrees take part in a single cell that every fix probes.
GRID_REACH_DEG = 1000.0
EVERYWHERE = -1
# An area is placed on the finest level where it covers at most this many cells.
MAX_CELLS_PER_AREA = 64
# Cell tables up to this many rows are shipped to every task.
BROADCAST_MAX_CELLS = 1_000_000


def split_areas(areas: DataFrame, bbox_col: str = "bbox") -> tuple[DataFrame, DataFrame]:
    """Return (valid areas with bounds, quarantined areas).

    Valid areas gain ``min_x, min_y, max_x, max_y``; quarantined areas are
    the rows whose box text breaks the format, null and empty included.
    Together they partition the input.
    """
    ok = bbox_is_valid(bbox_col)
    bounds = bbox_bounds(bbox_col, strict=False)
    valid = areas.where(ok).withColumn("__b", bounds).select(
        "*", "__b.min_x", "__b.min_y", "__b.max_x", "__b.max_y").drop("__b")
    return valid, areas.where(~ok)


def _cell_edge(level) -> F.Column:
    return F.pow(F.lit(2.0), level) * F.lit(BASE_CELL_DEG)


def area_cells(valid_areas: DataFrame) -> DataFrame:
    """Grid cells covering each non-empty area box: (area_id, level, cx, cy).

    Boxes with a minimum above their maximum contain nothing and get no cells.
    """
    dx = F.col("max_x") - F.col("min_x")
    dy = F.col("max_y") - F.col("min_y")
    span = F.greatest(dx, dy, F.lit(BASE_CELL_DEG))
    # Finest level whose edge gives at most sqrt(MAX_CELLS) cells per side,
    # counting the partial cells at both ends.
    per_side = int(math.isqrt(MAX_CELLS_PER_AREA)) - 2
    reach = F.greatest(*[F.abs(F.col(c)) for c in ("min_x", "min_y", "max_x", "max_y")])
    level = F.when(reach > GRID_REACH_DEG, F.lit(EVERYWHERE)).otherwise(
        F.greatest(F.lit(0), F.ceil(F.log2(span / F.lit(per_side * BASE_CELL_DEG)))).cast("int"))
    boxes = valid_areas.where((F.col("min_x") <= F.col("max_x")) & (F.col("min_y") <= F.col("max_y")))
    boxes = boxes.select("area_id", "min_x", "min_y", "max_x", "max_y", level.alias("level"))
    edge = _cell_edge(F.col("level"))
    everywhere = boxes.where(F.col("level") == EVERYWHERE).select(
        "area_id", "level", F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    return (
        boxes.where(F.col("level") != EVERYWHERE).select(
            "area_id", "level",
            F.explode(F.sequence(F.floor(F.col("min_x") / edge), F.floor(F.col("max_x") / edge))).alias("cx"),
            F.floor(F.col("min_y") / edge).alias("cy0"),
            F.floor(F.col("max_y") / edge).alias("cy1"),
        )
        .select("area_id", "level", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
        .unionByName(everywhere)
    )


def fix_area_pairs(fixes: DataFrame, valid_areas: DataFrame, lon_col: str = "longitude",
                   lat_col: str = "latitude", keep: tuple[str, ...] | None = None,
                   also: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row per (fix row, area) whose box contains the fix.

    Output: ``area_id`` plus the fix columns in ``keep`` (default: all).
    ``also`` maps names of flags to the columns of further positions, such as
    the one before; each flag tells whether the area contains that position too.
    Repeated fix rows give repeated pairs; null and NaN coordinates pair
    with nothing.
    """
    cells = area_cells(valid_areas)
    levels = sorted(r[0] for r in cells.select("level").distinct().collect())
    n_cells = cells.count()
    bounds = valid_areas.select(
        F.col("area_id").alias("__a"), F.col("min_x").alias("__x0"), F.col("min_y").alias("__y0"),
        F.col("max_x").alias("__x1"), F.col("max_y").alias("__y1"))
    cell_bounds = cells.join(bounds, cells["area_id"] == bounds["__a"]).drop("__a")
    if n_cells <= BROADCAST_MAX_CELLS:
        cell_bounds = F.broadcast(cell_bounds)
    keep = list(fixes.columns) if keep is None else list(keep)
    also = also or {}
    lon, lat = F.col(lon_col), F.col(lat_col)
    located = fixes.where(lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat))
    if not levels:
        return located.select(F.lit(None).cast("bigint").alias("area_id"), *keep, *[F.lit(False).alias(flag) for flag in also]).where(F.lit(False))

    def cell(value: F.Column, level: int) -> F.Column:
        if level == EVERYWHERE:
            return F.lit(0).cast("long")
        return F.floor(value / F.lit(BASE_CELL_DEG * 2 ** level))

    probes = F.array(*[
        F.struct(F.lit(lv).alias("level"), cell(lon, lv).alias("cx"), cell(lat, lv).alias("cy")) for lv in levels])
    positions = dict.fromkeys(c for place in ((lon_col, lat_col), *also.values()) for c in place)
    probed = located.select(*keep, *[c for c in positions if c not in keep],
                            F.explode(probes).alias("__p"))
    probed = probed.select("*", F.col("__p.level").alias("__lv"), F.col("__p.cx").alias("__cx"),
                           F.col("__p.cy").alias("__cy")).drop("__p")
    joined = probed.join(
        cell_bounds,
        (probed["__lv"] == cell_bounds["level"]) & (probed["__cx"] == cell_bounds["cx"])
        & (probed["__cy"] == cell_bounds["cy"]),
    )

    def inside(x: str, y: str) -> F.Column:
        return box_contains(joined[x], joined[y], "__x0", "__y0", "__x1", "__y1")

    return joined.where(inside(lon_col, lat_col)).select("area_id", *keep, *[inside(*place).alias(flag) for flag, place in also.items()])
