"""Row-level steps over raw fixes: box filters, projections, point conversion.

All are narrow transformations (no shuffle).  Box bounds are literals, so
Catalyst pushes them into the Parquet scan as range filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.bbox import BoundingBox
from tripline.functions.points import epoch_seconds, is_usable_fix, narrow_coord
from tripline.schemas import ID_COL, LAT_COL, LON_COL, TIME_COL, WGS84_BOX_TEXT


def flag_inside(fixes: DataFrame, box, lon_col: str = LON_COL, lat_col: str = LAT_COL,
                flag: str = "inside") -> DataFrame:
    """Add a boolean column telling whether each fix lies inside ``box``."""
    return fixes.withColumn(flag, BoundingBox.coerce(box).contains(lon_col, lat_col))


def bbox_filter(fixes: DataFrame, box, lon_col: str = LON_COL, lat_col: str = LAT_COL) -> DataFrame:
    """Keep the fixes inside ``box`` with all their columns, repeats kept."""
    return fixes.where(BoundingBox.coerce(box).predicate(lon_col, lat_col))


def wgs84_filter(fixes: DataFrame, lon_col: str = LON_COL, lat_col: str = LAT_COL) -> DataFrame:
    """Drop impossible coordinates: keep fixes inside the whole-world box."""
    return bbox_filter(fixes, WGS84_BOX_TEXT, lon_col, lat_col)


def project_fixes(fixes: DataFrame, id_col: str = ID_COL, time_col: str = TIME_COL,
                  lon_col: str = LON_COL, lat_col: str = LAT_COL) -> DataFrame:
    """Reduce fixes to the four columns trajectories are built from."""
    return fixes.select(id_col, time_col, lon_col, lat_col)


def to_points(fixes: DataFrame, id_col: str = ID_COL, time_col: str = TIME_COL,
              lon_col: str = LON_COL, lat_col: str = LAT_COL, keep: tuple[str, ...] = (),
              with_order_keys: bool = True) -> DataFrame:
    """Usable fixes as trajectory points.

    Output: ``id``, float32 ``latitude`` and ``longitude``, whole-second
    ``timestamp``, ``time_ms``, plus the stored doubles ``lon_d`` and
    ``lat_d`` used to order ties (unless ``with_order_keys`` is false) and
    any ``keep`` columns.  Fixes without a time or with a null or NaN
    coordinate are dropped; everything else is taken as stored.
    """
    lon, lat, t = F.col(lon_col).cast("double"), F.col(lat_col).cast("double"), F.col(time_col).cast("bigint")
    cols = [
        F.col(id_col).cast("string").alias("id"),
        narrow_coord(lat).alias("latitude"),
        narrow_coord(lon).alias("longitude"),
        epoch_seconds(t).alias("timestamp"),
        t.alias("time_ms"),
    ]
    if with_order_keys:
        cols += [lon.alias("lon_d"), lat.alias("lat_d")]
    cols += [F.col(k) for k in keep]
    return fixes.where(is_usable_fix(t, lon, lat)).select(*cols)


def invalid_fix_condition(time_col: str = TIME_COL, lon_col: str = LON_COL, lat_col: str = LAT_COL):
    """Column: the fix cannot form a trajectory point or lies off the globe."""
    lon, lat = F.col(lon_col), F.col(lat_col)
    usable = is_usable_fix(time_col, lon, lat)
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return ~F.coalesce(usable & in_range, F.lit(False))


def split_invalid_fixes(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantine): together exactly the input multiset.

    A fix is quarantined when its time is null, a coordinate is null or NaN,
    or it lies outside latitude [-90, 90] or longitude [-180, 180].  A null
    device id alone does not quarantine a fix.
    """
    bad = invalid_fix_condition()
    return fixes.where(~bad), fixes.where(bad)
