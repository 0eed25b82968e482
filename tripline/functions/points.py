"""Scalar conversions from raw fix fields to trajectory point fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ms: Column | str) -> Column:
    """Whole epoch seconds from epoch milliseconds, truncated toward zero.

    Spark's integral ``div`` truncates like Java's long division: 1999
    gives 1 and -1500 gives -1 (``floor`` would give -2).  Null stays null.
    """
    return F.call_function("div", _col(ms).cast("bigint"), F.lit(1000).cast("bigint"))


def utc_day(seconds: Column) -> Column:
    """UTC date of epoch seconds; null outside the years 1 to 9999, which wrongly scaled times can reach."""
    day = F.floor(seconds / F.lit(86_400))
    return F.date_from_unix_date(F.when(day.between(-719_162, 2_932_896), day).cast("int"))


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour of epoch milliseconds; null outside the years 1 to 9999."""
    hour = F.floor(ms / F.lit(3_600_000))
    return F.timestamp_seconds(F.when(hour.between(-719_162 * 24, 2_932_897 * 24 - 1), hour) * 3600)


def narrow_coord(value: Column | str) -> Column:
    """Nearest float32 to a double (ties to even); null and NaN pass through."""
    return _col(value).cast("float")


def widen_coord(value: Column | str) -> Column:
    """Exact double of a float32 value, for comparing narrowed points with doubles."""
    return _col(value).cast("double")


def is_usable_fix(time: Column | str, lon: Column | str, lat: Column | str) -> Column:
    """True when a fix can become a trajectory point.

    It needs a time and two coordinates that are neither null nor NaN.
    Values are otherwise taken as stored, out of range or not.
    """
    lon, lat = _col(lon), _col(lat)
    return (
        _col(time).isNotNull()
        & lon.isNotNull() & ~F.isnan(lon)
        & lat.isNotNull() & ~F.isnan(lat)
    )
