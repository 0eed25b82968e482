"""Schemas of the datasets the engine reads and writes.

Fixes are raw position reports; points are the narrowed form a trajectory
stores; a trajectory is a device id plus its time-ordered points.  Field
order inside the point struct is alphabetical, as bean-style encoders lay
it out, so files written here line up with files written by JVM jobs that
use the same record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw fixes as the fleet platform stores them.
FIXES_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("heading_deg", T.IntegerType()),
        T.StructField("accuracy_m", T.DoubleType()),
        T.StructField("satellites", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("diag", T.StringType()),
    ]
)

# One trajectory point: device id, float32 coordinates, whole epoch seconds.
POINT_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("points", T.ArrayType(POINT_TYPE)),
    ]
)

# Typed fixes parsed from vendor CSV lines.
FEED_FIXES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

FEED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Default column names of the four fields trajectories are built from.
ID_COL = "device_id"
TIME_COL = "time"
LON_COL = "longitude"
LAT_COL = "latitude"

# Default box of the batch job: minLon, minLat, maxLon, maxLat.
DEFAULT_BOX_TEXT = "9.19,41.9,12.5,45.46"

# Whole-world box in the same text format.
WGS84_BOX_TEXT = "-180,-90,180,90"


def fix_columns(id_col: str = ID_COL, time_col: str = TIME_COL, lon_col: str = LON_COL, lat_col: str = LAT_COL) -> T.StructType:
    """The four columns that trajectories need, under the caller's names."""
    return T.StructType([T.StructField(id_col, T.StringType()), T.StructField(time_col, T.LongType()),
                         T.StructField(lat_col, T.DoubleType()), T.StructField(lon_col, T.DoubleType())])
