"""Trips with the noise of their positions removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.points import widen_coord
from tripline.operators.segments import trip_points

UNKNOWN_ACCURACY_M = 10.0


def smoothed(values: np.ndarray, accuracy: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Positions that balance nearness to what was measured and short steps.

    Minimises the squares of ``(x - value) / accuracy`` and of the steps
    ``(x[i + 1] - x[i]) / reach[i]``.  ``values`` has a row for each point and a
    column for each coordinate.  Each position depends on its neighbours only,
    so one pass forward gathers what comes before a point, and one pass back
    what comes after.
    """
    trust, tie = accuracy ** -2.0, reach ** -2.0
    middle = values.mean(axis=0)  # differences from it lose no digits
    known, total = trust.copy(), (values - middle) * trust[:, None]
    for i in range(1, len(values)):
        # What is known of the point before, weakened by the step from it.
        share = tie[i - 1] / (known[i - 1] + tie[i - 1])
        known[i] += known[i - 1] * share
        total[i] += total[i - 1] * share
    x = total
    x[-1] /= known[-1]
    for i in range(len(values) - 2, -1, -1):
        x[i] = (x[i] + tie[i] * x[i + 1]) / (known[i] + tie[i])
    return x + middle


def smoothed_lists(trips: tuple[pa.Array, ...], speed: float) -> pa.Array:
    """Smoothed positions of trips given as lists of latitude, longitude, accuracy and timestamp.

    They stay in arrays, as a Python object for each point would take many times their memory.
    """
    found = [np.empty((0, 2))]
    for trip in zip(*trips, strict=True):
        lat, lon, acc, ts = (c.values.to_numpy(zero_copy_only=False) for c in trip)
        found.append(smoothed(np.stack([lat, lon], axis=1), acc, speed * np.maximum(np.diff(ts), 1)))
    ends = np.cumsum([len(x) for x in found], dtype=np.int32)
    both = np.concatenate(found)
    positions = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["latitude", "longitude"])
    return pa.ListArray.from_arrays(pa.array(ends), positions)


def smoothed_trips(sequenced: DataFrame, speed: float = 15.0, gap_seconds: int = 300) -> DataFrame:
    """One row per point of each trip: id, start_ts, pos, timestamp, and smoothed latitude and longitude.

    ``sequenced`` has ``accuracy_m``; where it is null, not finite or not
    positive, 10 m are assumed.  The faster devices are, at ``speed`` in metres a
    second, and the longer they are silent, the less a point tells of the next.
    Points equal in time and position are ordered by accuracy.
    """
    given = F.col("accuracy_m")
    accuracy = F.when((given > 0) & (given < float("inf")), given).otherwise(UNKNOWN_ACCURACY_M)
    point = F.struct("time_ms", "lon_d", "lat_d", accuracy.alias("accuracy"), "timestamp", widen_coord("latitude").alias("latitude"), widen_coord("longitude").alias("longitude"))
    trips = trip_points(sequenced, gap_seconds).groupBy("id", "segment").agg(F.sort_array(F.collect_list(point)).alias("points"))

    def run(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for column in columns:
            yield smoothed_lists(column, speed)

    fields = (f"points.{c}" for c in ("latitude", "longitude", "accuracy", "timestamp"))
    positions = F.arrow_udf(run, "array<struct<latitude: double, longitude: double>>").asNondeterministic()(*fields)
    both = trips.select("id", "points.timestamp", positions.alias("x"))
    return both.select("id", F.get("timestamp", F.lit(0)).alias("start_ts"), F.posexplode(F.arrays_zip("timestamp", "x")).alias("pos", "p")).select(
        "id", "start_ts", "pos", "p.timestamp", "p.x.latitude", "p.x.longitude")
