"""Where devices were at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.sequencing import BROADCAST_MAX_ROWS, with_next
from tripline.sources.workspace import ensure_checkpoint_dir


def latest_positions(points: DataFrame) -> DataFrame:
    """The last point of every device, in the order of time, longitude and latitude: id, time, latitude, longitude.

    The latest time of each device is found first, which takes memory for
    devices and not for points.  Only points of that time are then compared.
    """
    ensure_checkpoint_dir(points.sparkSession)
    newest = points.groupBy(F.col("id").alias("__id")).agg(F.max("time_ms").alias("__newest")).checkpoint()
    if newest.count() <= BROADCAST_MAX_ROWS:
        newest = F.broadcast(newest)
    latest = points.join(newest, points["id"].eqNullSafe(newest["__id"]) & (points["time_ms"] == newest["__newest"]), "left_semi")
    last = F.max(F.struct(F.col("time_ms").alias("time"), F.col("lon_d").alias("longitude"), F.col("lat_d").alias("latitude")))
    return latest.groupBy("id").agg(last.alias("last")).select("id", "last.time", "last.latitude", "last.longitude")


def positions_at_times(sequenced: DataFrame, step_s: int = 60, gap_seconds: int = 300) -> DataFrame:
    """Each device's position at all multiples of ``step_s``: id, ts, latitude, longitude.

    Between two fixes less than ``gap_seconds`` apart, a device moves in a
    straight line at one speed.  A fix on the very time counts in any case, the
    last one if there are several.  Longer silences have no rows and cost
    nothing.
    """
    step = step_s * 1000
    points = with_next(sequenced, "time_ms", "lat_d", "lon_d")
    time, after = F.col("time_ms"), F.col("next.time_ms")
    on_time = (F.pmod(time, F.lit(step)) == 0) & F.coalesce(after > time, F.lit(True))
    first = F.try_add(F.try_subtract(time, F.pmod(time, F.lit(step))), F.lit(step))
    between = F.when((F.col("next_gap_s") < gap_seconds) & (first < after), F.sequence(first, after - 1, F.lit(step).cast("long")))
    at = F.explode(F.concat(F.when(on_time, F.array(time)).otherwise(F.array().cast("array<long>")), F.coalesce(between, F.array().cast("array<long>"))))
    share = F.when(F.col("at") > time, (F.col("at") - time) / (after - time)).otherwise(0.0)

    def moved(c: str) -> F.Column:
        return F.col(c) + F.coalesce(F.col(f"next.{c}") - F.col(c), F.lit(0.0)) * share

    return points.select("*", at.alias("at")).select(
        "id", F.call_function("div", F.col("at"), F.lit(1000).cast("long")).alias("ts"), moved("lat_d").alias("latitude"), moved("lon_d").alias("longitude"))
