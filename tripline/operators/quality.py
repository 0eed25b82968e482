"""Data-quality checks over raw fixes and the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.sequencing import BROADCAST_MAX_ROWS
from tripline.schemas import ID_COL, LAT_COL, LON_COL, TIME_COL
from tripline.sources.workspace import ensure_checkpoint_dir

# The checks of the fix validation report, in report order.
FIX_CHECKS = (
    "null_device_id",
    "null_time",
    "null_coordinate",
    "nan_coordinate",
    "out_of_range",
    "null_island",
)


def fix_check_columns(id_col: str = ID_COL, time_col: str = TIME_COL, lon_col: str = LON_COL,
                      lat_col: str = LAT_COL) -> dict[str, F.Column]:
    """One boolean column per check; a row may meet several."""
    lon, lat = F.col(lon_col), F.col(lat_col)
    known = lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
    return {
        "null_device_id": F.col(id_col).isNull(),
        "null_time": F.col(time_col).isNull(),
        "null_coordinate": lon.isNull() | lat.isNull(),
        "nan_coordinate": F.coalesce(F.isnan(lon), F.lit(False)) | F.coalesce(F.isnan(lat), F.lit(False)),
        "out_of_range": known & ((lat < -90.0) | (lat > 90.0) | (lon < -180.0) | (lon > 180.0)),
        "null_island": F.coalesce((lat == 0.0) & (lon == 0.0), F.lit(False)),
    }


def fix_validation_report(fixes: DataFrame, **cols) -> DataFrame:
    """Rows failing each check: (check_name, n), always every check.

    One pass with one partial aggregate; the single result row is turned
    into one row per check.
    """
    checks = fix_check_columns(**cols)
    counts = fixes.agg(*[F.count_if(checks[name]).alias(name) for name in FIX_CHECKS])
    stacked = ", ".join(f"'{name}', `{name}`" for name in FIX_CHECKS)
    return counts.select(F.expr(f"stack({len(FIX_CHECKS)}, {stacked}) AS (check_name, n)")) \
        .select("check_name", F.col("n").cast("bigint"))


def duplicate_fix_report(fixes: DataFrame, id_col: str = ID_COL, time_col: str = TIME_COL,
                         lon_col: str = LON_COL, lat_col: str = LAT_COL) -> DataFrame:
    """Per device: rows, exact repeats and repeats of the same fix.

    ``n_exact_repeats`` is rows minus distinct rows over all columns;
    ``n_same_fix`` is rows minus distinct (time, latitude, longitude).
    Grouping treats null as equal to null and NaN as equal to NaN.  Three
    chained aggregations, each reducing before it shuffles: whole rows,
    then fixes, then devices.
    """
    rows = fixes.groupBy(*fixes.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_fix = rows.groupBy(id_col, time_col, lat_col, lon_col).agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct_rows"))
    return per_fix.groupBy(F.col(id_col).alias("id")).agg(
        F.sum("__rows").alias("n_rows"),
        (F.sum("__rows") - F.sum("__distinct_rows")).alias("n_exact_repeats"),
        (F.sum("__rows") - F.count(F.lit(1))).alias("n_same_fix"),
    ).select("id", *[F.col(c).cast("bigint") for c in ("n_rows", "n_exact_repeats", "n_same_fix")])


def repaired_ids(fixes: DataFrame, devices: DataFrame) -> DataFrame:
    """Unregistered device ids that are one registered id but for case and outer spaces: (written, registered).

    Ids are made distinct before the join, so its size follows the number of
    devices, not that of fixes.
    """
    plain = F.lower(F.trim("device_id"))
    registry = devices.select("device_id").where("device_id is not null").distinct()
    single = registry.groupBy(plain.alias("plain")).agg(F.min("device_id").alias("registered"), F.count(F.lit(1)).alias("n")).where("n = 1")
    unknown = fixes.select("device_id").distinct().join(registry, "device_id", "left_anti")
    return unknown.select(F.col("device_id").alias("written"), plain.alias("plain")).join(single, "plain").select("written", "registered")


def with_registered_ids(fixes: DataFrame, devices: DataFrame) -> DataFrame:
    """The fixes with their ids repaired as :func:`repaired_ids` tells.

    Repairs are few and sent to the fixes, so that those of a large device
    don't meet in one task.
    """
    ensure_checkpoint_dir(fixes.sparkSession)
    repairs = repaired_ids(fixes, devices).checkpoint()
    if repairs.count() <= BROADCAST_MAX_ROWS:
        repairs = F.broadcast(repairs)
    known = fixes.join(repairs, fixes["device_id"] == repairs["written"], "left")
    return known.select(*[F.coalesce("registered", "device_id").alias(c) if c == "device_id" else fixes[c] for c in fixes.columns])


def curate_fixes(fixes: DataFrame, devices: DataFrame) -> DataFrame:
    """Usable fixes under their registered ids, each once: when it was first received and its number of rows.

    Rows with the same id, time and position are one fix; null ids are equal.
    """
    return with_registered_ids(fixes, devices).groupBy("device_id", "time", "latitude", "longitude").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_rows"))


def _strip_lower(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unregistered_devices(fixes: DataFrame, devices: DataFrame, id_col: str = ID_COL,
                         registry_id_col: str = "device_id") -> DataFrame:
    """Device ids that send fixes but have no exact registry row.

    Rows are counted per id before any join, so a hot id costs one row.
    ``near_match`` tells whether trimming white space and lower-casing both
    sides would find a registered id.
    """
    counts = (fixes.where(F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("device_id")).agg(F.count(F.lit(1)).alias("n_rows")))
    registered = devices.select(F.col(registry_id_col).alias("__rid")).where(F.col("__rid").isNotNull())
    missing = counts.join(registered, counts["device_id"] == registered["__rid"], "left_anti")
    normalized = registered.select(_strip_lower(F.col("__rid")).alias("__norm")).distinct()
    near = missing.join(normalized, _strip_lower(missing["device_id"]) == normalized["__norm"], "left")
    return near.select("device_id", F.col("n_rows").cast("bigint"),
                       F.col("__norm").isNotNull().alias("near_match"))


def repair_fixes(fixes: DataFrame, max_days: int = 365) -> DataFrame:
    """The fixes with wrong time units and swapped axes put right, and the flags ``time_repaired`` and ``axes_swapped``.

    A time more than ``max_days`` from its receipt is taken for seconds,
    microseconds or nanoseconds if that brings it within them.  Latitude and
    longitude change places if that is possible and brings the fix nearer to
    the middle of its device's possible positions, the median of each
    coordinate.  Ids that differ in case or outer spaces only are one device, and
    null ids form a group.  Nulls and NaN stay, as do all rows and columns.
    """
    time, received = F.col(TIME_COL), F.unix_micros("received_at").cast("decimal(38,0)")

    def fits(ms: F.Column) -> F.Column:
        return F.abs(ms.cast("decimal(38,0)") * 1000 - received) <= max_days * 86_400_000_000

    others = [F.try_multiply(time, F.lit(1000).cast("long")), *[F.call_function("div", time, F.lit(n).cast("long")) for n in (1000, 1_000_000)]]
    better = F.when(~fits(time), F.coalesce(*[F.when(fits(o), o) for o in others]))

    lat, lon = F.col(LAT_COL), F.col(LON_COL)
    device = F.lower(F.trim(ID_COL))
    centres = fixes.where(lat.between(-90, 90) & lon.between(-180, 180)).groupBy(device.alias("__device")).agg(
        F.median(LAT_COL).alias("__lat"), F.median(LON_COL).alias("__lon"))
    ensure_checkpoint_dir(fixes.sparkSession)
    centres = centres.checkpoint()  # its size is then known, so that Spark sends it to the fixes if it is small
    if centres.count() <= BROADCAST_MAX_ROWS:
        centres = F.broadcast(centres)

    def off(y: F.Column, x: F.Column) -> F.Column:
        return F.hypot(y - F.col("__lat"), x - F.col("__lon"))

    swapped = F.coalesce(lon.between(-90, 90) & lat.between(-180, 180) & (off(lon, lat) < off(lat, lon)), F.lit(False))
    known = fixes.join(centres, device.eqNullSafe(F.col("__device")), "left").select(
        *fixes.columns, better.alias("__time"), swapped.alias("axes_swapped"))
    right = {TIME_COL: F.coalesce("__time", time), LAT_COL: F.when(F.col("axes_swapped"), lon).otherwise(lat),
             LON_COL: F.when(F.col("axes_swapped"), lat).otherwise(lon)}
    return known.select(*[right.get(c, F.col(c)).alias(c) for c in fixes.columns], F.col("__time").isNotNull().alias("time_repaired"), "axes_swapped")
