"""Jobs that write datasets, run over a folder of fleet tables.

Each function takes a session and the table folder, writes its outputs to
a fresh folder under the session's shared checkpoint directory (see
:mod:`tripline.sources.workspace`), or to ``out`` when given, and returns
the main output read back from storage, so what is returned is what a
downstream job would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import areas as area_ops
from tripline.operators import quality, sharing
from tripline.operators.fixes import split_invalid_fixes, wgs84_filter
from tripline.operators.trajectories import build_trajectories, sequence_fixes
from tripline.plans import batch
from tripline.plans.fleet import areas, devices, fixes
from tripline.schemas import DEFAULT_BOX_TEXT, FIXES_SCHEMA
from tripline.sources import feed
from tripline.sources.files import (
    join_path,
    read_table,
    scan_staged,
    scan_trajectories,
    write_fixes,
    write_trajectories,
)
from tripline.sources.workspace import new_run_folder

FEED_DIR = "feed"
CLEAN_FIXES_DIR = "clean-fixes"
CURATED_FIXES_DIR = "curated-fixes"
QUARANTINED_FIXES_DIR = "quarantined-fixes"
REPAIRED_FIXES_DIR = "repaired-fixes"
SHAREABLE_TRIPS_DIR = "shareable-trips"
VALID_AREAS_DIR = "valid-areas"
QUARANTINED_AREAS_DIR = "quarantined-areas"


def write_fixes_job(spark: SparkSession, folder: str, fmt: str = "parquet", out: str | None = None) -> DataFrame:
    """Write every fix to ``<out>/filtered-fcd`` and read it back with the fixes schema."""
    out = out or new_run_folder(spark, "write-fixes")
    write_fixes(fixes(spark, folder), out, fmt)
    return scan_staged(spark, out, fmt)


def filter_fcd_stage(spark: SparkSession, folder: str, fmt: str = "parquet",
                     box: str = DEFAULT_BOX_TEXT, out: str | None = None) -> DataFrame:
    """Stage one over the fixes table; returns the staged fixes read back."""
    out = out or new_run_folder(spark, "filter-stage")
    batch.filter_fcd_stage(fixes(spark, folder), out, fmt, box)
    return scan_staged(spark, out, fmt)


def scan_staged_fixes(spark: SparkSession, folder: str, fmt: str = "json",
                      out: str | None = None) -> DataFrame:
    """Stage one with the default box, then the staged folder read back with its schema."""
    out = out or new_run_folder(spark, "staged")
    batch.filter_fcd_stage(fixes(spark, folder), out, fmt, DEFAULT_BOX_TEXT)
    return scan_staged(spark, out, fmt, FIXES_SCHEMA)


def write_trajectories_job(spark: SparkSession, folder: str, fmt: str = "parquet",
                           out: str | None = None) -> DataFrame:
    """Trips of the whole fixes table written to ``<out>/trajectories`` and read back."""
    out = out or new_run_folder(spark, "write-trajectories")
    write_trajectories(build_trajectories(fixes(spark, folder)), out, fmt)
    return scan_trajectories(spark, out, fmt)


def trajectories_stage(spark: SparkSession, folder: str, fmt: str = "parquet",
                       out: str | None = None) -> DataFrame:
    """Stage one with the default box, then stage two; returns the trips read back."""
    out = out or new_run_folder(spark, "two-stage")
    batch.filter_fcd_stage(fixes(spark, folder), out, fmt, DEFAULT_BOX_TEXT)
    return batch.trajectories_stage(spark, out, fmt)


def quarantine_invalid_fixes(spark: SparkSession, folder: str, fmt: str = "parquet",
                             out: str | None = None) -> DataFrame:
    """Write clean and quarantined fixes side by side; returns the quarantine read back."""
    out = out or new_run_folder(spark, "fix-quarantine")
    clean, bad = split_invalid_fixes(fixes(spark, folder))
    clean.write.mode("overwrite").format(fmt).save(join_path(out, CLEAN_FIXES_DIR))
    bad.write.mode("overwrite").format(fmt).save(join_path(out, QUARANTINED_FIXES_DIR))
    return spark.read.format(fmt).schema(FIXES_SCHEMA).load(join_path(out, QUARANTINED_FIXES_DIR))


def curate_fixes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write curated fixes, and the unusable rows unchanged beside them; returns the curated ones read back."""
    out = out or new_run_folder(spark, "curated")
    clean, bad = split_invalid_fixes(fixes(spark, folder))
    bad.write.mode("overwrite").parquet(join_path(out, QUARANTINED_FIXES_DIR))
    curated, path = quality.curate_fixes(clean, devices(spark, folder)), join_path(out, CURATED_FIXES_DIR)
    curated.write.mode("overwrite").parquet(path)
    return spark.read.schema(curated.schema).parquet(path)


def repair_fixes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the fixes with times and axes repaired, all columns kept; returns what can have changed, read back."""
    repaired, path = quality.repair_fixes(fixes(spark, folder)), join_path(out or new_run_folder(spark, "repaired"), REPAIRED_FIXES_DIR)
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path).select(
        "device_id", "time", "latitude", "longitude", "received_at", "time_repaired", "axes_swapped")


def shareable_trips(spark: SparkSession, folder: str, min_devices: int = 3, out: str | None = None) -> DataFrame:
    """Write the parts of trips that can be given to others, without ids; returns them read back."""
    trips = sharing.shareable_trips(sequence_fixes(wgs84_filter(fixes(spark, folder))), min_devices)
    path = join_path(out or new_run_folder(spark, "shareable"), SHAREABLE_TRIPS_DIR)
    trips.write.mode("overwrite").parquet(path)
    return spark.read.schema(trips.schema).parquet(path)


def area_box_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write areas with invalid box text aside and the valid ones for later jobs."""
    out = out or new_run_folder(spark, "area-quarantine")
    valid, bad = area_ops.split_areas(areas(spark, folder))
    bad.write.mode("overwrite").parquet(join_path(out, QUARANTINED_AREAS_DIR))
    valid.write.mode("overwrite").parquet(join_path(out, VALID_AREAS_DIR))
    return spark.read.parquet(join_path(out, QUARANTINED_AREAS_DIR)).select("area_id", "name", "bbox")


def ingest_feed(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Parse the vendor feed lines into typed fixes and a quarantine; returns the folder that holds both."""
    path = join_path(out or new_run_folder(spark, "feed"), FEED_DIR)
    feed.write_feed(feed.parse_feed_lines(read_table(spark, folder, "feed_lines")), path)
    return path


def ingest_feed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed fixes parsed from the vendor feed lines, read back from storage."""
    return feed.read_feed(spark, ingest_feed(spark, folder, out), valid=True)


def feed_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Vendor feed lines that cannot become fixes, with a reason, read back."""
    return feed.read_feed(spark, ingest_feed(spark, folder, out), valid=False)


def feed_trajectories(spark: SparkSession, folder: str, box: str = DEFAULT_BOX_TEXT,
                      fmt: str = "parquet", out: str | None = None) -> DataFrame:
    """The whole job on vendor feeds: parse, quarantine, filter to the box, build trips."""
    out = out or new_run_folder(spark, "feed-job")
    batch.filter_fcd_stage(ingest_feed_lines(spark, folder, out), out, fmt, box)
    return batch.trajectories_stage(spark, out, fmt)
