"""The two-stage batch job: raw fixes to staged fixes to trajectories.

Stage one keeps the fixes inside a bounding box, with every column, and
writes them to ``<out>/filtered-fcd``.  Stage two reads that folder back
with its known schema, builds trajectories and writes them to
``<out>/trajectories``.  The stages are linked only through the staged
files, so a job stopped after stage one can be finished later from them
without reading the raw input again.

Every argument is checked before anything is read or written: the box text
must be valid and the format must be able to hold nested trajectories.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.bbox import BoundingBox
from tripline.operators.fixes import bbox_filter
from tripline.operators.sequencing import SplitPolicy
from tripline.operators.trajectories import build_trajectories
from tripline.schemas import DEFAULT_BOX_TEXT, FIXES_SCHEMA, fix_columns
from tripline.sources.files import (
    STAGED_FIXES_DIR,
    check_fixes_format,
    check_trajectory_format,
    join_path,
    path_exists,
    scan_csv,
    scan_staged,
    scan_trajectories,
    write_fixes,
    write_trajectories,
)


STAGE_ONE_DIR = "stage-one"


def _description(fmt: str, box: BoundingBox, cols: dict[str, str]) -> str:
    return json.dumps({"format": fmt, "box": dataclasses.astuple(box), "columns": fix_columns(**cols).fieldNames()})


def stage_one_done(spark: SparkSession, out: str, fmt: str, box: str | BoundingBox = DEFAULT_BOX_TEXT, **cols: str) -> bool:
    """True when ``<out>/filtered-fcd`` was finished with this format, box and column names."""
    note = join_path(out, STAGE_ONE_DIR)
    if not all(path_exists(spark, join_path(p, "_SUCCESS")) for p in (note, join_path(out, STAGED_FIXES_DIR))):
        return False
    return [r[0] for r in spark.read.text(note).collect()] == [_description(fmt, BoundingBox.coerce(box), cols)]


def filter_fcd_stage(fixes: DataFrame, out: str, fmt: str = "parquet", box: str | BoundingBox = DEFAULT_BOX_TEXT,
                     **cols: str) -> DataFrame:
    """Stage one: write the fixes inside ``box`` to ``<out>/filtered-fcd``.

    Returns the kept rows as a DataFrame (not re-read).  The box test reads
    only longitude and latitude, so its bounds reach the scan as pushed
    filters.  ``cols`` names columns that differ from the usual ones
    (``id_col``, ``time_col``, ``lon_col``, ``lat_col``).  A note of format,
    box and names, written last, lets a restart tell whether the stage fits.
    """
    box = BoundingBox.coerce(box)
    check_fixes_format(fmt)
    names = fix_columns(**cols).fieldNames()
    missing = [c for c in names if c not in fixes.columns]
    if missing:
        raise ValueError(f"fixes lack columns {missing}")
    note = fixes.sparkSession.createDataFrame([("unfinished",)], "value string").coalesce(1)
    note.write.mode("overwrite").text(join_path(out, STAGE_ONE_DIR))
    kept = bbox_filter(fixes, box, names[3], names[2])
    write_fixes(kept, out, fmt)
    note.select(F.lit(_description(fmt, box, cols)).alias("value")).write.mode("overwrite").text(join_path(out, STAGE_ONE_DIR))
    return kept


def trajectories_stage(spark: SparkSession, out: str, fmt: str = "parquet", gap_seconds: int = 300, min_points: int = 2,
                       keep_last: bool = False, policy: SplitPolicy | None = None, **cols: str) -> DataFrame:
    """Stage two: staged fixes to ``<out>/trajectories``, returned as read back.

    Of the staged fixes only the four needed columns are read, with known
    types, so an empty stage gives an empty output instead of a schema error.
    """
    check_trajectory_format(fmt)
    staged = scan_staged(spark, out, fmt, fix_columns(**cols))
    trajectories = build_trajectories(staged, gap_seconds, min_points, keep_last, policy, **cols)
    write_trajectories(trajectories, out, fmt)
    return scan_trajectories(spark, out, fmt)


def read_raw_fixes(spark: SparkSession, input_path: str, multi_line: bool | None = None, **cols: str) -> DataFrame:
    """Raw CSV fixes: the four needed columns, typed, and any others that the files have."""
    needed = fix_columns(**cols)
    others = [f for f in FIXES_SCHEMA.fields if f.name not in needed.fieldNames()]
    return scan_csv(spark, input_path, StructType([*needed.fields, *others]), multi_line, tuple(needed.fieldNames()))


def run_fcd_job(spark: SparkSession, input_path: str, out: str, fmt: str = "json", box: str = DEFAULT_BOX_TEXT,
                policy: SplitPolicy | None = None, multi_line: bool | None = None, **cols: str) -> DataFrame:
    """The whole job from raw CSV fixes; rerunning replaces both outputs.

    The CSV needs a header and the four columns of id, time, longitude and
    latitude, under the usual names or those in ``cols``, in any order.
    ``multi_line`` is that of :func:`~tripline.sources.files.scan_csv`.  Returns ``<out>/trajectories`` read back.
    """
    box = BoundingBox.coerce(box)
    check_trajectory_format(fmt)
    filter_fcd_stage(read_raw_fixes(spark, input_path, multi_line, **cols), out, fmt, box, **cols)
    return trajectories_stage(spark, out, fmt, policy=policy, **cols)


def resume_fcd_job(spark: SparkSession, input_path: str, out: str, fmt: str = "json", box: str = DEFAULT_BOX_TEXT,
                   policy: SplitPolicy | None = None, multi_line: bool | None = None, **cols: str) -> DataFrame:
    """Finish a job, skipping stage one when it was finished with the same arguments.

    Whatever a stopped run left in ``<out>/trajectories`` is replaced; the
    staged fixes are left untouched when stage one is skipped.
    """
    check_trajectory_format(fmt)
    if stage_one_done(spark, out, fmt, box, **cols):
        return trajectories_stage(spark, out, fmt, policy=policy, **cols)
    return run_fcd_job(spark, input_path, out, fmt, box, policy, multi_line, **cols)
