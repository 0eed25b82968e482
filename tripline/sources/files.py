"""Readers and writers of fixes, staged fixes and trajectories.

The batch job stages filtered fixes in ``<out>/filtered-fcd`` and writes
trajectories to ``<out>/trajectories``, both replaced on every run.  The
staged format is the caller's choice; reading back always applies the
known schema, so nothing is re-inferred (no widening, no reordering, no
second scan for inference) and an empty stage reads as zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.schemas import FIXES_SCHEMA, TRAJECTORY_SCHEMA

STAGED_FIXES_DIR = "filtered-fcd"
TRAJECTORIES_DIR = "trajectories"

# Formats that can hold the flat fixes, and those that can hold nested trajectories.
FIXES_FORMATS = ("json", "parquet", "orc", "csv")
TRAJECTORY_FORMATS = ("json", "parquet", "orc")

# Stands for quoted empty text while a CSV file is read, where plain empty fields are null.
EMPTY_MARK = "\u0001empty\u0001"

# Text timestamps keep microseconds and an explicit offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class UnsupportedFormatError(ValueError):
    """Raised for an output format that cannot hold the dataset."""


def join_path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def check_fixes_format(fmt: str) -> str:
    if fmt not in FIXES_FORMATS:
        raise UnsupportedFormatError(f"fixes cannot be written as {fmt!r}; use one of {FIXES_FORMATS}")
    return fmt


def check_trajectory_format(fmt: str) -> str:
    if fmt not in TRAJECTORY_FORMATS:
        raise UnsupportedFormatError(
            f"trajectories are nested and cannot be written as {fmt!r}; use one of {TRAJECTORY_FORMATS}"
        )
    return fmt


def _text_options(fmt: str) -> dict:
    if fmt == "csv":
        # Keep white space inside values; mark nulls as empty fields.
        return {"header": "true", "timestampFormat": TEXT_TIMESTAMP_FORMAT,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "multiLine": "true", "escape": '"'}
    if fmt == "json":
        return {"timestampFormat": TEXT_TIMESTAMP_FORMAT}
    return {}


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some line of the CSV files ends within quotes.

    Quotes within a quoted value are doubled, so such a line has an odd number.
    """
    n_quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(n_quotes % 2 == 1)).first()[0])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool | None = None, required: tuple[str, ...] | None = None) -> DataFrame:
    """Read a folder of CSV fixes that start with a header row.

    Columns bind by header name, never by position, so files whose columns
    come in another order read the same.  With ``schema`` every named
    column is cast to its type and other columns stay text; without it types
    are inferred from the text (one extra pass over the input).  The files must
    have the ``required`` columns, by default all of ``schema``.  Quoted empty
    text stays empty text, and an empty field is null.

    Large files are split across tasks, unless values hold quoted line
    breaks: then each file is read by one task.  One pass over the lines finds
    out; callers that know can pass ``multi_line`` and save it.
    """
    if multi_line is None:
        multi_line = has_quoted_breaks(spark, path)
    reader = spark.read.options(**_text_options("csv")).option("multiLine", str(multi_line).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    raw = reader.option("inferSchema", "false").option("emptyValue", EMPTY_MARK).csv(path)
    missing = [c for c in (required or schema.fieldNames()) if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV input at {path} lacks columns {missing}")
    types = {f.name: f.dataType for f in schema.fields}

    def typed(name: str) -> F.Column:
        value, kind = raw[name], types.get(name, T.StringType())
        if isinstance(kind, T.StringType):
            return F.when(value == EMPTY_MARK, F.lit("")).otherwise(value).alias(name)
        return F.nullif(value, F.lit(EMPTY_MARK)).cast(kind).alias(name)

    return raw.select(*[typed(c) for c in raw.columns])


def write_fixes(fixes: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Replace ``<base>/filtered-fcd`` with ``fixes``; unpartitioned, header on for CSV."""
    check_fixes_format(fmt)
    path = join_path(base, STAGED_FIXES_DIR)
    fixes.write.mode("overwrite").format(fmt).options(**_text_options(fmt)).save(path)
    return path


def scan_staged(spark: SparkSession, base: str, fmt: str = "parquet",
                schema: T.StructType = FIXES_SCHEMA) -> DataFrame:
    """Read ``<base>/filtered-fcd`` back with the known schema.

    A missing folder is an error; an empty one gives zero rows with the
    schema's columns.
    """
    check_fixes_format(fmt)
    path = join_path(base, STAGED_FIXES_DIR)
    if fmt == "csv":
        return scan_csv(spark, path, schema).select(*schema.fieldNames())
    return spark.read.format(fmt).options(**_text_options(fmt)).schema(schema).load(path)


def write_trajectories(trajectories: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Replace ``<base>/trajectories`` with one nested row per trajectory.

    CSV and text cannot hold nested points and are refused before writing.
    """
    check_trajectory_format(fmt)
    path = join_path(base, TRAJECTORIES_DIR)
    trajectories.write.mode("overwrite").format(fmt).options(**_text_options(fmt)).save(path)
    return path


def scan_trajectories(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<base>/trajectories`` with the trajectory schema."""
    check_trajectory_format(fmt)
    path = join_path(base, TRAJECTORIES_DIR)
    return spark.read.format(fmt).options(**_text_options(fmt)).schema(TRAJECTORY_SCHEMA).load(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables stored as ``<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))
