"""Vendor CSV feeds stored one line per row: typed fixes and a quarantine.

Each received file keeps its own header, so column order differs by vendor
(some put longitude first, some lead with the time).  Line 1 of every file
is its header: a leading byte-order mark and one trailing carriage return
are dropped and the names bind columns.  Every later line is either a
valid fix or goes to the quarantine with a reason, exactly once.

A line is valid when, after dropping one trailing carriage return, it
splits on commas into exactly the header's number of fields and, with
spaces trimmed from every field and one pair of surrounding double quotes
removed from the id: the id is not empty; the time is an optional minus
and digits that fit a bigint; latitude and longitude are an optional
minus, digits and an optional fraction.  Ranges are not checked, and the
text ``null`` is an ordinary id.

Plan: headers (one row per file) are joined to lines by file name.  The
header table is broadcast when its counted size is small; otherwise a
shuffle join runs, where adaptive execution splits a file holding a large
share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tripline.schemas import FEED_FIXES_SCHEMA, FEED_QUARANTINE_SCHEMA

REQUIRED_FEED_COLUMNS = ("device_id", "time", "latitude", "longitude")
HEADER_BROADCAST_MAX_ROWS = 200_000

# One number of a coordinate field, and one of a time field.
_DECIMAL = r"^-?[0-9]+(\.[0-9]*)?\z"
_INTEGER = r"^-?[0-9]+\z"

# Quarantine reasons.
REASON_NO_HEADER = "file has no header line"
REASON_HEADER_COLUMNS = "header lacks device_id, time, latitude or longitude"
REASON_EMPTY = "empty line"
REASON_REPEATED_HEADER = "repeated header"
REASON_FIELD_COUNT = "wrong field count"
REASON_EMPTY_ID = "empty device id"
REASON_BAD_TIME = "time is not integer epoch milliseconds"
REASON_BAD_COORDINATE = "latitude or longitude is not a plain decimal"


def _drop_one_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - F.lit(1))).otherwise(text)


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text, field count and 1-based positions of the required names."""
    text = _drop_one_cr(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    heads = lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("__file"), text.alias("__header"))
    names = F.transform(F.split(F.col("__header"), ",", -1), lambda x: F.trim(x))
    return heads.select(
        "__file", "__header",
        F.size(names).alias("__n_fields"),
        *[F.array_position(names, c).cast("int").alias(f"__pos_{c}") for c in REQUIRED_FEED_COLUMNS],
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every line after each file's first, typed, with a quarantine reason.

    Output columns: file_name, line_no, line, device_id, time, latitude,
    longitude, reason.  ``reason`` is null exactly for valid lines.
    """
    heads = _headers(lines)
    n_files = heads.count()
    if n_files <= HEADER_BROADCAST_MAX_ROWS:
        heads = F.broadcast(heads)
    body = lines.where(F.col("line_no") != 1)
    j = body.join(heads, body["file_name"] == heads["__file"], "left")
    j = j.withColumn("__t", _drop_one_cr(F.col("line"))).withColumn("__f", F.split(F.col("__t"), ",", -1))

    def field(name: str) -> Column:
        pos = F.col(f"__pos_{name}")
        return F.when(pos > 0, F.trim(F.try_element_at(F.col("__f"), pos)))

    raw_id = field("device_id")
    dev = F.regexp_replace(raw_id, r'^"(.*)"\z', "$1")
    j = (j.withColumn("__id", dev).withColumn("__time", field("time"))
         .withColumn("__lat", field("latitude")).withColumn("__lon", field("longitude")))
    has_cols = F.lit(True)
    for c in REQUIRED_FEED_COLUMNS:
        has_cols = has_cols & (F.col(f"__pos_{c}") > 0)
    bigint_time = F.expr("try_cast(__time AS BIGINT)")
    reason = (
        F.when(F.col("__file").isNull(), F.lit(REASON_NO_HEADER))
        .when(~has_cols, F.lit(REASON_HEADER_COLUMNS))
        .when(F.col("__t") == "", F.lit(REASON_EMPTY))
        .when(F.regexp_replace(F.col("__t"), "^\ufeff", "") == F.col("__header"), F.lit(REASON_REPEATED_HEADER))
        .when(F.size("__f") != F.col("__n_fields"), F.lit(REASON_FIELD_COUNT))
        .when(F.col("__id") == "", F.lit(REASON_EMPTY_ID))
        .when(~(F.col("__time").rlike(_INTEGER) & bigint_time.isNotNull()), F.lit(REASON_BAD_TIME))
        .when(~(F.col("__lat").rlike(_DECIMAL) & F.col("__lon").rlike(_DECIMAL)), F.lit(REASON_BAD_COORDINATE))
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select(
        "file_name", "line_no", "line",
        F.when(ok, F.col("__id")).alias("device_id"),
        F.when(ok, bigint_time).alias("time"),
        F.when(ok, F.col("__lat").cast("double")).alias("latitude"),
        F.when(ok, F.col("__lon").cast("double")).alias("longitude"),
        "reason",
    )


def write_feed(parsed: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write parsed lines in one pass, valid and quarantined ones in partitions of their own."""
    valid = F.col("reason").isNull()
    rows = parsed.withColumn("line", F.when(~valid, F.col("line"))).withColumn("valid", valid)
    rows.write.mode("overwrite").format(fmt).partitionBy("valid").save(path)


def read_feed(spark: SparkSession, path: str, valid: bool, fmt: str = "parquet") -> DataFrame:
    """Typed fixes, or else the quarantine, from the folder of ``write_feed`` or a folder of such folders."""
    schema = FEED_FIXES_SCHEMA if valid else FEED_QUARANTINE_SCHEMA
    rows = spark.read.format(fmt).schema(StructType([*schema.fields, StructField("valid", BooleanType())])).load(path)
    return rows.where(F.col("valid") == valid).select(*schema.fieldNames())


def feed_fixes(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed fixes: file_name, line_no, device_id, time, latitude, longitude."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "device_id", "time", "latitude", "longitude")


def feed_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their text and reason: file_name, line_no, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
