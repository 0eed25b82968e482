"""Bounding boxes: the text format, its validation and parsing, and containment.

A box is ``minX,minY,maxX,maxY`` where X is longitude and Y is latitude.  It
is closed on all four edges and planar: a box whose minimum exceeds its
maximum contains nothing, so no box wraps around the antimeridian.

Box texts usually live in a table (one row per named area), so validation
and parsing are column expressions that run on the executors.  A single box
passed to a job as a parameter is checked on the driver with the same
grammar before any data is read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One box number: optional ASCII minus, one or more ASCII digits, then
# optionally a dot and zero or more digits ("12." and "007" are valid).
_NUMBER = r"-?[0-9]+(?:\.[0-9]*)?"

# Four numbers separated by single commas, nothing before or after.
BOX_GRAMMAR = rf"{_NUMBER},{_NUMBER},{_NUMBER},{_NUMBER}"

# The same grammar anchored for Java's find semantics; \z refuses a
# trailing line break, which $ would let through.
_BOX_REGEX_JVM = rf"^{BOX_GRAMMAR}\z"


class InvalidBoxError(ValueError):
    """Raised when a box text breaks the box format."""


@dataclass(frozen=True)
class BoundingBox:
    """A closed longitude/latitude rectangle used as a job parameter."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float

    @classmethod
    def from_text(cls, text: str) -> "BoundingBox":
        """Parse ``minX,minY,maxX,maxY``; raise InvalidBoxError if malformed.

        Range and order are not checked: an inverted box is valid text and
        simply matches nothing.
        """
        if not is_valid_box_text(text):
            raise InvalidBoxError(f"invalid bounding box text: {text!r}")
        a, b, c, d = (float(v) for v in text.split(","))
        return cls(a, b, c, d)

    @classmethod
    def coerce(cls, box: "BoundingBox | str | tuple") -> "BoundingBox":
        if isinstance(box, BoundingBox):
            return box
        if isinstance(box, str):
            return cls.from_text(box)
        return cls(*(float(v) for v in box))

    def contains(self, lon: Column | str, lat: Column | str) -> Column:
        """Column: true when (lon, lat) lies inside this box, never null."""
        return F.coalesce(self.predicate(lon, lat), F.lit(False))

    def predicate(self, lon: Column | str, lat: Column | str) -> Column:
        """Filter condition: four literal range tests, null for null input.

        A filter drops null and false alike, and this bare form is what the
        optimizer turns into range filters at the file scan (row groups
        whose statistics lie outside the box are skipped).
        """
        return _inside(_col(lon), _col(lat), F.lit(self.min_x), F.lit(self.min_y),
                       F.lit(self.max_x), F.lit(self.max_y))


def is_valid_box_text(text: str | None) -> bool:
    """Driver-side check of one box text with the column grammar."""
    return text is not None and re.fullmatch(BOX_GRAMMAR, text) is not None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def box_contains(lon, lat, min_x, min_y, max_x, max_y) -> Column:
    """Closed rectangle test on doubles, false (not null) for null input.

    NaN sorts above every number in Spark, so NaN fails the upper bound and
    never matches.  Bounds may be columns, which lets one expression test a
    fix against the box of the area it was paired with.
    """
    return F.coalesce(_inside(_col(lon), _col(lat), _col(min_x), _col(min_y), _col(max_x), _col(max_y)),
                      F.lit(False))


def _inside(lon: Column, lat: Column, min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    return (lon >= min_x) & (lon <= max_x) & (lat >= min_y) & (lat <= max_y)


def bbox_is_valid(text: Column | str) -> Column:
    """Column: true when the text is four plain comma-separated decimals.

    Null and empty texts give false; the result is never null.
    """
    return F.coalesce(_col(text).rlike(_BOX_REGEX_JVM), F.lit(False))


def bbox_bounds(text: Column | str, strict: bool = True) -> Column:
    """Column: struct<min_x, min_y, max_x, max_y> of doubles from box text.

    Valid numbers are taken as written, neither range-checked nor
    reordered.  An invalid text fails the query when ``strict`` and gives
    null bounds otherwise.
    """
    text = _col(text)
    parts = F.split(text, ",")
    bounds = F.struct(
        parts.getItem(0).cast("double").alias("min_x"),
        parts.getItem(1).cast("double").alias("min_y"),
        parts.getItem(2).cast("double").alias("max_x"),
        parts.getItem(3).cast("double").alias("max_y"),
    )
    valid = bbox_is_valid(text)
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("invalid bounding box text: "), F.coalesce(text, F.lit("null")))
        )
        return F.when(valid, bounds).otherwise(failure.cast(BOUNDS_TYPE))
    return F.when(valid, bounds)


BOUNDS_TYPE = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("min_x", "min_y", "max_x", "max_y")]
)
