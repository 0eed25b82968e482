"""Per-device ordering, reporting gaps and segment numbers.

This is the heart of trajectory building.  For every device (or any group
key, such as area and device) the usable points are ordered by time in
milliseconds, then longitude, then latitude on the stored doubles.  Each
point gets its 1-based position ``seq``, the whole seconds since the
previous point ``gap_s`` and a ``segment`` number that grows by one at every
gap of at least ``gap_seconds``.  ``is_last`` marks the segment that holds
the device's final point.

Plan shape.  A window partitioned by the group key does all of this in one
shuffle and one sort.  That alone would put a device with a third of all
rows into one task, so groups larger than ``rows_per_part`` are split into
time parts that are sequenced in parallel.  Parts are ``part_ms`` wide, or
narrower where a group's densest second calls for it.  A small per-part
boundary table (one row per part of a hot group) then carries the
running offsets across parts: the position offset, the gap to the previous
part's last point, and the segment offset.  Ordinary groups keep ``part`` 0
and need no correction, so at small scale the plan is the single-shuffle
window plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.sources.workspace import ensure_checkpoint_dir

# Groups with more rows than this are split into time parts.
DEFAULT_ROWS_PER_PART = 2_000_000

# Widest time part of a split group, in milliseconds; whole seconds.
DEFAULT_PART_MS = 60_000

# Largest boundary or hot-key table that is shipped to every task.
BROADCAST_MAX_ROWS = 500_000

ORDER_COLS = ("time_ms", "lon_d", "lat_d")

SPLIT_METADATA = "tripline.split_groups"


@dataclass(frozen=True)
class SplitPolicy:
    """How large groups are split for parallel sequencing."""

    rows_per_part: int = DEFAULT_ROWS_PER_PART
    part_ms: int = DEFAULT_PART_MS
    broadcast_max_rows: int = BROADCAST_MAX_ROWS


def _null_safe_on(left: DataFrame, right: DataFrame, pairs) -> Column:
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


@dataclass(frozen=True)
class LargeGroups:
    """Groups that are cut into time parts: their ``keys``, and rows of key values and part widths.

    ``rows`` is None when no group is large.
    """

    keys: tuple[str, ...]
    rows: DataFrame | None

    def matching(self, points: DataFrame) -> Column:
        return _null_safe_on(points, self.rows, [(k, f"__h_{k}") for k in self.keys])

    def with_width(self, part_ms: int) -> LargeGroups:
        """The same groups with parts of another width."""
        return self if self.rows is None else LargeGroups(self.keys, self.rows.withColumn("__width", F.lit(part_ms).cast("bigint")))


def _small(table: DataFrame, max_rows: int) -> DataFrame | None:
    """The table, sent to every task if it has at most ``max_rows`` rows; None if it has none."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        ensure_checkpoint_dir(table.sparkSession)
        return table.checkpoint()
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema)) if rows else None


def find_large_groups(points: DataFrame, keys: tuple[str, ...] | list[str] = ("id",), policy: SplitPolicy | None = None) -> LargeGroups:
    """Groups of more than ``rows_per_part`` points, and how wide their time parts can be.

    One aggregation with map-side partial counts finds them.  There are at
    most ``rows / rows_per_part``, so up to the broadcast limit they are
    brought back as a small table.  The densest second of each then gives the
    width at which no part exceeds ``rows_per_part``; a second that does so by
    itself is divided into milliseconds.
    """
    policy = policy or SplitPolicy()
    keys = tuple(keys)
    counts = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    large = LargeGroups(keys, _small(counts.where(F.col("__n") > F.lit(policy.rows_per_part)).select(
        *[F.col(k).alias(f"__h_{k}") for k in keys]), policy.broadcast_max_rows))
    if large.rows is None:
        return large
    seconds = (points.join(large.rows, large.matching(points), "left_semi")
               .groupBy(*keys, F.floor(F.col("time_ms") / 1000).alias("__s")).agg(F.count(F.lit(1)).alias("__n")))
    fitting = F.floor(F.lit(policy.rows_per_part) / F.max("__n")) * 1000
    width = F.least(F.lit(policy.part_ms), F.greatest(fitting, F.lit(1))).cast("bigint")
    widths = seconds.groupBy(*keys).agg(width.alias("__width"))
    return LargeGroups(keys, _small(widths.select(*[F.col(k).alias(f"__h_{k}") for k in keys], "__width"), policy.broadcast_max_rows))


def divided_groups(sequenced: DataFrame, keys: tuple[str, ...] | list[str] = ("id",), part_ms: int = DEFAULT_PART_MS) -> LargeGroups:
    """The groups that :func:`sequence_points` cut, to cut them again when their points are numbered anew.

    Only the rows of these groups are read.
    """
    if not has_split_groups(sequenced):
        return LargeGroups(tuple(keys), None)
    found = sequenced.where("split").select(*[F.col(k).alias(f"__h_{k}") for k in keys]).distinct()
    return LargeGroups(tuple(keys), _small(found, BROADCAST_MAX_ROWS)).with_width(part_ms)


def _with_local_order(rows: DataFrame, part_keys: list[str], gap_seconds: int, beside: tuple[str, ...] = ()) -> DataFrame:
    """Position, gaps, break flags and local segment numbers within ``part_keys``, and fields of the points before and after."""
    w = Window.partitionBy(*part_keys).orderBy(*ORDER_COLS)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if beside:
        # Field by field: a struct of them would be made before the shuffle and sent along.
        rows = rows.withColumns({f"previous_{c}": F.lag(c).over(w) for c in beside} | {f"next_{c}": F.lead(c).over(w) for c in beside})
    return (
        rows.withColumn("__lseq", F.row_number().over(w).cast("bigint"))
        .withColumn("__lgap", F.col("timestamp") - F.lag("timestamp").over(w))
        .withColumn("__lnext", F.lead("timestamp").over(w) - F.col("timestamp"))
        .withColumn("__lbrk", F.coalesce((F.col("__lgap") >= F.lit(gap_seconds)).cast("int"), F.lit(0)))
        .withColumn("__lseg", F.sum("__lbrk").over(w_run).cast("bigint"))
        .withColumn("__llast", F.max("__lseg").over(w_all))
    )


def _whole_groups(rows: DataFrame, keys: list[str], gap_seconds: int, beside: tuple[str, ...] = ()) -> DataFrame:
    """Sequencing of groups that fit one task: one exchange on the keys and one sort."""
    local = _with_local_order(rows.withColumn("part", F.lit(0).cast("bigint")), keys, gap_seconds, beside)
    return (
        local.withColumn("seq", F.col("__lseq"))
        .withColumn("gap_s", F.col("__lgap"))
        .withColumn("next_gap_s", F.col("__lnext"))
        .withColumn("segment", F.col("__lseg"))
        .withColumn("is_last", F.col("segment") == F.col("__llast"))
        .withColumn("needs_merge", F.lit(False))
        .withColumn("split", F.lit(False))
        .drop("__lseq", "__lgap", "__lnext", "__lbrk", "__lseg", "__llast")
    )


def sequence_points(
    points: DataFrame,
    keys: tuple[str, ...] | list[str] = ("id",),
    gap_seconds: int = 300,
    policy: SplitPolicy | None = None,
    large: LargeGroups | None = None,
    divided: bool = False,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """Order, gap and segment every group's points.

    ``points`` must carry the group key columns plus ``time_ms``,
    ``timestamp``, ``lon_d`` and ``lat_d`` (the ordering doubles); any other
    column passes through.  Output adds ``seq``, ``gap_s``, ``next_gap_s``
    (the gap to the following point, null for the last), ``segment``,
    ``is_last`` and three bookkeeping columns, ``part``, ``split`` (the
    group was cut into time parts) and ``needs_merge``, used by
    :func:`tripline.operators.segments.collect_segments` to stitch segments
    of split groups.

    ``large`` names the groups to cut, if they are known already.  Its keys
    can be some of ``keys``: devices found large before their fixes are paired
    with areas, say.  With ``divided``, points still have the column ``split``
    of an earlier sequencing that cut the same groups.  It tells them apart
    without a join, and other groups stay where they are instead of being
    shuffled again.

    ``beside`` names fields of which output also has the values of the group's
    points before and after, as ``previous_<field>`` and ``next_<field>``; null
    at its ends.

    When some group is hot, its rows are sequenced per time part and written
    once to the session's checkpoint folder; the small per-part boundary
    table and the final row values are both read from that copy, so the hot
    rows are sorted once and a lost executor never re-runs the whole plan.
    """
    policy = policy or SplitPolicy()
    keys = list(keys)
    large = large or find_large_groups(points, keys, policy)
    if large.rows is None:
        return mark_split(_whole_groups(points, keys, gap_seconds, beside), False)

    if divided:
        ordinary, points = points.where(~F.col("split")), points.where("split")
    else:
        ordinary = points.join(large.rows, large.matching(points), "left_anti")
    ordinary = _whole_groups(ordinary, keys, gap_seconds, beside)

    # Filtered before the widths are added: Spark can do that ahead of earlier aggregations, which then read these groups only.
    points = points.join(large.rows, large.matching(points), "left_semi")
    hot_rows = points.join(large.rows, large.matching(points)).select(
        *[points[c] for c in points.columns], F.floor(F.col("time_ms") / F.col("__width")).cast("bigint").alias("part"))
    ensure_checkpoint_dir(points.sparkSession)
    local = _with_local_order(hot_rows, keys + ["part"], gap_seconds, beside).checkpoint(eager=True)
    bounds = _part_boundaries(local, keys, gap_seconds, beside).checkpoint(eager=True)
    if bounds.count() <= policy.broadcast_max_rows:
        bounds = F.broadcast(bounds)
    on_b = _null_safe_on(local, bounds, [(k, f"__b_{k}") for k in keys] + [("part", "__b_part")])
    j = local.join(bounds, on_b, "inner")
    first = F.col("__lseq") == 1
    segment = F.col("__lseg") + F.col("__seg_base")
    if beside:
        ends = {"previous": first, "next": F.col("__lnext").isNull()}
        j = j.withColumns({f"{side}_{c}": F.when(end, F.col(f"__{side}")[c]).otherwise(F.col(f"{side}_{c}")) for side, end in ends.items() for c in beside})
    split = (
        j.withColumn("seq", F.col("__lseq") + F.col("__seq_off"))
        .withColumn("gap_s", F.when(first, F.col("__first_gap")).otherwise(F.col("__lgap")))
        .withColumn("next_gap_s", F.coalesce(F.col("__lnext"), F.col("__next_gap")))
        .withColumn("segment", segment.cast("bigint"))
        .withColumn("is_last", F.col("segment") == F.col("__dev_last"))
        .withColumn(
            "needs_merge",
            ((F.col("segment") == F.col("__seg_base")) & F.col("__cont_from"))
            | ((F.col("segment") == F.col("__seg_end")) & F.col("__cont_to")),
        )
        .withColumn("split", F.lit(True))
        .drop(*[c for c in j.columns if c.startswith("__")])
    )
    return mark_split(ordinary.unionByName(split), True)


def _part_boundaries(rows: DataFrame, keys: list[str], gap_seconds: int, beside: tuple[str, ...] = ()) -> DataFrame:
    """One row per part of a hot group with the offsets that chain parts.

    Built from per-part aggregates, so its size is the number of non-empty
    parts, not the number of rows.
    """
    point = F.struct("__lseq", F.struct(*beside).alias("point"))
    parts = (
        rows.groupBy(*keys, "part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
             F.max("timestamp").alias("last_ts"), F.sum("__lbrk").alias("n_brk"),
             *([F.min(point).alias("first"), F.max(point).alias("last")] if beside else []))
    )
    wp = Window.partitionBy(*keys).orderBy("part")
    before = wp.rowsBetween(Window.unboundedPreceding, -1)
    whole = wp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_gap = F.col("first_ts") - F.lag("last_ts").over(wp)
    parts = (
        parts.withColumn("first_gap", first_gap)
        .withColumn("first_brk", F.coalesce(F.col("first_gap") >= F.lit(gap_seconds), F.lit(False)))
        .withColumn("inc", F.col("first_brk").cast("bigint") + F.col("n_brk"))
        .withColumn("seg_base", F.coalesce(F.sum("inc").over(before), F.lit(0))
                    + F.col("first_brk").cast("bigint"))
        .withColumn("seq_off", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("dev_last", F.sum("inc").over(whole))
        .withColumn("next_brk", F.lead("first_brk").over(wp))
        .withColumn("next_gap", F.lead("first_gap").over(wp))
    )
    return parts.select(
        *[F.col(k).alias(f"__b_{k}") for k in keys],
        F.col("part").alias("__b_part"),
        F.col("first_gap").alias("__first_gap"),
        F.col("next_gap").alias("__next_gap"),
        F.col("seg_base").cast("bigint").alias("__seg_base"),
        (F.col("seg_base") + F.col("n_brk")).cast("bigint").alias("__seg_end"),
        F.col("seq_off").cast("bigint").alias("__seq_off"),
        F.col("dev_last").cast("bigint").alias("__dev_last"),
        (F.col("first_gap").isNotNull() & ~F.col("first_brk")).alias("__cont_from"),
        F.coalesce(~F.col("next_brk"), F.lit(False)).alias("__cont_to"),
        *([F.lag("last.point").over(wp).alias("__previous"), F.lead("first.point").over(wp).alias("__next")] if beside else []),
    )


def with_next(sequenced: DataFrame, *fields: str, keys: tuple[str, ...] | list[str] = ("id",)) -> DataFrame:
    """Add ``next``, a struct of some fields of the group's following point; null for its last.

    Split groups stay split: only the last point of each time part looks for
    its follower in a table with the first point of every part.
    """
    keys, point = list(keys), F.struct(*fields)
    follower = F.lead(point).over(Window.partitionBy(*keys, "part").orderBy("seq"))
    if not has_split_groups(sequenced):
        return sequenced.withColumn("next", follower)
    # Taken apart first, so that whole groups stay in the partitions that they are in.
    whole, cut = sequenced.where(~F.col("split")), sequenced.where("split")
    firsts = cut.groupBy(*keys, "part").agg(F.min(F.struct("seq", point.alias("point"))).alias("first"))
    followers = firsts.select(*[F.col(k).alias(f"__f_{k}") for k in keys], F.col("part").alias("__f_part"),
                              F.lead("first.point").over(Window.partitionBy(*keys).orderBy("part")).alias("__next"))
    rows = cut.withColumn("next", follower)
    ends = rows.where(F.col("next").isNull()).drop("next")
    joined = ends.join(followers, _null_safe_on(ends, followers, [(k, f"__f_{k}") for k in keys + ["part"]]))
    return (whole.withColumn("next", follower).unionByName(rows.where(F.col("next").isNotNull()))
            .unionByName(joined.select(*sequenced.columns, F.col("__next").alias("next"))))


def mark_split(sequenced: DataFrame, split: bool) -> DataFrame:
    """Record on the ``part`` column whether any group was cut into time parts.

    Later steps read it with :func:`has_split_groups` and, when nothing was
    cut, skip the stitching branch (and its second pass over the data).
    """
    return sequenced.withColumn("part", F.col("part").alias("part", metadata={SPLIT_METADATA: split}))


def has_split_groups(sequenced: DataFrame) -> bool:
    """Whether :func:`sequence_points` cut any group of this frame into parts."""
    return bool(sequenced.schema["part"].metadata.get(SPLIT_METADATA, True))

