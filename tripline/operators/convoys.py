"""Groups of devices that travel or wait together.

Devices are first grouped at each moment.  A group that stays the same is one
row, however long it lasts, and rows whose groups hand devices on to each other
are followed in the order of time.  At any moment, the devices together since
some earlier one form sets that only shrink, so each set is remembered with
its earliest start and reported when its members part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.components import connected_components
from tripline.operators.motion import EARTH_RADIUS_M
from tripline.operators.nearby import SHIFTS
from tripline.sources.workspace import ensure_checkpoint_dir

CONVOYS = pa.schema([("ids", pa.list_(pa.string())), ("start_ts", pa.int64()), ("end_ts", pa.int64())])

#: From a cube to the neighbours with higher numbers, so that each pair is seen once.
LATER_SHIFTS = np.array([s for s in SHIFTS if s > 0])
#: Cubes whose neighbours are looked up together, which bounds the memory for it.
CUBES_AT_ONCE = 10_000

Convoy = tuple[list[str], int, int]


def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each moment, of batches in the order of ``ts``."""
    rows: list[pa.RecordBatch] = []
    for batch in batches:
        ts = batch.column("ts").to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(ts)) + 1).tolist(), len(ts)]):
            if rows and start < end and rows[0]["ts"][0].as_py() != ts[start]:
                yield pa.Table.from_batches(rows)
                rows = []
            if start < end:
                rows.append(batch.slice(start, end - start))
    if rows:
        yield pa.Table.from_batches(rows)


def linked_positions(lat: np.ndarray, lon: np.ndarray, radius_m: float) -> np.ndarray:
    """A number for each position, equal for those linked by steps of at most ``radius_m``.

    Positions are filed in small cubes whose positions are all linked, so a
    crowded depot makes no pairs.  Neighbouring cubes are compared only while
    nothing else has linked them.
    """
    lat, lon = np.radians(lat), np.radians(lon)
    edge = 0.999 * radius_m / 3 ** 0.5
    x, y, z = (np.floor(EARTH_RADIUS_M * c / edge).astype(np.int64) + (1 << 20) for c in (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))
    cubes, first, cube = np.unique((x * (1 << 21) + y) * (1 << 21) + z, return_index=True, return_inverse=True)
    order, ends = np.argsort(cube, kind="stable"), np.cumsum(np.bincount(cube))
    root = list(range(len(cubes)))

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        chord = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1.0))) <= radius_m

    for start in range(0, len(cubes), CUBES_AT_ONCE):
        beside = cubes[start:start + CUBES_AT_ONCE, None] + LATER_SHIFTS
        found = np.minimum(np.searchsorted(cubes, beside), len(cubes) - 1)
        a, shift = np.nonzero(cubes[found] == beside)
        b, a = found[a, shift], a + start
        at_once = near(first[a], first[b])
        for c, d in zip(a[at_once].tolist(), b[at_once].tolist(), strict=True):
            root[top(c)] = top(d)
        for c, d in zip(a[~at_once].tolist(), b[~at_once].tolist(), strict=True):
            if top(c) != top(d):
                here, there = sorted((order[ends[k - 1] if k else 0:ends[k]] for k in (c, d)), key=len)
                if any(near(one, there).any() for one in here):
                    root[top(c)] = top(d)
    return np.array([top(c) for c in range(len(cubes))])[cube]


def groups_at_times(positions: DataFrame, radius_m: float, min_devices: int) -> DataFrame:
    """Devices linked at each moment, directly or through others: rows (ts, ids), of ``min_devices`` or more.

    Positions are shuffled once, by moment.  A task holds those of one moment
    at a time, which are no more than there are devices.
    """
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((rows["ts"][0].as_py(), sorted(ids)) for rows in moments(batches) if len(rows) >= min_devices for ids in together(rows))
        for some in batched(found, 1024):
            ts, ids = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ts, pa.int64()), pa.array(ids, pa.list_(pa.string()))], names=["ts", "ids"])

    def together(rows: pa.Table) -> Iterator[set[str]]:
        number = linked_positions(rows["latitude"].to_numpy(), rows["longitude"].to_numpy(), radius_m)
        order = np.argsort(number, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
            if len(some) >= min_devices and len(ids := set(rows["id"].take(pa.array(some)).to_pylist())) >= min_devices:
                yield ids

    known = positions.where(F.col("id").isNotNull()).select("id", "ts", "latitude", "longitude")
    return known.repartition("ts").sortWithinPartitions("ts").mapInArrow(group, "ts long, ids array<string>")


def follow(groups: Iterable[tuple[int, int, list[str]]], step_s: int, min_devices: int, min_times: int) -> Iterator[Convoy]:
    """Convoys among groups ``(start, end, ids)`` in the order of their starts."""
    current: list[tuple[int, dict[frozenset, int]]] = []  # end of each group, and since when which of its devices are together

    def pass_on(ended: list[tuple[int, dict[frozenset, int]]], new: list[tuple[int, frozenset, dict[frozenset, int]]]) -> Iterator[Convoy]:
        for end, together in ended:
            for ids, since in together.items():
                whole = False
                for start, members, heirs in new:
                    if start == end + step_s and len(left := ids & members) >= min_devices:
                        heirs[left] = min(since, heirs.get(left, since))
                        whole = whole or len(left) == len(ids)
                if not whole and end - since >= (min_times - 1) * step_s:
                    yield sorted(ids), since, end

    for start, starting in groupby(groups, key=itemgetter(0)):
        new = [(start, frozenset(ids), {}, end) for _, end, ids in starting]
        yield from pass_on([g for g in current if g[0] < start], [n[:3] for n in new])
        current = [g for g in current if g[0] >= start]
        for _, members, heirs, end in new:
            heirs.setdefault(members, start)
            current.append((end, heirs))
    yield from pass_on(current, [])


def convoys(positions: DataFrame, radius_m: float = 500.0, min_devices: int = 2, min_times: int = 3, step_s: int = 60) -> DataFrame:
    """Devices that stay together for ``min_times`` moments or more: ids, start_ts, end_ts.

    ``positions`` has one row (id, ts, latitude, longitude) per device and
    moment, ``step_s`` apart.  Devices are together while they are linked by
    steps of at most ``radius_m``, directly or through others.  Only convoys
    are returned to which no device and no moment can be added; they may
    overlap.  A device without a position is in none, and null ids take no part.

    Groups that hand on devices without a break are followed in one task.  Its
    work grows with the changes in them, as the convoys to report do, and not
    with the time that they last.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = (convoy for _, chain in groupby(rows, key=lambda row: (row[0]["start"], row[0]["one"]))
                 for convoy in follow((row[1:] for row in chain), step_s, min_devices, min_times))
        for some in batched(found, 1024):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), CONVOYS, strict=True)], schema=CONVOYS)

    ensure_checkpoint_dir(positions.sparkSession)
    same = Window.partitionBy("ids").orderBy("ts")
    unbroken = F.col("ts") - step_s * F.row_number().over(same)
    groups = (groups_at_times(positions, radius_m, min_devices).withColumn("run", unbroken).groupBy("ids", "run")
              .agg(F.min("ts").alias("start"), F.max("ts").alias("end")).drop("run")
              .withColumn("group", F.struct("start", F.col("ids")[0].alias("one")))).checkpoint()
    members = groups.select("group", "start", "end", F.explode("ids").alias("id"))
    later = members.select("id", F.col("group").alias("next"), (F.col("start") - step_s).alias("end"))
    handed_on = members.join(later, ["id", "end"]).groupBy("group", "next").count().where(F.col("count") >= min_devices)
    chains = connected_components(handed_on.select("group", "next").toDF("a", "b")).toDF("group", "chain")
    ordered = groups.join(chains, "group", "left").select(F.coalesce("chain", "group").alias("chain"), "start", "end", "ids")
    return (ordered.repartition("chain").sortWithinPartitions("chain", "start")
            .mapInArrow(search, "ids array<string>, start_ts long, end_ts long"))
