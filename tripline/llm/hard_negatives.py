"""Hard negatives for training embeddings: close to an anchor, but not too close.

For each anchor and each of its nearest rows of the same label, the best rows
of other labels are wanted whose score lies in a window below that of the
positive.  The search is exact and uses a geometric near-neighbour access tree.
Each node has several split points, and every row belongs to the nearest.  The
node knows, for each split point, the range of its distances to the rows of
every branch.  With the norms, a window of scores becomes a ring of distances
around the anchor, and a branch is passed over if, seen from any split point,
its range can't meet the ring.

The leaves are folders of rows on shared storage.  A task takes a block of
anchors that lie close together and reads the leaves that they need, so nothing
but results is exchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import keep, open_folder
from tripline.sources.workspace import new_run_folder

#: Rows at most, on average, that the tree's split points are chosen from.
SAMPLE_ROWS = 30_000
#: Split points of a node.
BRANCHES = 16
#: A branch is split again if it holds more rows than this, and enough of the sample.
LEAF_ROWS = 65_536
LEAST_SAMPLED = 64
#: Anchors that one task searches for at a time, and rows compared with them at once.
BLOCK, TILE = 2048, 1024
#: No score reaches this.
BEYOND = 1 << 62

ROWS = "id long, label long, vector array<int>"
MINED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                   ("positive_score", pa.int64()), ("negative_score", pa.int64())])


@dataclass
class Rows:
    """Ids, labels and whole-number vectors of equal width."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, width: int, kind: str) -> Rows:
        """Rows of a batch; shorter vectors end in zeros.  ``kind`` is a number type that holds all scores exactly."""
        lists = batch.column("vector")
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(lists), width), dtype=kind)
        vectors[np.arange(width) < lengths[:, None]] = values
        return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every point."""
    a, b = vectors.astype(np.float64), points.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


@dataclass
class Node:
    """Split points, the origin being the last, and what is known of each branch.

    ``branches`` holds a node or the number of a leaf for each split point but
    the origin.  ``near`` and ``far`` are the least and greatest distance of
    each point (row) to the rows of each branch (column).
    """

    number: int
    points: np.ndarray
    branches: list[Node | int] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    def branch_of(self, to_points: np.ndarray) -> np.ndarray:
        return to_points[:, :-1].argmin(axis=1)

    def may_hold(self, branch: int, to_points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each vector, whether the branch can hold rows that score from ``low`` to ``high`` with it."""
        norm = to_points[:, -1]
        near, far = self.near[:, branch], self.far[:, branch]
        inner = np.sqrt(np.maximum(norm ** 2 + near[-1] ** 2 - 2.0 * high, 0))
        outer = np.sqrt(np.maximum(norm ** 2 + far[-1] ** 2 - 2.0 * low, 0))
        least = np.maximum(to_points - far, near - to_points).max(axis=1)
        most = (to_points + far).min(axis=1)
        slack = 1e-6 * (norm + far[-1] + 1)  # for rounding
        return (low <= high) & (least <= outer + slack) & (inner <= most + slack)


def grow(sample: np.ndarray, rows_each: float) -> tuple[Node, list[Node], int]:
    """A tree for rows of which each sampled vector stands for ``rows_each``: its root, all nodes and the number of leaves."""
    nodes: list[Node] = []
    leaves = 0

    def split(vectors: np.ndarray) -> Node:
        nonlocal leaves
        chosen, nearest = [0], distances(vectors, vectors[:1])[:, 0]
        while len(chosen) < BRANCHES and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
        node = Node(len(nodes), np.concatenate([vectors[chosen], np.zeros_like(vectors[:1])]))
        nodes.append(node)
        branch = node.branch_of(distances(vectors, node.points))
        for b in range(len(chosen)):
            inside = vectors[branch == b]
            if len(chosen) > 1 and len(inside) >= LEAST_SAMPLED and len(inside) * rows_each > LEAF_ROWS:
                node.branches.append(split(inside))
            else:
                node.branches.append(leaves)
                leaves += 1
        return node

    return split(sample), nodes, leaves


def file_rows(node: Node, vectors: np.ndarray, seen: Callable[[Node, int, np.ndarray], None] | None = None) -> np.ndarray:
    """Leaf of each vector; ``seen`` is told the distances of a node's points to the vectors of each branch."""
    to_points = distances(vectors, node.points)
    branch, leaf = node.branch_of(to_points), np.zeros(len(vectors), dtype=np.int32)
    for b in np.unique(branch).tolist():
        at = np.flatnonzero(branch == b)
        if seen:
            seen(node, b, to_points[at])
        inner = node.branches[b]
        leaf[at] = file_rows(inner, vectors[at], seen) if isinstance(inner, Node) else inner
    return leaf


def leading(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``most`` best of every slot, in order, and their ranks from 0: highest scores first, then smallest ids."""
    order = np.lexsort((ids, -scores, slots))
    ordered = slots[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    rank = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return order[rank < most], rank[rank < most]


def search(root: Node, read_leaf: Callable[[int], Iterator[Rows]], wanted: Rows, low: np.ndarray, high: np.ndarray,
           same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best rows for windows of scores, which lie from ``low`` to ``high``: one row for each wanted vector.

    Finds the ``most`` best rows of each window that have the same label as
    the vector, or another.  Returns slots (vector times windows plus window),
    ranks from 0, scores and ids.
    """
    windows = low.shape[1]
    low = low.copy()  # rises with what is found
    best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
    ranks = np.empty(0, dtype=np.int64)

    def look(leaf: int, at: np.ndarray) -> None:
        nonlocal best, ranks
        for rows in read_leaf(leaf):
            for start in range(0, len(rows.ids), TILE):
                ids, labels, vectors = rows.ids[start:start + TILE], rows.labels[start:start + TILE], rows.vectors[start:start + TILE]
                scores = wanted.vectors[at] @ vectors.T
                least, greatest = (bound.astype(scores.dtype)[:, None] for bound in (low[at].min(axis=1), high[at].max(axis=1)))
                fits = (scores >= least) & (scores <= greatest) & ((wanted.labels[at][:, None] == labels) == same_label)
                i, j = np.nonzero(fits & (wanted.ids[at][:, None] != ids))
                score, i = scores[i, j].astype(np.int64), at[i]
                new = [best]
                for w in range(windows):
                    inside = np.flatnonzero((score >= low[i, w]) & (score <= high[i, w]))
                    new.append((i[inside] * windows + w, score[inside], ids[j[inside]]))
                if len(i):
                    slots, score, found = (np.concatenate(c) for c in zip(*new))
                    stay, ranks = leading(slots, score, found, most)
                    best = slots[stay], score[stay], found[stay]
                    full = ranks == most - 1
                    low.flat[best[0][full]] = best[1][full]

    def visit(node: Node, at: np.ndarray) -> None:
        to_points = distances(wanted.vectors[at], node.points)
        for b in to_points[:, :-1].mean(axis=0).argsort().tolist():
            into = node.may_hold(b, to_points, low[at].min(axis=1), high[at].max(axis=1))
            if into.any():
                inner = node.branches[b]
                (visit if isinstance(inner, Node) else look)(inner, at[into])

    if len(wanted.ids):
        visit(root, np.arange(len(wanted.ids)))
    return best[0], ranks, best[1], best[2]


def score_window(scores: np.ndarray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score from ``percent[0]`` to ``percent[1]`` percent of each score."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent[0] - (-rest * percent[0]) // 100, whole * percent[1] + rest * percent[1] // 100


def mine_block(root: Node, read_leaf: Callable[[int], Iterator[Rows]], anchors: Rows, positives: int, negatives: int,
               percent: tuple[int, int]) -> pa.RecordBatch:
    """Hard negatives for every anchor of a block and each of its positives."""
    everything = np.full((len(anchors.ids), 1), BEYOND)
    anchor, number, score, near = search(root, read_leaf, anchors, -everything, everything, True, positives)
    low, high = np.full((len(anchors.ids), positives), BEYOND), np.full((len(anchors.ids), positives), -BEYOND)
    low[anchor, number], high[anchor, number] = score_window(score, percent)
    positive = np.zeros((2, len(anchors.ids) * positives), dtype=np.int64)
    positive[:, anchor * positives + number] = near, score
    slot, rank, negative_score, negative = search(root, read_leaf, anchors, low, high, False, negatives)
    columns = anchors.ids[slot // positives], positive[0, slot], rank + 1, negative, positive[1, slot], negative_score
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MINED)], schema=MINED)


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable rows ``(id, label, vector)``, each id once, with components times ``scale`` rounded down."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    # Null if any component is null, and false if one is not finite.
    norm = F.aggregate(vector_col, F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") * scale, F.lit(2.0)))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (norm < float(BEYOND) * 0.99)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"),
                                        F.struct(F.col(label_col).cast("long").alias("label"), scaled.cast("array<int>").alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of other labels that score just below each anchor's positives.

    Components are taken times ``scale``, rounded down; a score is the inner
    product.  Anchors are the rows whose id is divisible by ``anchor_every``;
    their positives are the ``positives`` best other rows of their label.  For
    each anchor and positive, returns the ``negatives`` best rows of other
    labels that score from ``percent[0]`` to ``percent[1]`` percent of the
    positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Ties go to smaller ids.

    Rows take no part if their id, label, vector or any component is null, if a
    component isn't finite, or if scores could pass 64 bits.  Of rows with one
    id, the one with the smallest label and vector counts.  Where vectors
    differ in length, missing components are zero.
    """
    spark = vectors.sparkSession
    rows = keep(whole_vectors(vectors, scale, id_col, vector_col, label_col), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, width, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(norm)).first()
    if not n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    kind = "float32" if largest < 1 << 24 else "float64" if largest < 1 << 53 else "int64"
    every = n // SAMPLE_ROWS + 1
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).limit(2 * SAMPLE_ROWS).toArrow()
    sample = Rows.of(some if some.num_rows else rows.limit(1).toArrow(), width, kind)
    root, nodes, _ = grow(sample.vectors, every)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: dict[tuple[int, int], np.ndarray] = {}
        far: dict[tuple[int, int], np.ndarray] = {}

        def seen(node: Node, branch: int, to_points: np.ndarray) -> None:
            key, low, high = (node.number, branch), to_points.min(axis=0), to_points.max(axis=0)
            near[key], far[key] = np.minimum(near.get(key, low), low), np.maximum(far.get(key, high), high)

        for batch in batches:
            file_rows(root, Rows.of(batch, width, kind).vectors, seen)
        for (node, branch), low in near.items():
            k = len(low)
            yield pa.RecordBatch.from_arrays([pa.array([node] * k), pa.array([branch] * k), pa.array(range(k)), pa.array(low), pa.array(far[node, branch])],
                                             names=["node", "branch", "point", "near", "far"])

    for node in nodes:
        node.near = np.full((len(node.points), len(node.branches)), np.inf)
        node.far = np.zeros_like(node.near)
    known = rows.mapInArrow(ranges, "node long, branch long, point long, near double, far double").groupBy("node", "branch", "point").agg(
        F.min("near"), F.max("far"))
    for number, branch, point, near, far in known.collect():  # as many as the tree has, however many rows there are
        nodes[number].near[point, branch], nodes[number].far[point, branch] = near, far

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(file_rows(root, Rows.of(batch, width, kind).vectors), pa.int32()))

    folder = new_run_folder(spark, "vector-leaves")
    filed = rows.mapInArrow(leaves, f"{ROWS}, leaf int")
    filed.repartitionByRange("leaf", "id").write.partitionBy("leaf").parquet(folder)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)

        def read_leaf(leaf: int) -> Iterator[Rows]:
            inside = f"{path}/leaf={leaf}"
            if system.get_file_info(inside).type != fs.FileType.NotFound:
                for batch in pads.dataset(inside, filesystem=system, format="parquet").to_batches(batch_size=16 * TILE):
                    yield Rows.of(batch, width, kind)

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                yield mine_block(root, read_leaf, Rows.of(batch.slice(start, BLOCK), width, kind), positives, negatives, percent)

    stored = spark.read.schema(f"{ROWS}, leaf int").parquet(folder)
    anchors = stored.where(F.col("id") % anchor_every == 0)
    tasks = max(spark.sparkContext.defaultParallelism, n // anchor_every // BLOCK + 1)
    return anchors.repartitionByRange(tasks, "leaf", "id").select("id", "label", "vector").mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
