"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest

from tripline.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, id string, leaf int"


def plain(rows, every, positives, negatives, percent, scale):
    usable = {}
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = label, [math.floor(x * scale) for x in v]
        usable[i] = min(usable.get(i, row), row)
    out = []
    for i, (label, v) in usable.items():
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in usable.items() if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and percent[0] * -score <= 100 * -s[0] <= percent[1] * -score][:negatives]
            out += [(i, j, rank, k, -score, -negative) for rank, (negative, k, _) in enumerate(fit, 1)]
    return sorted(out)


def some_vectors(seed, n, width=6, places=0):
    """Random vectors of single precision, around some places if asked for."""
    pick = random.Random(seed)
    middles = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(places)]
    def one():
        middle = pick.choice(middles) if middles else [0] * width
        return [round((m + pick.gauss(0, 0.1 if middles else 1)) * 512) / 512 for m in middle]
    return [(i, one(), pick.randrange(4)) for i in range(n)]


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, h.mine_hard_negatives(df, **options).collect()))


ODD = [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")] * 6, 1), (1003, [float("inf")] * 6, 2), (1005, [1.0] * 6, None),
       (None, [1.0] * 6, 1), (1010, [], 1), (1015, [0.5], 2), (1020, [0.0] * 6, 0), (3, [0.25] * 6, 9), (3, [0.25] * 6, 9), (-10, [1.0] * 6, 1)]


@pytest.mark.parametrize("places", [0, 5])
def test_equals_comparison_of_all_rows(spark, monkeypatch, places):
    monkeypatch.setattr(h, "LEAF_ROWS", 100)
    monkeypatch.setattr(h, "LEAST_SAMPLED", 20)
    rows = some_vectors(places, 900, places=places) + ODD
    assert mined(spark, rows, anchor_every=5) == plain(rows, 5, 5, 3, (50, 95), 256)


def test_many_equal_vectors(spark):
    rows = [(i, [1.0, 0.5], i % 3) if i % 3 else (i, [0.7, 0.3 + i % 7], i % 2) for i in range(3000)]
    rows = [(i, [float(int(x * 1024)) / 1024 for x in v], label) for i, v, label in rows]
    assert mined(spark, rows, anchor_every=100) == plain(rows, 100, 5, 3, (50, 95), 256)


@pytest.mark.parametrize("size", [2.0 ** 15, 2.0 ** 20])
def test_scores_of_long_vectors_are_exact(spark, size):
    rows = [(i, [x * size for x in v], label) for i, v, label in some_vectors(3, 200)]
    assert mined(spark, rows, anchor_every=10) == plain(rows, 10, 5, 3, (50, 95), 256)


def test_no_rows(spark):
    assert mined(spark, []) == [] and mined(spark, ODD[:3]) == [] and mined(spark, [(0, [1.0], 1)]) == []


def test_far_branches_are_passed_over():
    """With rows around some places, most leaves aren't read."""
    rows = some_vectors(7, 4000, width=8, places=16)
    all_rows = h.Rows(np.arange(4000), np.zeros(4000, dtype=int), np.floor(np.array([v for _, v, _ in rows]) * 256))
    root, nodes, leaves = h.grow(all_rows.vectors, 1)
    for node in nodes:
        node.near, node.far = np.full((len(node.points), len(node.branches)), np.inf), np.zeros((len(node.points), len(node.branches)))

    def seen(node, branch, to_points):
        node.near[:, branch], node.far[:, branch] = to_points.min(axis=0), to_points.max(axis=0)

    leaf, read = h.file_rows(root, all_rows.vectors, seen), []

    def read_leaf(number):
        read.append(number)
        at = leaf == number
        yield h.Rows(all_rows.ids[at], all_rows.labels[at], all_rows.vectors[at])

    wanted = h.Rows(all_rows.ids[:1], all_rows.labels[:1], all_rows.vectors[:1])
    scores = all_rows.vectors @ wanted.vectors[0]
    low, high = np.array([[int(scores[0]) - 5000]]), np.array([[int(scores[0]) + 5000]])
    _, _, _, ids = h.search(root, read_leaf, wanted, low, high, True, 10**6)
    inside = np.flatnonzero((scores >= low[0, 0]) & (scores <= high[0, 0]))
    assert sorted(ids.tolist()) == [i for i in inside.tolist() if i != 0]
    assert len(read) < leaves * 0.7
