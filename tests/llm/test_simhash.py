import random
import re
from collections import defaultdict

from xxhash import xxh64_intdigest

from tripline.llm import simhash
from tripline.llm.graph import connected_components


def slow_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node reachable from each node, by plain search."""
    first = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in first:
                first[x] = start
                todo += [y for y in nodes if y not in first and linked(x, y)]
    return first


def test_fingerprints_and_groups_match_plain_search(spark, docs):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("the of And to sea é river x stone").split(" ")[0] + str(rnd.randrange(40)) for _ in range(120)) for _ in range(4)]
    texts = [None, "", " \n", "one", "Two words", "two WORDS", "x " * 5000]
    for b in base:
        words = b.split()
        for _ in range(25):
            copy = list(words)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(rows), 3, 3).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = groups(list(prints), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    left = simhash.drop_near_duplicates(docs(rows), 3, 3)
    assert left.columns == docs([]).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_every_pair_within_the_radius_shares_a_bucket():
    rnd = random.Random(1)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            changed = sum(1 << b for b in rnd.sample(range(64), radius))
            assert any(m & changed == 0 for m in masks)


def test_large_buckets_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)
    rnd = random.Random(2)
    center = rnd.getrandbits(64)
    values = {center}
    while len(values) < 400:  # a dense group: all within a few bits of one value
        values.add(center ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 5))))
    rows = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    edges = [(a & simhash.ALL_BITS, b & simhash.ALL_BITS) for a, b in simhash.links(rows, 3).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in edges)
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    order = list(values)
    assert groups(order, lambda x, y: y in near[x]) == groups(order, lambda x, y: (x ^ y).bit_count() <= 3)


def test_rows_without_id_and_repeated_rows(docs):
    rows = docs([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "q r s t u"), (9, "A b c D")])
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(None, 5), (5, 5), (5, 5), (9, 5), (None, None)], key=str)
    left = [r.doc_id for r in simhash.drop_near_duplicates(rows).collect()]
    assert sorted(left, key=str) == [5, 5, None, None]
    assert simhash.near_duplicates(docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000), (None, 4), (501, 500), (502, 500), (502, 500)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500, 502: 500}
