import random
import re
from hashlib import sha256

import pytest

from tripline.llm import benchmark_overlap, repeated_phrases


def overlap_by_search(text, items, window):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, covered, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        parts = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else ()
        at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in parts]
        covered |= {i + k for i in at for k in range(size)}
        names |= {str(name)} if at and name is not None else set()
    return len(own), len(covered), sorted(names)


def test_overlap_matches_plain_search(spark, docs, monkeypatch):
    rnd = random.Random(7)
    words = ["a", "B", "c,", "é", "d-e", "42", "x_y"]
    def text(n):
        return " ".join(rnd.choices(words, k=n))
    items = [(1, text(30)), (2, text(12)), (3, text(4)), (3, text(12)), (None, "only this"), (5, None), (6, "..."), (7, text(9)), (1, text(25))]
    rows = [None, "", "?", "Only THIS", *(text(rnd.randrange(80)) for _ in range(40)), items[0][1] + " " + items[1][1], "q " + items[0][1][8:40]]
    rows = list(enumerate(rows))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: overlap_by_search(t, items, 10) for i, t in rows}
    for chars in (10**6, 60):  # in one block, and in several
        monkeypatch.setattr(benchmark_overlap, "BLOCK_CHARS", chars)
        got = benchmark_overlap.benchmark_overlap(docs(rows), benchmark, 10).collect()
        assert {r.doc_id: (r.overlap.n_words, sum(s.end - s.start for s in r.overlap.spans), r.overlap["items"]) for r in got} == want
    left = benchmark_overlap.without_benchmark(docs(rows), benchmark, 10)
    assert left.columns == docs([]).columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if not w[1]}
    nothing = benchmark_overlap.benchmark_overlap(docs(rows), benchmark.limit(0)).collect()
    assert all(r.overlap.spans == [] for r in nothing) and len(nothing) == len(rows)
    assert benchmark_overlap.benchmark_overlap(docs([]), benchmark).count() == 0


def repeats_by_search(rows, window):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k:k + window]), i)
    out = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = len(w), len(gone), sha256(kept.encode()).hexdigest()
    return out


@pytest.mark.parametrize("tasks", [20_000, 3])  # a task for each shard, and several shards in a task
def test_removed_repeats_match_plain_search(docs, monkeypatch, tasks):
    monkeypatch.setattr(repeated_phrases, "MOST_TASKS", tasks)
    rnd = random.Random(8)
    def text(n):
        return " ".join(rnd.choices(["a", "b", "cd", "é", "ef g", "A", "😀"], k=n))
    shared, long = text(20), text(3000)
    rows = [None, "", " ", shared, long, long, text(40) + "\n" + shared, shared + "  " + shared, shared[:25] + " x " + shared, "q" + shared, "ab " * 60, "ab " * 30,
            *(f"{k} " + "often " * 400 for k in range(12)),  # one window that is frequent
            *(text(30) + " " + long[k * 10:k * 10 + 90] + " " + text(9) for k in range(30))]
    rows = list(enumerate(rows))
    rnd.shuffle(rows)
    got = repeated_phrases.without_repeats(docs(rows), window=15).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == repeats_by_search(rows, 15)
    assert all(sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_repeats_of_rows_without_id_or_with_equal_ids(docs):
    text = " ".join(map(str, range(30)))
    got = repeated_phrases.without_repeats(docs([(None, text), (4, text), (4, text), (6, text + " x")]), window=15).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (4, 0), (4, 0), (6, 30)]
    assert repeated_phrases.without_repeats(docs([]), window=15).count() == 0
