"""Phrases against a plain count of every word sequence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripline.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain(rows, longest, least, covered_percent, most):
    """The same result by counting everything in memory."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        of = counts.setdefault(lang, Counter())
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    of[tuple(words[i:i + size])] += 1
    out = []
    for lang, of in counts.items():
        found = []
        frequent = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered_percent * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def some_texts(seed, n):
    pick = random.Random(seed)
    words = ["the", "The", "sea", "blue", "blue-green", "éa", "Éa", " x", "of", "new", "york", "city", "#", "a"]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!? "]
    texts = ["".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(60))) for _ in range(n)]
    return [(t + " new york city hall" * pick.randrange(4), pick.choice(["en", "fr", None])) for t in texts]


@pytest.mark.parametrize("covered_percent", [100, 60])
def test_equals_plain_count(spark, covered_percent):
    rows = some_texts(1, 300) + [(None, "en"), ("", "de"), ("...", None), (" ".join(["long way"] * 20_000), "en"), ("same same same same", "en")]
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = c.collocations(docs, least=8, covered_percent=covered_percent, most=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 8, covered_percent, 40)


def test_small_summaries_and_slices_change_nothing(spark, monkeypatch):
    rows = some_texts(2, 200)
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA)
    monkeypatch.setattr(c, "PARTITION_CHARS", 1000)
    assert sorted(map(tuple, c.collocations(docs, least=5, most=10**6).collect())) == plain(rows, 5, 5, 100, 10**6)


def test_no_rows_and_no_frequent_phrase(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert c.collocations(spark.createDataFrame([(1, "one text only", "en", 1, "x")], SCHEMA)).count() == 0


def test_score_beyond_64_bits_is_exact(spark, monkeypatch):
    # 1000 * a * n passes 64 bits here, the score doesn't.
    counts = spark.createDataFrame([("en", 0, "", 10**13), ("en", 1, "a", 10**12), ("en", 1, "b", 10**12 - 1), ("en", 2, "a b", 10**12 - 7)],
                                   "lang string, size int, phrase string, n long")
    monkeypatch.setattr(c, "count_sequences", lambda *_: counts)
    assert c.collocations(counts).first().score == 1000 * (10**12 - 7) * 10**13 // (10**12 * (10**12 - 1))


@pytest.mark.parametrize("seed", range(5))
def test_summary_keeps_every_frequent_key(seed):
    made = np.random.default_rng(seed)
    keys = made.zipf(1.3, 20_000).clip(max=5000).astype(np.uint32)
    least = 100
    halves = []
    for half in np.array_split(keys, 2):
        summary = c.Summary(len(keys) // least + 1)
        for some in np.array_split(half, 37):
            summary.add(*np.unique(some, return_counts=True))
        halves.append(summary)
    one, other = halves
    other.merge()
    one.add(other.keys, other.counts)
    one.lowered += other.lowered
    frequent = [k for k, n in Counter(keys.tolist()).items() if n >= least]
    assert set(frequent) <= set(one.frequent(least).tolist())
    assert len(one.keys) <= one.capacity and one.lowered < least
