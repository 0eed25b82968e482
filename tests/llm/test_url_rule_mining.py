"""Mined address rules against a search of all token combinations; addresses and labels are made up."""

import random
from itertools import combinations

import pytest

from tripline.llm import url_rules as u


def plain_blocked(rows, min_rows, min_confidence):
    """Ids that a frequent and confident combination of tokens blocks."""
    def count(some):
        with_all = [bad for tokens, bad in rows if some <= tokens]
        return sum(with_all), len(with_all)

    found = []
    for tokens in {frozenset(t) for t, bad in rows if bad}:
        for size in range(1, len(tokens) + 1):
            for some in map(frozenset, combinations(sorted(tokens), size)):
                n_bad, n = count(some)
                if n_bad >= min_rows and n_bad >= min_confidence * n:
                    found.append(some)
    return [any(rule <= tokens for rule in found) for tokens, _ in rows]


@pytest.mark.parametrize("most_indexed", [100_000, 0])
@pytest.mark.parametrize("seed", [1, 2])
def test_mined_rules_equal_a_plain_search(spark, monkeypatch, seed, most_indexed):
    monkeypatch.setattr(u, "MOST_INDEXED", most_indexed)
    pick = random.Random(seed)
    rows = []
    for i in range(400):
        host, words = pick.choice(["a.b", "c.b", "d"]), [pick.choice("vwxyz") for _ in range(pick.randrange(4))]
        rows.append((i, f"http://{host}/{'/'.join(words)}", pick.random() < (0.9 if {"v", "w"} <= {*words} or "x" in words and host == "d" else 0.3)))
    tokens = [frozenset([*(f"host:{t}" for t in url.split("/")[2].split(".")), *(f"path:{t}" for t in url.split("/")[3:] if t)]) for _, url, _ in rows]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, bad boolean")
    got = {r.page_id: r.verdict == "block" for r in u.judge_urls(pages, labels, (), min_rows=8, min_confidence=0.7).collect()}
    want = plain_blocked([(t, r[2]) for t, r in zip(tokens, rows)], 8, 0.7)
    assert [got[r[0]] for r in rows] == want and any(want) and not all(want)


@pytest.mark.parametrize("share_bad", [1.0, 0.5])
def test_long_repeated_address_has_few_combinations(spark, share_bad):
    address = "https://example.org/" + "/".join(f"word{i}" for i in range(40))
    rows = [(i, address if i < 60 else f"https://site{i % 50}.net/{i}", i < 60 * share_bad) for i in range(2000)]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, bad boolean")
    blocked = {r.page_id for r in u.judge_urls(pages, labels, ()).where("verdict = 'block'").collect()}
    assert blocked == (set(range(60)) if share_bad == 1 else set())


def test_rules_need_as_many_pages_in_a_large_table(spark):
    pages = spark.range(300_000).selectExpr("id AS page_id", "concat('http://', if(id < 25, 'bad', concat('h', id % 1000)), '.net/', id) AS url")
    labels = pages.selectExpr("page_id AS id", "page_id < 25 AS bad")
    assert u.judge_urls(pages, labels, ()).where("verdict = 'block'").count() == 25


def test_no_pages_repeated_pages_and_null_ids(spark):
    labels = spark.createDataFrame([(1, True), (1, True), (None, True)], "id long, bad boolean")
    rows = [(1, "http://a.b/c"), (1, "http://a.b/c"), (None, "http://a.b/c"), (2, None)]
    schema = "page_id long, url string"
    assert u.judge_urls(spark.createDataFrame([], schema), labels, ()).count() == 0
    got = u.judge_urls(spark.createDataFrame(rows, schema), labels, (), min_rows=2).collect()
    assert sorted((r.page_id or 0, r.verdict) for r in got) == [(0, "block"), (1, "block"), (1, "block"), (2, "allow")]
