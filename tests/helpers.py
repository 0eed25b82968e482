"""Comparison helpers: results as order-insensitive multisets of plain values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("gps_fixes", "areas", "devices", "feed_lines", "embeddings")


def plain(v):
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows):
    return Counter(plain(r) for r in rows)


def difference(got, want):
    """Rows of each side without a partner on the other; doubles that differ in their last digits are equal."""
    a, b = Counter(map(plain, got)), Counter(map(plain, want))

    def order(row):
        return [repr(v) for v in row if not isinstance(v, float)], [v for v in row if isinstance(v, float)]

    extra, missing = (sorted((x - y).elements(), key=order) for x, y in ((a, b), (b, a)))
    if len(extra) == len(missing):
        pairs = [(x, y) for x, y in zip(extra, missing) if not _close(x, y)]
        extra, missing = [x for x, _ in pairs], [y for _, y in pairs]
    return extra, missing


def _close(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(map(_close, x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-3)
    return x == y


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql, columns=None):
    got = spark_df.collect()
    rel = con.sql(sql)
    want = rel.fetchall()
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert list(spark_df.columns) == [c for c in rel.columns], (spark_df.columns, rel.columns)
    extra, missing = difference(got, want)
    assert not extra and not missing, f"{len(got)} vs {len(want)} rows; extra {extra[:5]}; missing {missing[:5]}"
