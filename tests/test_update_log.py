"""Folded updates equal all updates read at once, with replays and unfinished snapshots; the values are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tripline.streaming.updates import UpdateLog

SCHEMA = "key string, n long"


def _log(spark, folder, after):
    return UpdateLog(spark, str(folder), SCHEMA, lambda rows: rows.groupBy("key").agg(F.max("n").alias("n")), after)


@pytest.mark.parametrize("after", [1, 3])
def test_readers_see_every_key_and_few_folders(spark, tmp_path, after):
    pick, log, want = random.Random(after), _log(spark, tmp_path / "out", after), {}
    assert log.read().collect() == []
    for batch in range(8):
        rows = [(pick.choice(["a", "b", "c", None]), batch * 10 + n) for n in range(batch % 3)]
        for _ in range(2 if batch in (2, 5) else 1):  # a batch that is replayed
            log.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch)
        want |= {k: max(n, want.get(k, 0)) for k, n in rows}
        assert dict(map(tuple, log.read().collect())) == want
        assert log._parts()[1] < after


def test_an_unfinished_snapshot_is_not_read(spark, tmp_path):
    log = _log(spark, tmp_path / "out", 2)
    for batch in range(4):
        log.write(spark.createDataFrame([(f"k{batch}", batch)], SCHEMA), batch)
    (tmp_path / "out/_snapshots/upto=3/_SUCCESS").unlink()
    assert sorted(map(tuple, log.read().collect())) == [(f"k{n}", n) for n in range(4)] and log._parts()[1] == 2
