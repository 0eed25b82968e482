"""Silences of devices, streamed in any order and with stops; all fixes are made up."""

import datetime as dt
import random

from tripline.schemas import FIXES_SCHEMA
from tripline.streaming.silence import read_silences, silence_stream

START = dt.datetime(2026, 3, 2, 5)


def _deliver(spark, signs, folder):
    rows = [(d, None, None, None, None, None, None, None, "gps", at, None) for d, at in signs]
    spark.createDataFrame(rows, FIXES_SCHEMA).repartition(2).write.parquet(folder)


def plain(signs, limit):
    """Silences by going through each device's signs in order."""
    newest, out = max(at for _, at in signs), set()
    for device in {d.strip(" ").lower() for d, _ in signs if d is not None}:
        times = sorted(at for d, at in signs if d is not None and d.strip(" ").lower() == device)
        for last, after in zip(times, [*times[1:], None]):
            if (after or newest) - last >= limit:
                out.add((device, last, after))
    return out


def test_alerts_open_and_close(spark, tmp_path):
    pick, limit = random.Random(1), dt.timedelta(hours=12)
    signs = [(pick.choice(["a", "A ", "b", "c", None]), START + dt.timedelta(minutes=30 * pick.randrange(900))) for _ in range(150)]
    signs += [("once", START), ("edge", START), ("edge", START + limit), ("edge", START + 2 * limit - dt.timedelta(microseconds=1))]
    pick.shuffle(signs)
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    open_before = None
    for n, end in enumerate((60, 120, len(signs))):
        part = signs[(0, 60, 120)[n]:end]
        _deliver(spark, part + part[:10], f"{source}/part{n}")
        silence_stream(spark, source, out, progress, max_files_per_trigger=1)
        got = [tuple(r) for r in read_silences(spark, out).collect()]
        assert set(got) == plain(signs[:end], limit) and len(got) == len(set(got))
        silent = {r[0] for r in got if r[2] is None}
        assert open_before is None or silent or open_before
        open_before = silent
    assert "once" in open_before and ("edge", START, START + limit) in got


def test_old_windows_can_be_forgotten(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    for day in range(4):
        _deliver(spark, [("a", START + dt.timedelta(days=day)), ("b", START + dt.timedelta(days=day, hours=6 if day else 0))], f"{source}/day{day}")
        silence_stream(spark, source, out, progress, lateness="1 day")
    got = read_silences(spark, out).where("device_id = 'a'").orderBy("last_received_at").collect()
    assert [r.resumed_at for r in got] == [START + dt.timedelta(days=d) for d in (1, 2, 3)]
