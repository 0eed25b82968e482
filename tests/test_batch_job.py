"""The two-stage job on CSV files: column names, formats, restarts and refusals."""

import os

import pytest
from pyspark.errors import AnalysisException

from tripline.plans import batch
from tripline.sources.files import UnsupportedFormatError, scan_csv, scan_staged
from tripline.schemas import fix_columns

WORLD = "-180,-90,180,90"
NAMES = {"id_col": "unit", "time_col": "sent", "lon_col": "lon", "lat_col": "lat"}


@pytest.fixture
def raw(tmp_path):
    """Made-up fixes of two vehicles, with columns in an unusual order: two closed trips, 16 rows."""
    lines = ["lat,unit,sent,lon"]
    for unit, starts in (("007", (0, 1000, 2000)), ("b", (0, 5000))):
        for start in starts:
            lines += [f"45.{i},{unit},{(start + i) * 1000},9.{i}" for i in range(3 if unit == "b" else 3)]
    lines.append('1,"",1,1')
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.mark.parametrize("fmt", ["json", "parquet", "orc"])
def test_own_column_names_in_every_format(spark, raw, tmp_path, fmt):
    out = str(tmp_path / "out")
    trips = batch.run_fcd_job(spark, raw, out, fmt, WORLD, **NAMES).collect()
    assert sorted((t.id, t.points[0].timestamp, len(t.points)) for t in trips) == [("007", 0, 3), ("007", 1000, 3), ("b", 0, 3)]
    staged = scan_staged(spark, out, fmt, fix_columns(**NAMES))
    assert staged.count() == 16 and staged.where("unit = ''").count() == 1


def test_a_restart_fits_its_arguments(spark, raw, tmp_path):
    out = str(tmp_path / "out")
    batch.filter_fcd_stage(batch.read_raw_fixes(spark, raw, **NAMES), out, "parquet", WORLD, **NAMES)
    gone = str(tmp_path / "gone")
    assert batch.resume_fcd_job(spark, gone, out, "parquet", WORLD, **NAMES).count() == 3  # raw input isn't read
    assert batch.resume_fcd_job(spark, raw, out, "parquet", "0,0,1,1", **NAMES).count() == 0  # another box: from the start


def test_refused_arguments_write_nothing(spark, raw, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(UnsupportedFormatError):
        batch.run_fcd_job(spark, raw, out, "csv", WORLD, **NAMES)
    with pytest.raises(ValueError, match="vehicle"):
        batch.run_fcd_job(spark, raw, out, "json", WORLD, **{**NAMES, "id_col": "vehicle"})
    with pytest.raises(AnalysisException):
        batch.run_fcd_job(spark, str(tmp_path / "missing"), out, "json", WORLD)
    assert not os.path.exists(out)


def test_an_empty_result_replaces_both_outputs(spark, raw, tmp_path):
    out = str(tmp_path / "out")
    assert batch.run_fcd_job(spark, raw, out, "json", WORLD, **NAMES).count() == 3
    assert batch.run_fcd_job(spark, raw, out, "json", "100,10,101,11", **NAMES).count() == 0
    assert scan_staged(spark, out, "json", fix_columns(**NAMES)).count() == 0


def test_csv_keeps_empty_text_apart_from_null(spark, raw):
    rows = scan_csv(spark, raw, fix_columns(**NAMES)).where("sent = 1").collect()
    assert [r.unit for r in rows] == [""]
