"""Area boxes of any size."""

from tripline.operators.areas import fix_area_pairs, split_areas


def test_huge_and_small_boxes(spark):
    boxes = [(1, "-1,-1,99999999999999,1"), (2, "0,0,1,1"), (3, "-999999,-999999,999999,999999"), (4, "5,5,4,4"),
             (5, "-" + "9" * 400 + ",-90," + "9" * 400 + ",90"), (6, "99999999999998,0,99999999999999,1")]
    valid, _ = split_areas(spark.createDataFrame(boxes, "area_id long, bbox string"))
    fixes = spark.createDataFrame([(1, 0.5, 0.5), (2, 50.0, 0.0), (3, 50.0, 80.0), (4, None, 0.0), (5, float("nan"), 0.0), (6, 99999999999998.5, 0.5)],
                                  "n int, longitude double, latitude double")
    got = sorted(map(tuple, fix_area_pairs(fixes, valid, keep=("n",)).collect()))
    assert got == [(1, 1), (1, 2), (1, 6), (2, 1), (3, 1), (3, 2), (3, 3), (5, 1), (5, 2), (5, 3), (5, 6), (6, 6)]


def test_no_valid_area_gives_no_pairs(spark):
    valid, bad = split_areas(spark.createDataFrame([(1, "x"), (2, None)], "area_id long, bbox string"))
    fixes = spark.createDataFrame([(0.5, 0.5)], "longitude double, latitude double")
    assert fix_area_pairs(fixes, valid).count() == 0 and bad.count() == 2
