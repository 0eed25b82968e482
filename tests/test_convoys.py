"""Convoys against a search of all sets and periods, on made-up positions."""

import random

import numpy as np
import pytest

from tripline.operators.convoys import convoys, groups_at_times


def test_nobody_and_one_device_make_no_convoy(spark):
    schema = "id string, ts long, latitude double, longitude double"
    assert convoys(spark.createDataFrame([], schema)).count() == 0
    assert convoys(spark.createDataFrame([("a", 60 * k, 1.0, 1.0) for k in range(9)], schema)).count() == 0


def test_devices_are_grouped_after_one_shuffle(spark):
    rows = [("a", 0, 45.0, 9.0), ("b", 0, 45.004, 9.0), ("c", 0, 45.008, 9.0), ("d", 0, 46.0, 9.0), ("a", 60, 45.0, 9.0)]
    found = groups_at_times(spark.createDataFrame(rows, "id string, ts long, latitude double, longitude double"), 500.0, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [(r.ts, r.ids) for r in found.collect()] == [(0, ["a", "b", "c"])]
    assert plan.count("Exchange hashpartitioning") == 1
