"""Approximate reports against their exact counterparts on the sf0.01 tables."""

from pyspark.sql import functions as F

from tripline.plans import fleet


def test_gap_quantiles_within_rank_error(spark, sf001):
    approx = fleet.approx_gap_quantiles(spark, sf001)
    seq = fleet.time_gaps(spark, sf001).where(F.col("gap_s").isNotNull())
    exact = seq.groupBy("id").agg(
        F.percentile("gap_s", [0.5, 0.9, 0.99]).alias("q"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, approx["id"].eqNullSafe(exact["id"])).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r["n_gaps"] == r["n"]
    # The sketch returns an observed gap whose rank is within n / accuracy of
    # the requested one; compare ranks, not values.
    ranks = (seq.join(approx.select(F.col("id").alias("__id"), "p50_gap_s", "p90_gap_s", "p99_gap_s"),
                      seq["id"].eqNullSafe(F.col("__id")))
             .groupBy("id").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("gap_s") <= F.col("p50_gap_s")).alias("le50"),
                 F.count_if(F.col("gap_s") < F.col("p50_gap_s")).alias("lt50"),
                 F.count_if(F.col("gap_s") <= F.col("p90_gap_s")).alias("le90"),
                 F.count_if(F.col("gap_s") < F.col("p90_gap_s")).alias("lt90"),
                 F.count_if(F.col("gap_s") <= F.col("p99_gap_s")).alias("le99"),
                 F.count_if(F.col("gap_s") < F.col("p99_gap_s")).alias("lt99"))
             .collect())
    for r in ranks:
        slack = r["n"] / 10_000 + 1
        assert r["lt50"] - slack <= 0.5 * r["n"] <= r["le50"] + slack
        assert r["lt90"] - slack <= 0.9 * r["n"] <= r["le90"] + slack
        assert r["lt99"] - slack <= 0.99 * r["n"] <= r["le99"] + slack


def test_distinct_devices_per_area_close_to_exact(spark, sf001):
    approx = fleet.approx_distinct_devices_per_area(spark, sf001)
    exact = fleet.area_fix_counts(spark, sf001).select("area_id", "n_devices")
    rows = approx.join(exact, "area_id").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert abs(r["approx_devices"] - r["n_devices"]) <= max(2, 0.05 * r["n_devices"])
