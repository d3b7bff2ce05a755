"""Properties of the jobs whose exact rows depend on a hash or a sketch."""

import os

import pytest
from pyspark.sql import functions as F
from aeroloom.plans import features as FE
from aeroloom.plans.inputs import Inputs
from oracle import data_root

LEVELS = ["low", "moderate_low", "moderate", "moderate_high", "high"]


def test_approx_labels_differ_only_near_cuts(spark, sf001):
    exact = FE.quintile_labels(spark, sf001).withColumnRenamed("traffic_flow", "e")
    approx = FE.quintile_labels_approx(spark, sf001).withColumnRenamed("traffic_flow", "a")
    j = exact.join(approx.drop("aqi_score"), ["site_code", "measurement_datetime"])
    n = j.count()
    assert n == exact.count() == approx.count()
    order = {name: i for i, name in enumerate(LEVELS)}
    rows = j.collect()
    scores = sorted(r.aqi_score for r in rows)
    import bisect
    for r in rows:
        if r.e != r.a:
            assert abs(order[r.e] - order[r.a]) == 1
            cut_rank = min(order[r.e], order[r.a]) + 1
            rank = bisect.bisect_left(scores, r.aqi_score)
            assert abs(rank - cut_rank * 0.2 * (n - 1)) <= 0.01 * n + 1


def test_stratified_split_exact_counts_and_stability(spark, sf001):
    s1 = FE.stratified_split(spark, sf001)
    counts = {r.label: (r.m, r.t) for r in s1.groupBy("label").agg(
        F.count("*").alias("m"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for m, t in counts.values():
        assert t == round(0.3 * m)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        s2 = FE.stratified_split(spark, sf001)
        assert s1.exceptAll(s2).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_stratified_split_approx_bounds(spark, sf001):
    s = FE.stratified_split_approx(spark, sf001)
    for r in s.groupBy("label").agg(F.count("*").alias("m"),
                                    F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t - 0.3 * r.m) <= 0.01 * r.m + 1


def test_random_split_share_and_stability(spark):
    d = os.path.join(data_root(), "sf0.1")
    s = FE.random_split(spark, d)
    n = s.count()
    assert n >= 10_000
    share = s.filter(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 0.01
    again = FE.random_split(spark, d).repartition(5)
    assert s.exceptAll(again).count() == 0


def test_class_weights_formula(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "label string")
    w = {r.label: r.weight for r in FE.balanced_weights(df, "label").collect()}
    assert abs(w["a"] - 4 / 6) < 1e-12 and abs(w["b"] - 2.0) < 1e-12


def test_class_weights_job(spark, sf001):
    w = FE.class_weights(spark, sf001).collect()
    n = sum(r["count"] for r in w)
    for r in w:
        assert abs(r.weight - n / (len(w) * r["count"])) < 1e-12


def test_standardize_reuses_saved_statistics(spark, sf001, tmp_path):
    z = FE.standardize(spark, sf001, stats_path=str(tmp_path / "stats"))
    stats = spark.read.parquet(str(tmp_path / "stats"))
    assert stats.count() == 17
    means = z.agg(*[F.avg(c).alias(c) for c in z.columns if c.startswith("z_")]).first()
    for c, v in means.asDict().items():
        assert v is None or abs(v) < 1e-6
    h = Inputs(spark, sf001).history
    feats = FE.regression_features(h, FE.sorted_codes(h, "site_code"))
    again = FE.apply_standardizer(feats, stats, [f"f_{c}" for c in FE.REG_FEATURES])
    a = again.select("site_code", "datetime", "latitude", "longitude", "z_f_temp")
    b = z.select("site_code", "datetime", F.col("latitude_raw").alias("latitude"),
                 F.col("longitude_raw").alias("longitude"), F.col("z_temp").alias("z_f_temp"))
    assert a.exceptAll(b).count() == 0


def test_quantile_worked_example(spark):
    from aeroloom.operators.ranks import exact_quantiles
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50, 60)], "aqi_score double")
    q = exact_quantiles(df, "aqi_score", FE.QUINTILES).first()
    assert [q.q0, q.q1, q.q2, q.q3] == [20.0, 30.0, 40.0, 50.0]
    labels = [r.traffic_flow for r in FE.label_by_quintiles(df).orderBy("aqi_score").collect()]
    assert labels == ["low", "moderate_low", "moderate", "moderate_high", "high", "high"]
    same = spark.createDataFrame([(5.0,)] * 4, "aqi_score double")
    assert {r.traffic_flow for r in FE.label_by_quintiles(same).collect()} == {"high"}
