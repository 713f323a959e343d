"""Error metrics, label statistics and splits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.operators import features, metrics, sampling


def _pairs(spark, obs, pred):
    return spark.createDataFrame(list(zip(obs, pred)), "obs double, pred double")


def test_accuracy_example(spark):
    r = metrics.accuracy(_pairs(spark, [10.0, 20.0, 40.0], [8.0, 22.0, 36.0]), "pred", "obs").first()
    assert r.me == pytest.approx(1.333333, abs=1e-6)
    assert r.rmse == pytest.approx(2.828427, abs=1e-6)
    assert r.mae == pytest.approx(2.666667, abs=1e-6)
    assert r.mpe == pytest.approx(6.666667, abs=1e-6)
    assert r.mape == pytest.approx(13.333333, abs=1e-6)
    assert r.r_squared == pytest.approx(0.948571, abs=1e-6)


def test_missing_pair_rule(spark):
    df = _pairs(spark, [10.0, 20.0, 40.0, 5.0], [8.0, 22.0, 36.0, None])
    assert all(v is None for v in metrics.accuracy(df, "pred", "obs").first())
    assert metrics.accuracy(df, "pred", "obs", na_rm=True).first().rmse == pytest.approx(2.828427, abs=1e-6)


def test_zero_observation_and_constant_obs(spark):
    r = metrics.accuracy(_pairs(spark, [0.0], [1.0]), "pred", "obs").first()
    assert r.mpe == pytest.approx(-6710886400.0)
    assert r.r_squared is None


def test_six_number_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = metrics.six_number_summary(df, "x").first()
    assert (r.min, r.q1, r.median, r.mean, r.q3, r.max) == (1.0, 1.75, 3.0, 4.25, 5.5, 10.0)


def test_scale_by_max_round_trip(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "average double")
    scaled, scale = features.scale_by_max(df)
    rows = scaled.collect()
    assert scale == 10.0 and [r.scaled for r in rows] == [0.1, 0.2, 0.4, 1.0]
    assert all(math.isclose(r.scaled * r.scale, r.average) for r in rows)
    zero, _ = features.scale_by_max(spark.createDataFrame([(0.0,)], "average double"))
    assert zero.first().scaled is None


def test_date_factor_baseline(spark):
    df = spark.createDataFrame([("s", "2024-01-03"), ("s", "2024-01-01"), ("t", "2024-01-02"), ("t", "2024-01-01")],
                               "sensor string, d string").select("sensor", F.to_date("d").alias("date"))
    coded = {(r.sensor, str(r.date)): r.level_index for r in features.encode_date_factor(df).collect()}
    assert coded == {("s", "2024-01-03"): 2, ("t", "2024-01-02"): 1}


def test_stratified_split_exact_counts(spark):
    df = spark.createDataFrame([(f"s{i}", i, float(i)) for i in range(1, 21)], "sensor string, day int, average double")
    df = df.withColumn("date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))
    split = sampling.stratified_split(df, "average", 0.7, 42).collect()
    bins = {}
    for r in split:
        bins.setdefault(r.bin, []).append(r.is_train)
    assert sorted(bins) == [1, 2, 3, 4]
    assert all(len(v) == 5 and sum(v) == 4 for v in bins.values())
    again = sampling.stratified_split(df.repartition(5), "average", 0.7, 42).collect()
    assert sorted((r.sensor, r.is_train) for r in again) == sorted((r.sensor, r.is_train) for r in split)


def test_random_split_is_keyed(spark):
    df = spark.range(4000).select(F.concat(F.lit("s"), (F.col("id") % 40).cast("string")).alias("sensor"),
                                  F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 40).cast("int")).alias("date"))
    a = {(r.sensor, r.date): r.is_train for r in sampling.random_split(df, 0.7, 7).collect()}
    b = {(r.sensor, r.date): r.is_train for r in sampling.random_split(df.repartition(9), 0.7, 7).collect()}
    c = {(r.sensor, r.date): r.is_train for r in sampling.random_split(df, 0.7, 8).collect()}
    assert a == b and a != c
    share = sum(a.values()) / len(a)
    assert abs(share - 0.7) <= 3 / math.sqrt(len(a))


def test_holdout_keeps_repeats(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "sensor string, average double").withColumn(
        "date", F.lit("2024-01-01").cast("date"))
    train = df.where(F.col("sensor") == "b")
    assert sorted(r.sensor for r in sampling.holdout(df, train).collect()) == ["a", "a"]


def test_quartiles_are_exact_without_a_sort(spark):
    df = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(10_007)).cast("double").alias("x"))
    values = np.array(df.toPandas()["x"])
    assert metrics.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0]) == np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
