"""Forest and network on a learnable fixture, the network's gradient and tuning."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.operators import features, network, sampling
from sensorcast.plans import forecast


@pytest.fixture(scope="module")
def learnable(spark):
    """Five sensors, 120 days: today's level largely sets tomorrow's mean."""
    rows = []
    for s in range(5):
        for d in range(120):
            level = (30 + 10 * s) * (1 + 0.2 * math.sin(2 * math.pi * d / 30))
            vals = [level + 8 * math.sin(2 * math.pi * t / 144) for t in range(144)]
            nxt = (30 + 10 * s) * (1 + 0.2 * math.sin(2 * math.pi * (d + 1) / 30))
            rows.append((f"S{s}", d, *vals, nxt))
    cols = "sensor string, day int, " + ", ".join(f"v{i} double" for i in range(1, 145)) + ", average double"
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day"))).drop("day").persist()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x, y, c = rng.normal(size=(7, 4)), rng.uniform(0.1, 0.9, 7), rng.integers(0, 3, 7).astype(float)
    theta = rng.uniform(-0.7, 0.7, network.n_params(4, 3))
    loss, grad = network.data_loss_grad(x, y, c, theta, 3)
    eps = 1e-6
    num = np.array([(network.data_loss_grad(x, y, c, theta + eps * e, 3)[0]
                     - network.data_loss_grad(x, y, c, theta - eps * e, 3)[0]) / (2 * eps)
                    for e in np.eye(len(theta))])
    assert np.allclose(grad, num, rtol=1e-5, atol=1e-7)


def _frame(df, scale):
    return df.select("sensor", "date", features.slot_array().alias("x"), (F.col("average") / scale).alias("y"))


def test_network_fit_is_monotone_and_repeatable(learnable):
    scale = features.label_scale(learnable)
    frame = _frame(learnable, scale)
    spec = [network.NetworkSpec(3, 1e-4)]
    m1 = network.fit_networks(frame.select("x", "y"), spec, seed=5, max_iter=40)[0]
    m2 = network.fit_networks(frame.select("x", "y"), spec, seed=5, max_iter=40)[0]
    assert all(b <= a + 1e-12 for a, b in zip(m1.trace, m1.trace[1:]))
    assert np.allclose(m1.theta, m2.theta, atol=1e-6)
    fitted = np.array([r.fitted for r in network.predict(m1, frame).collect()])
    y = np.array([r.y for r in frame.collect()])
    assert np.sqrt(np.mean((y - fitted) ** 2)) < y.std()
    assert ((fitted > 0) & (fitted < 1)).all()


def test_gradient_pass_is_the_same_on_one_and_four_partitions(learnable):
    frame = _frame(learnable, features.label_scale(learnable)).select("x", "y")
    mu, sd = np.zeros(144), np.full(144, 50.0)
    specs = [network.NetworkSpec(3, 0.0), network.NetworkSpec(1, 0.1)]
    thetas = [np.random.default_rng(k).uniform(-0.7, 0.7, network.n_params(144, s.size)) for k, s in enumerate(specs)]
    one = network._Pass(frame.coalesce(1).persist(), 144, 0, mu, sd)(specs, thetas)
    four = network._Pass(frame.repartition(4).persist(), 144, 0, mu, sd)(specs, thetas)
    assert np.allclose(one[0], four[0], rtol=1e-10)
    assert all(np.allclose(a, b, rtol=1e-9, atol=1e-12) for a, b in zip(one[1], four[1]))


def test_tuning_table(learnable):
    scale = features.label_scale(learnable)
    frame = _frame(learnable, scale)
    t = network.tune(frame, sizes=(1, 3), decays=(0.0, 0.1), resamples=3, seed=1, max_iter=15)
    rows = t.table.collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.rmse_mean, r.size, r.decay))
    assert best.chosen
    again = network.tune(frame, sizes=(1, 3), decays=(0.0, 0.1), resamples=3, seed=1, max_iter=15).table.collect()
    assert all(math.isclose(a.rmse_mean, b.rmse_mean, abs_tol=1e-6) for a, b in zip(rows, again))


def test_bootstrap_weights_are_keyed(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("sensor"), F.lit("2024-01-01").cast("date").alias("date"))
    w = np.array([r.w for r in df.select(network.poisson_weights(9, 4).alias("w")).collect()])
    assert abs(w.mean() - 1.0) < 0.1 and abs((w == 0).mean() - math.exp(-1)) < 0.05
    split = sampling.random_split(df, 0.7, 9)
    assert split.count() == 2000


def test_stacked_models_match_one_by_one():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(9, 5)), rng.uniform(0.1, 0.9, 9)
    c = rng.integers(0, 3, (9, 4)).astype(float)
    thetas = rng.uniform(-0.7, 0.7, (4, network.n_params(5, 2)))
    loss, grads = network.group_loss_grad(x, y, c, thetas, 2)
    for k in range(4):
        lk, gk = network.data_loss_grad(x, y, c[:, k], thetas[k], 2)
        assert np.isclose(loss[k], lk) and np.allclose(grads[k], gk)


def test_standardizer_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(3.0, 2.0, (50, 6))
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "x array<double>").repartition(3)
    mu, sd = network.standardizer(df, 6)
    assert np.allclose(mu, x.mean(axis=0)) and np.allclose(sd, x.std(axis=0))


def test_levels_give_the_gradient_of_written_out_indicators():
    rng = np.random.default_rng(8)
    x, y, level = rng.normal(size=(60, 4)), rng.uniform(0.1, 0.9, 60), rng.integers(0, 7, 60)
    level[level == 5] = 2  # a level without rows
    c, thetas = rng.integers(0, 3, (60, 3)).astype(float), rng.uniform(-0.7, 0.7, (3, network.n_params(4 + 6, 2)))
    dense = np.hstack([x, np.eye(7)[level][:, 1:]])
    want, got = network.group_loss_grad(dense, y, c, thetas, 2), network.group_loss_grad(x, y, c, thetas, 2, level, 6)
    assert np.allclose(want[0], got[0]) and np.allclose(want[1], got[1])
    assert np.allclose(network.forward(dense, thetas[0], 2), network.forward(x, thetas[0], 2, level, 6))


@pytest.mark.parametrize("rows_per_task", [200_000, 100])
def test_tuning_does_not_depend_on_partitions(learnable, monkeypatch, rows_per_task):
    monkeypatch.setattr(network.sized_for_passes, "__defaults__", (rows_per_task,))
    frame = _frame(learnable, features.label_scale(learnable))
    tables = []
    for parts in (1, 4, 7):
        table = network.tune(frame.repartition(parts), sizes=(1, 3), decays=(0.0, 0.1), resamples=2, seed=1, max_iter=25).table
        tables.append([tuple(r) for r in table.collect()])
    for other in tables[1:]:
        assert all(a == pytest.approx(b, abs=1e-6) for a, b in zip(tables[0], other))


def test_packed_rows_give_the_same_gradients(spark):
    rng = np.random.default_rng(8)
    rows = [(rng.normal(size=5).tolist(), float(rng.uniform()), rng.poisson(1, 2).astype(float).tolist(), int(rng.integers(0, 4))) for _ in range(50)]
    data = spark.createDataFrame(rows, "x array<double>, y double, w array<double>, level int")
    specs = [network.NetworkSpec(2, 0.0, 1), network.NetworkSpec(1, 0.1, 0)]
    thetas = [rng.uniform(-0.7, 0.7, network.n_params(5 + 3, s.size)) for s in specs]
    packed = network.training_rows(data)
    assert packed.data.columns == ["block"]
    got, want = (network._Pass(d, 5, 2, packed.mu, packed.sd, 3)(specs, thetas) for d in (packed.data, data))
    assert np.allclose(got[0], want[0]) and all(np.allclose(g, w) for g, w in zip(got[1], want[1]))


def test_gradients_arrive_as_one_array_however_many_tasks_there_are(learnable, monkeypatch):
    frame = _frame(learnable, features.label_scale(learnable)).select("x", "y").repartition(40).persist()
    evaluate = network._Pass(frame, 144, 0, np.zeros(144), np.full(144, 50.0))
    collected = []
    plain = type(frame).collect
    monkeypatch.setattr(type(frame), "collect", lambda self: collected.append(plain(self)) or collected[-1])
    evaluate([network.NetworkSpec(1, 0.0)], [np.zeros(network.n_params(144, 1))])
    assert [len(rows) for rows in collected] == [1]


def test_a_network_with_dates_learns_what_all_meters_share(spark):
    rng = np.random.default_rng(5)
    shared = rng.uniform(10, 90, 14)
    rows = [(f"S{s}", d, *[1.0] * 144, float(shared[d])) for s in range(40) for d in range(14)]
    cols = "sensor string, day int, " + ", ".join(f"v{i} double" for i in range(1, 145)) + ", average double"
    days = spark.createDataFrame(rows, cols).withColumn("date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))
    report = forecast.forecast_with_network(days, resamples=2, with_date=True)
    pairs = np.array([(r.obs, r.pred) for r in report.predictions.collect()])
    trained = np.mean([r.average for r in report.split.where("is_train").collect()])
    errors = np.sqrt(np.mean((pairs[:, 0] - pairs[:, 1]) ** 2))
    assert errors < 0.5 * np.sqrt(np.mean((pairs[:, 0] - trained) ** 2))
    assert pairs[:, 1].min() >= 0 and pairs[:, 1].max() <= shared.max()


def test_observed_and_predicted_days_are_ranked_by_error(spark):
    days = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = forecast.observed_vs_predicted(spark, days).collect()
    held_out = {(r.sensor, r.date): (r.label, r.prediction) for r in forecast.forest_forecast(spark, days).collect()}
    assert {(r.sensor, r.date): (r.observed, r.prediction) for r in rows} == held_out
    rows.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r.abs_error, r.sensor, r.date) for r in rows]
    assert order == sorted(order) and all(r.abs_error == abs(r.observed - r.prediction) for r in rows)


def test_forecasters_are_compared_on_the_same_days(learnable, scratch_dir):
    learnable.write.parquet(os.path.join(scratch_dir, "labelled_days.parquet"))
    rows = {r.model: r for r in forecast.compare_forecasters(learnable.sparkSession, scratch_dir, resamples=1).collect()}
    assert set(rows) == {"forest", "network", "persistence"} and len({r.n for r in rows.values()}) == 1
    assert all(r.mae <= r.rmse and r.r_squared > 0.5 for r in rows.values())


def test_large_training_sets_are_spread_over_tasks(spark):
    days = spark.range(40_000).select(F.array(F.col("id").cast("double")).alias("x"), F.lit(0.5).alias("y"))
    rows = network.sized_for_passes(days)
    assert rows.rdd.getNumPartitions() >= 4 and rows.count() == 40_000
    rows.unpersist()
