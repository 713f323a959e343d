"""Sketch-based jobs stay within their stated error on the test tables."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from sensorcast.functions.values import plain_number
from sensorcast.operators import dedup, validation
from sensorcast.plans import forecast, readings


def _dir(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_active_sensors_within_five_percent(spark):
    d = _dir("sf0.01")
    got = {r.date: (r.sensors, r.lines) for r in readings.approx_active_sensors_per_day(spark, d).collect()}
    valid = validation.valid_readings(spark.read.parquet(f"{d}/readings.parquet").select(
        "reading_id", "sensor", "ts_text", "value"))
    exact = {r.date: (r.s, r.n) for r in valid.groupBy("date").agg(
        F.count_distinct("sensor").alias("s"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for k, (s, n) in exact.items():
        assert got[k][1] == n and abs(got[k][0] - s) <= 0.05 * s


def _rank_ok(values, q, p):
    values = np.sort(values)
    n = len(values)
    target = math.ceil(p * n)
    lo, hi = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
    return min(abs(r - target) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_value_quantiles_rank_error(spark):
    d = _dir("sf0.01")
    got = {r.sensor: r for r in readings.approx_value_quantiles(spark, d).collect()}
    latest = dedup.latest_per_minute(validation.valid_readings(spark.read.parquet(f"{d}/readings.parquet").select(
        "reading_id", "sensor", "ts_text", "value")))
    nums = latest.select("sensor", plain_number("value").alias("x")).where("x is not null")
    per = {}
    for r in nums.collect():
        per.setdefault(r.sensor, []).append(r.x)
    assert set(per) == set(got)
    for s, vals in per.items():
        g = got[s]
        assert g.n == len(vals) and g.min == min(vals) and g.max == max(vals)
        for q, p in ((g.q1, 0.25), (g.median, 0.5), (g.q3, 0.75)):
            assert _rank_ok(np.array(vals), q, p)


def test_label_summary_and_stratified_sketch(spark):
    d = _dir("sf0.01")
    r = forecast.approx_label_summary(spark, d).first()
    vals = np.array([x.average for x in spark.read.parquet(f"{d}/labelled_days.parquet").collect()])
    assert r.min == vals.min() and r.max == vals.max() and math.isclose(r.mean, vals.mean())
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        assert _rank_ok(vals, q, p)
    split = forecast.approx_stratified_split(spark, d).collect()
    assert len(split) == len(vals)
    again = forecast.approx_stratified_split(spark, d).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))
    for b in {x.bin for x in split}:
        m = [x.is_train for x in split if x.bin == b]
        assert abs(sum(m) - 0.7 * len(m)) <= 3 * math.sqrt(len(m))
