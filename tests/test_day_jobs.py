"""Filled gaps, the load of all meters, weekly backtests and forecasts on the stream."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from conftest import sf_dir
from helpers import reading_lines
from pyspark.sql import functions as F

from sensorcast.plans import forecast, readings


def test_short_gaps_lie_on_a_line_across_midnight(spark, scratch_dir):
    rows = [("A", "2024-01-01 23:40", "10"), ("A", "2024-01-02 00:10", "40"), ("A", "2024-01-02 00:13", "999"), ("A", "2024-01-02 01:30", "5"),
            ("A", "2024-01-02 02:00", "ERR"), ("A", "2024-01-02 02:40", "12"), ("B", "2024-01-01 00:00", "x")]
    reading_lines(spark, rows).write.parquet(os.path.join(scratch_dir, "readings.parquet"))
    one, two = readings.training_days_gap_filled(spark, scratch_dir).orderBy("date").collect()
    filled = lambda r: {i: v for i, v in enumerate(r["values"]) if v is not None}
    assert filled(one) == {142: 10.0, 143: 20.0}
    assert filled(two) == {0: 30.0, 1: 40.0, 9: 5.0, **{9 + i: 5.0 + i for i in range(1, 8)}}
    assert (one.n_interpolated, two.n_interpolated) == (1, 7) and two.average == 0.0
    assert one.average == pytest.approx(sum(filled(two).values()) / len(filled(two)))


def test_the_load_of_a_day_adds_up_to_its_energy(spark):
    day = F.to_date("slot_start")
    curve = {r["d"]: r["t"] for r in readings.total_load_curve(spark, sf_dir("sf0.001")).groupBy(day.alias("d")).agg(F.sum("total").alias("t")).collect()}
    energy = readings.meter_daily_energy(spark, sf_dir("sf0.001"))
    total = {r["date"]: r["t"] for r in energy.groupBy("date").agg(F.sum(energy.columns[2]).alias("t")).collect()}
    assert curve == pytest.approx({d: t for d, t in total.items() if t is not None})


def test_changed_days_over_the_old_ones_give_all_days(spark, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "readings.parquet"))
    cut = lines.approxQuantile("reading_id", [0.9], 0.0)[0]
    lines.where(F.col("reading_id") < cut).write.parquet(os.path.join(scratch_dir, "readings.parquet"))
    rows = lambda df: {(r.sensor, r.date): (r.n_slots, r.day_mean, r.next_day_mean) for r in df.collect()}
    old, new = rows(readings.daily_mean_next_day(spark, scratch_dir)), rows(readings.daily_mean_next_day(spark, sf_dir("sf0.01")))
    changed = readings.refresh_training_days(spark, lines.withColumn("is_new", F.col("reading_id") >= cut))
    assert {**old, **rows(changed)} == new and 0 < changed.count() < len(new)
    assert {(r.sensor, r.date) for r in changed.where("change = 'new'").collect()} == set(new) - set(old)


def test_a_repeated_number_changes_no_day(spark, scratch_dir):
    rows = [("A", "2024-01-01 00:00", "1"), ("A", "2024-01-02 00:00", "2"), ("A", "2024-01-04 00:00", "3"),
            ("A", "2024-01-04 00:00", "3.0"), ("A", "2024-01-02 00:00", "5"), ("B", "2024-01-01 00:00", "ERR")]
    got = readings.refresh_training_days(spark, reading_lines(spark, rows).withColumn("is_new", F.col("reading_id") > 3)).collect()
    assert {(r.sensor, r.date.day, r.change) for r in got} == {("A", 1, "label"), ("A", 2, "changed"), ("B", 1, "new")}


def test_a_week_is_forecast_from_what_was_known_before(spark, scratch_dir):
    days = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "labelled_days.parquet"))
    cut = dt.date(2024, 11, 1)
    days.where(F.col("date") < F.lit(cut)).write.parquet(os.path.join(scratch_dir, "labelled_days.parquet"))
    rows = forecast.backtest_by_week(spark, scratch_dir).collect()
    dates = defaultdict(list)
    for r in days.where(F.col("date") < F.lit(cut)).select("sensor", "date").collect():
        dates[r.sensor].append(r.date)
    known = [later for d in dates.values() for later in sorted(d)[1:]]
    assert rows and all(r.week.weekday() == 0 and 0 <= (r.date - r.week).days < 7 for r in rows)
    assert {r.week: r.n_train for r in rows} == {r.week: sum(k < r.week for k in known) for r in rows}
    assert all(r.date < max(dates[r.sensor]) for r in rows)
