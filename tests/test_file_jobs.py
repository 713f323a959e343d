"""Jobs that start from files, and the forecasts per meter, on small made-up input."""

import datetime as dt
import os

from conftest import sf_dir
from pyspark.sql import functions as F

from sensorcast.plans import forecast, profiles, readings, store


def test_later_deliveries_win_and_text_stays_exact(spark, scratch_dir):
    # Made-up lines: quoted commas and line breaks, an empty value, a short line and a time with a line break.
    first = 'A,2024-01-01 00:00,old\nA,2024-1-1 0:10," 1,5"\nB,2024-01-01 00:00,\nB,2024-01-01 00:10\n' + "C,2024-01-01 00:00,1\n" * 2_000
    second = 'A,2024-01-01 00:00,new,x,y\nD,"2024-01-01 00:00\n",7\nD,2024-01-01 00:00,"two\nlines"\n'
    for name, text in (("in%2Fa+1.csv", first), ("in%2Fb.csv", second)):
        os.makedirs(os.path.join(scratch_dir, "files", f"source_file={name}"))
        with open(os.path.join(scratch_dir, "files", f"source_file={name}", "part.csv"), "w") as out:
            out.write(text)
    root = os.path.join(scratch_dir, "store")
    rows = store.load_delivery_files(spark, os.path.join(scratch_dir, "files"), root=root).collect()
    assert {(r.sensor, r.ts_text, r.value, r.source_file) for r in rows} == {
        ("A", "2024-01-01 00:00", "new", "in/b.csv"), ("A", "2024-1-1 0:10", " 1,5", "in/a+1.csv"),
        ("B", "2024-01-01 00:00", "", "in/a+1.csv"), ("C", "2024-01-01 00:00", "1", "in/a+1.csv"),
        ("D", "2024-01-01 00:00", "two\nlines", "in/b.csv")}
    bad = store.ReadingTable(spark, root).refused().select("source_file", "reason").collect()
    assert sorted(map(tuple, bad)) == [("in/a+1.csv", "too_few_fields"), ("in/b.csv", "bad_time")]


def test_training_days_come_from_the_exported_profiles(spark, scratch_dir):
    keyed = [("DG1", "2024-01-01 00:00", " 4 "), ("DG1", "2024-01-01 00:20", "2"), ("DG1", "2024-01-03 00:00", "9"), ("DG1", "2024-01-02 00:00", "ERR")]
    rows = spark.createDataFrame([(f"1-{i}", 1, f"1{s}", t, v) for i, (s, t, v) in enumerate(keyed)],
                                 "row_key string, replica int, tagged_sensor string, ts_text string, measure_0 string")
    rows.withColumn("ts", F.to_timestamp("ts_text")).write.parquet(os.path.join(scratch_dir, "keyed_readings.parquet"))
    out = os.path.join(scratch_dir, "out")
    got = profiles.training_set_from_store(spark, scratch_dir, out=out).orderBy("date").collect()
    assert [tuple(r) for r in got] == [("DG1", dt.date(2024, 1, 1), [4.0, 0.0, 2.0], 3.0), ("DG1", dt.date(2024, 1, 3), [9.0], 0.0)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    assert spark.read.option("header", True).csv(f"{out}/training").columns == ["Date", "V1", "V2", "V3", "Average", "sensor"]


def test_coming_day_ignores_placeholder_labels(spark, scratch_dir):
    days = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "labelled_days.parquet"))
    newest = days.groupBy("sensor").agg(F.max("date").alias("newest"))
    changed = days.join(newest, "sensor").withColumn("average", F.when(F.col("date") == F.col("newest"), 1e9).otherwise(F.col("average")))
    changed.drop("newest").write.parquet(os.path.join(scratch_dir, "labelled_days.parquet"))
    run = lambda folder: sorted(map(tuple, forecast.forecast_coming_day(spark, folder).collect()))
    assert run(scratch_dir) == run(sf_dir("sf0.01")) and len(run(scratch_dir)) == newest.count()


def test_errors_per_meter(spark):
    rows = forecast.forecast_by_meter_error(spark, sf_dir("sf0.01")).collect()
    assert rows and all(abs(r.me) <= r.mae + 1e-9 and r.mae <= r.rmse + 1e-9 for r in rows)
    held_out = forecast.forest_forecast(spark, sf_dir("sf0.01")).where("label <> 0").groupBy("sensor").count().collect()
    assert {r.sensor: r.n for r in rows} == {r["sensor"]: r["count"] for r in held_out}


def test_day_profiles_shuffle_once(spark):
    for job in (readings.daily_profiles, readings._text_profiles):
        plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1
