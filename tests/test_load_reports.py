"""Energy, spike and gap reports, and delivery files, on small made-up readings."""

import datetime as dt
import os

import numpy as np
import pytest
from helpers import reading_lines
from pyspark.sql import functions as F

from sensorcast.functions.times import local_minute
from sensorcast.operators import network
from sensorcast.plans import readings
from sensorcast.sources import files


@pytest.fixture()
def report(spark, scratch_dir):
    def run(job, rows):
        reading_lines(spark, rows).write.mode("overwrite").parquet(os.path.join(scratch_dir, "readings.parquet"))
        return [tuple(r) for r in job(spark, scratch_dir).collect()]

    return run


def test_energy_averages_inside_a_slot(report):
    day = dt.date(2024, 1, 1)
    rows = [("A", "2024-01-01 00:00", "10"), ("A", "2024-01-01 00:05", "20"), ("A", "2024-1-1 0:10", "30"), ("A", "2024-01-01 01:00", "ERR"),
            ("A", "2024-01-01 02:00", "5"), ("A", "2024-01-01 02:00", "-")]
    assert report(readings.meter_daily_energy, rows) == [("A", day, 45.0, 30.0, 2 / 144)]


def test_spikes_are_measured_against_the_median(report):
    rows = [("A", f"2024-01-01 00:{i}0", v) for i, v in enumerate(["40", "50", "60", "99999", "-5"])] + [("B", "2024-01-01 00:00", "0")]
    assert report(readings.spike_readings, rows) == [("A", dt.date(2024, 1, 1), 55.0, 1, 99999.0, [4])]


def test_gaps_lie_between_filled_slots(report):
    rows = [("A", f"2024-01-01 {t}", "x") for t in ("10:00", "10:14", "10:41", "10:41")] + [("B", "2024-01-01 00:00", "1")]
    assert report(readings.reading_gaps, rows) == [("A", dt.datetime(2024, 1, 1, 10, 20), dt.datetime(2024, 1, 1, 10, 40), 2)]


def test_a_line_break_after_the_minute_is_refused(spark):
    rows = spark.createDataFrame([("2024-01-01 00:00\n",), ("2024-01-01 00:00",)], "t string")
    assert [r[0] for r in rows.select(local_minute("t").isNull()).collect()] == [True, False]


def test_delivery_ids_follow_the_file_name_not_its_size(spark, scratch_dir):
    for name, n in (("a.csv", 2), ("b.csv", 5_000), ("c.csv", 1)):
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.writelines(f"M{i},2024-01-01 00:00,{name}\n" for i in range(n))
    rows = files.read_reading_files(spark, scratch_dir).orderBy("reading_id").collect()
    assert [(r["value"], r["sensor"]) for r in rows] == [(f, f"M{i}") for f, n in (("a.csv", 2), ("b.csv", 5_000), ("c.csv", 1)) for i in range(n)]


def test_delivered_lines_are_numbered_without_sorting_them(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as out:
        out.write("M1,2024-01-01 00:00,1\n")
    plan = files.read_reading_files(spark, scratch_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not any(line.lstrip(" :+-").startswith("Sort ") and "_row" in line for line in plan.splitlines())


def test_network_fit_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(0)
    rows = [(x.tolist(), float(1 / (1 + np.exp(-x.sum())))) for x in rng.standard_normal((120, 3))]
    data = spark.createDataFrame(rows, "x array<double>, y double")
    fits = [network.fit_networks(d, [network.NetworkSpec(size=2, decay=0.01)], seed=3, max_iter=30)[0]
            for d in (data.coalesce(1), data.repartition(4), data.repartition(7, F.col("y")))]
    assert all(np.allclose(fits[0].theta, f.theta, atol=1e-9) for f in fits)


def test_profile_files_keep_spaces_around_text(spark, scratch_dir):
    values = [" 41.2", "5 "] + [None] * 142
    rows = spark.createDataFrame([(" DG1", dt.date(2024, 1, 1), values)], "sensor string, date date, values array<string>")
    out = os.path.join(scratch_dir, "profiles")
    files.write_profiles_csv(rows, out)
    text = [r["value"] for r in spark.read.option("lineSep", "\r\n").text(out).collect()]
    assert [line.split(",")[:4] for line in text if not line.startswith("Sensor")] == [[" DG1", "2024-01-01", " 41.2", "5 "]]
