"""Line checks, deduplication and the two day groupings on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import complete_days, reading_lines
from sensorcast.operators import dedup, profiles, validation
from sensorcast.plans import readings


def test_line_checks_and_reasons(spark):
    # Made-up lines, several deliberately malformed.
    lines = reading_lines(spark, [
        ("A", "2024-01-01 00:00", "1"),
        ("A", "2024-1-1 0:10", "1"),
        ("A", "not-a-time", "2"),
        ("A", "2024-01-01 00:20", None),
        ("A", "2024-01-01 00:30", "x"),
        ("A", "2024-01-01 00:40", ""),
        ("", "2024-01-01 00:50", "3"),
        ("A", "2024-02-30 00:00", "3"),
        ("A", "2024-01-01 24:00", "3"),
        ("A", "2024-01-01 10:20:00", "3"),
        ("A", " 2024-01-01 10:20", "3"),
    ])
    bad = {r.reading_id: r.reason for r in validation.invalid_readings(lines).collect()}
    assert bad == {3: "bad_time", 4: "too_few_fields", 7: "empty_sensor", 8: "bad_time", 9: "bad_time",
                   10: "bad_time", 11: "bad_time"}
    assert validation.valid_readings(lines.drop("source_file")).count() == 4


def test_unpadded_and_padded_text_are_one_minute(spark):
    lines = reading_lines(spark, [("A", "2024-9-3 7:5", "1"), ("A", "2024-09-03 07:05", "2"), ("a", "2024-09-03 07:05", "3")])
    latest = dedup.latest_per_minute(validation.valid_readings(lines.drop("source_file")))
    rows = {r.sensor: (r.value, r.deliveries, r.ts) for r in latest.collect()}
    assert rows["A"] == ("2", 2, dt.datetime(2024, 9, 3, 7, 5))
    assert rows["a"][0] == "3"


def test_later_delivery_changes_one_cell_only(spark):
    base = complete_days(spark)
    extra = reading_lines(spark, [("S001", "2024-01-01 00:00", "99")]).withColumn("reading_id", F.lit(10_000).cast("long"))
    both = base.unionByName(extra)
    prof = profiles.text_day_profiles(dedup.latest_per_minute(validation.valid_readings(both.drop("source_file"))))
    got = {(r.sensor, str(r.date)): r for r in prof.collect()}
    assert got[("S001", "2024-01-01")]["values"][0] == "99"
    assert got[("S001", "2024-01-01")]["values"][1] == "10.25"
    assert got[("S001", "2024-01-01")]["values"][4] == "11"
    assert got[("S001", "2024-01-01")].n_filled == 144
    assert len(got) == 3


def test_gappy_days_by_slot_and_by_position(spark):
    lines = reading_lines(spark, [
        ("A", "2024-01-01 00:00", "1"), ("A", "2024-01-01 00:20", "2"), ("A", "2024-01-01 23:50", "3"),
        ("A", "2024-01-02 00:00", "4"), ("A", "2024-01-03 23:50", "5"), ("A", "2024-01-04 00:00", "6"),
        ("B", "2024-01-01 23:50", "7"), ("B", "2024-01-02 00:00", "8"),
    ])
    latest = dedup.latest_per_minute(validation.valid_readings(lines.drop("source_file")))
    segs = profiles.closed_segments(latest.withColumn("is_close", F.col("minute_of_day") == 23 * 60 + 50))
    got = {(r.sensor, str(r.date)): list(r["values"]) for r in segs.collect()}
    assert got == {("A", "2024-01-01"): ["1", "2", "3"], ("A", "2024-01-03"): ["4", "5"], ("B", "2024-01-01"): ["7"]}
    slots = profiles.numeric_day_profiles(latest).collect()
    assert len(slots) == 6
    a1 = [r for r in slots if r.sensor == "A" and str(r.date) == "2024-01-01"][0]
    assert a1["values"][0] == 1.0 and a1["values"][1] is None and a1["values"][2] == 2.0 and a1["values"][143] == 3.0


def test_slot_and_position_grouping_agree_on_complete_days(spark):
    latest = dedup.latest_per_minute(validation.valid_readings(complete_days(spark).drop("source_file")))
    by_slot = {(r.sensor, str(r.date)): list(r["values"]) for r in profiles.text_day_profiles(latest).collect()}
    segs = profiles.closed_segments(latest.withColumn("is_close", F.col("minute_of_day") == 23 * 60 + 50))
    by_pos = {(r.sensor, str(r.date)): list(r["values"]) for r in segs.collect()}
    assert by_slot == by_pos and len(by_slot) == 3


def test_day_means_and_next_day_labels(spark):
    latest = dedup.latest_per_minute(validation.valid_readings(complete_days(spark).drop("source_file")))
    days = profiles.numeric_day_profiles(latest).select(
        "sensor", "date", profiles.day_mean(F.col("values")).alias("day_mean"))
    got = {(r.sensor, str(r.date)): (round(r.day_mean, 6), r.next_day_mean)
           for r in profiles.with_next_day_mean(days).collect()}
    assert got == {("S001", "2024-01-01"): (27.875, 37.875), ("S001", "2024-01-02"): (37.875, 0.0),
                   ("S002", "2024-01-01"): (47.875, 0.0)}


def test_late_readings_survive_blocking(spark):
    # Blocks of 2 ids force the carry across blocks to matter.
    lines = reading_lines(spark, [("A", "2024-01-05 00:00", "1"), ("A", "2024-01-01 00:00", "1"),
                                  ("B", "2024-01-09 00:00", "1"), ("A", "2024-01-03 23:59", "1"),
                                  ("A", "2024-01-04 00:00", "1")])
    valid = validation.valid_readings(lines.drop("source_file"))
    late = {r.reading_id: r.lateness_minutes for r in dedup.late_readings(valid, block_size=2).collect()}
    assert late == {2: 4 * 1440, 4: 1441, 5: 1440}


def test_whole_table_jobs_keep_every_sensor(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sensors = readings.sensor_coverage(spark, d).select("sensor").distinct().count()
    valid = validation.valid_readings(spark.read.parquet(f"{d}/readings.parquet").select(
        "reading_id", "sensor", "ts_text", "value"))
    assert sensors == valid.select("sensor").distinct().count()
