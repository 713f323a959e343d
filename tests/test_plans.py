"""Physical plans: pruning reaches the scan, and no window runs over raw readings."""

import os

from pyspark.sql import functions as F

from helpers import complete_days
from sensorcast.operators import scan
from sensorcast.plans import readings
from sensorcast.sources.store import ReadingTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replica_scan_prunes_partitions_and_columns(spark, scratch_dir):
    store = ReadingTable(spark, os.path.join(scratch_dir, "store"), copies=3, measures=2)
    store.replace(complete_days(spark))
    plan = _plan(scan.scan_replica(store.rows(), 1, 0))
    assert "PartitionFilters: [isnotnull(replica" in plan and "(replica#" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "measure_0" in read_schema and "measure_1" not in read_schema


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line]


def test_reading_jobs_prune_columns_and_avoid_sensor_windows(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (readings.daily_profiles, readings.closed_day_segments, readings.late_readings):
        plan = _plan(job(spark, d))
        for schema in [p.split("\n")[0] for p in plan.split("ReadSchema: ")[1:]]:
            assert "extra" not in schema and "source_file" not in schema
    assert _windows(_plan(readings.daily_profiles(spark, d))) == []
    # Positional segments: the only window runs over the per-day table.
    plan = _plan(readings.closed_day_segments(spark, d))
    seg = _windows(plan)
    assert len(seg) == 1 and "RowFrame, 1, unboundedfollowing" in seg[0]
    assert plan.count("FileScan parquet") == 1
    # Late readings: windows run inside id blocks or over the per-block table.
    late = _windows(_plan(readings.late_readings(spark, d)))
    assert late and all("_blk" in w for w in late)


def test_profiles_pre_aggregate_before_the_shuffle(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(readings.daily_profiles(spark, d))
    assert "partial_max_by" in plan and "partial_max(" in plan


def test_replica_scan_prunes_after_merges(spark, scratch_dir):
    from helpers import reading_lines

    store = ReadingTable(spark, os.path.join(scratch_dir, "merged"), copies=3, measures=2)
    store.replace(complete_days(spark), "a")
    store.merge(reading_lines(spark, [("S001", "2024-01-01 00:00", "7")]).withColumn("reading_id", F.lit(999).cast("long")), "b")
    assert store.deliveries() == ["a", "b"]
    plan = _plan(scan.scan_replica(store.rows(), 1, 0))
    assert "PartitionFilters: [isnotnull(replica" in plan
    assert scan.scan_replica(store.rows(), 1, 0).where("ts_text = '2024-01-01 00:00' and sensor = 'S001'").first().value == "7"
