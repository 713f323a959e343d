"""Jobs that build, maintain and read the keyed reading store.

Loading jobs write a real store below a fresh folder of the session's
checkpoint root (see :func:`sensorcast.session.work_dir`) unless a store root
is given, and return its current rows.  Reading jobs work on the
``keyed_readings`` snapshot of a data folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.keys import untag_exact
from sensorcast.functions.times import minute_fields, parsed_once
from sensorcast.operators import dedup, profiles, replicate, scan, validation
from sensorcast.session import work_dir
from sensorcast.sources import files
from sensorcast.sources.store import ReadingTable, first_bad_line, load_files, load_whole, position_by
from sensorcast.sources.tables import read_keyed_readings, read_readings, spread

log = logging.getLogger(__name__)

LINE_COLUMNS = ("reading_id", "source_file", "sensor", "ts_text", "value")
STORE_COLUMNS = ["row_key", "replica", "tagged_sensor", "ts_text", "measure_0", "measure_1"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_readings(spark, data_dir).select(*LINE_COLUMNS))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_keyed_readings(spark, data_dir))


def replicate_readings(spark: SparkSession, data_dir: str, copies: int = 12) -> DataFrame:
    """Each deduplicated reading as ``copies`` keyed, tagged row copies."""
    replicate.check_copies(copies)
    latest = dedup.latest_per_minute(validation.valid_readings(_lines(spark, data_dir).drop("source_file")))
    rows = replicate.replicate_rows(latest, copies)
    return rows.select("row_key", "replica", "tagged_sensor", "value")


def load_reading_store(
    spark: SparkSession, data_dir: str, copies: int = 3, measures: int = 2, root: str | None = None,
    zone: str = "UTC", strict: bool = False,
) -> DataFrame:
    """Validate every line, quarantine the invalid ones and replace the store with
    the latest delivery per reading, ``copies`` row copies and ``measures`` value copies.

    With ``strict`` an invalid line fails the job instead, before the store is touched.
    """
    store = ReadingTable(spark, root or work_dir(spark, "reading-store"), copies, measures, zone)
    lines = _lines(spark, data_dir)
    store.replace(validation.require_valid(lines) if strict else lines, "full-load")
    return store.rows()


def load_store_local_time(spark: SparkSession, data_dir: str, zone: str = "Europe/Paris", root: str | None = None) -> DataFrame:
    """As :func:`load_reading_store`, with times read on the meters' own clocks, across clock changes too."""
    return load_reading_store(spark, data_dir, root=root, zone=zone)


def load_whole_deliveries(spark: SparkSession, lines: DataFrame, copies: int = 3, measures: int = 2, root: str | None = None) -> DataFrame:
    """Load the deliveries (``source_file``) in ``lines`` all or nothing: one with an invalid line is refused as a whole.

    Refused deliveries are logged and written, each with its first invalid line,
    to ``refused_deliveries`` below ``root``.
    """
    root = root or work_dir(spark, "reading-store")
    store = ReadingTable(spark, root, copies, measures)
    refused = load_whole(store, lines.select(*LINE_COLUMNS))
    refused.write.mode("overwrite").parquet(f"{root}/refused_deliveries")
    log.warning("%s deliveries refused, see %s/refused_deliveries", refused.count(), root)
    return store.rows().select(*STORE_COLUMNS)


def load_delivery_files(
    spark: SparkSession, deliveries: str, copies: int = 3, measures: int = 2, root: str | None = None
) -> DataFrame:
    """Replace the store with the headerless CSV files in folder ``deliveries``; the last delivered line wins.

    Returns the winning line of each sensor and minute with the file it came
    from.  Invalid lines stand, with their file, in the store's quarantine.
    """
    root = root or work_dir(spark, "reading-store")
    lines_path = work_dir(spark, "delivered-lines")
    files.read_reading_files(spark, deliveries).select(*LINE_COLUMNS).write.option("compression", "zstd").parquet(lines_path)
    store = ReadingTable(spark, root, copies, measures, kept=("source_file",))
    store.replace(spark.read.parquet(lines_path), "deliveries")
    return store.rows().where("replica = 0").select(
        untag_exact("tagged_sensor", F.lit(0)).alias("sensor"), "ts", "ts_text", F.col("measure_0").alias("value"), "source_file")


def load_until_first_bad_line(
    spark: SparkSession, data_dir: str, copies: int = 3, measures: int = 2, root: str | None = None
) -> DataFrame:
    """Store the lines that arrived before the first invalid line; that line ends the load."""
    replicate.check_copies(copies, measures)
    lines = _lines(spark, data_dir)
    bad = first_bad_line(lines)
    if bad is not None:
        log.warning("load stopped at the first invalid line: %s", bad)
        lines = lines.where(F.col("reading_id") < bad.reading_id)
    store = ReadingTable(spark, root or work_dir(spark, "reading-store"), copies, measures)
    store.replace(lines, "until-first-bad-line")
    return store.rows().select(*STORE_COLUMNS)


def merge_reading_batches(
    spark: SparkSession, data_dir: str, copies: int = 3, measures: int = 2, root: str | None = None
) -> DataFrame:
    """Load the first delivery file, then upsert each later file in arrival order."""
    store = ReadingTable(spark, root or work_dir(spark, "reading-store"), copies, measures)
    load_files(store, _lines(spark, data_dir))
    return store.rows().select(*STORE_COLUMNS)


def resume_reading_load(
    spark: SparkSession, data_dir: str, copies: int = 3, measures: int = 2, root: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load delivery files one by one, skipping those already loaded.

    Run it again on the same ``root`` after an interruption and it resumes after
    the last completed file.
    """
    store = ReadingTable(spark, root or work_dir(spark, "reading-store"), copies, measures)
    load_files(store, _lines(spark, data_dir), stop_after=stop_after)
    return store.rows().select(*STORE_COLUMNS)


def scan_replica(spark: SparkSession, data_dir: str, replica: int = 1, measure: int = 2) -> DataFrame:
    """One replica and one value copy of the store, sensor ids untagged."""
    return scan.scan_replica(read_keyed_readings(spark, data_dir), replica, measure).drop("ts")


def scan_replica_prefix(spark: SparkSession, data_dir: str, replica: int = 1, measure: int = 0) -> DataFrame:
    """Key-prefix scan in row-key byte order, with each row's 0-based position."""
    rows = scan.scan_replica_prefix(read_keyed_readings(spark, data_dir), replica, measure)
    return position_by(rows, "row_key").select("position", "row_key", "replica", "sensor", "ts_text", "value")


def untag_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids recovered from tagged ids, the exact way and the first-occurrence way."""
    return scan.untag_both_ways(read_keyed_readings(spark, data_dir), scanned_replica=1)


def _replica_rows(spark: SparkSession, data_dir: str, replica: int, measure: int) -> DataFrame:
    store = read_keyed_readings(spark, data_dir)
    return spread(scan.scan_replica(store, replica, measure))


def extract_daily_profiles(
    spark: SparkSession, data_dir: str, replica: int = 1, measure: int = 0, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """One text profile of 144 slots per sensor and day from one replica and value copy.

    The wide CSV ``Sensor,Date,00:00,...,23:50`` is written to ``out`` (default:
    a new folder under the checkpoint root), an existing one only with
    ``mode="overwrite"``.
    """
    rows = parsed_once(_replica_rows(spark, data_dir, replica, measure), "ts_text", "_local")
    f = minute_fields("_local")
    slotted = rows.where(F.col("_local").isNotNull()).select("sensor", "value", f["date"].alias("date"),
                                                             f["slot"].alias("slot"))
    root = work_dir(spark, "profile-export")
    result = files.written(profiles.text_day_profiles(slotted), f"{root}/days")
    files.write_profiles_csv(result, out or f"{root}/profiles", mode)
    return result


def extract_closed_days(spark: SparkSession, data_dir: str, replica: int = 1, measure: int = 0) -> DataFrame:
    """Positional days of one replica: values in time order, cut at each 23:50 row."""
    rows = _replica_rows(spark, data_dir, replica, measure)
    rows = rows.withColumn("epoch", F.unix_seconds("ts")).withColumns(dedup.minute_columns()).withColumn(
        "is_close", F.col("ts_text").endswith("23:50")
    )
    seg = profiles.closed_segments(rows)
    return seg.select("sensor", "date", "values")
