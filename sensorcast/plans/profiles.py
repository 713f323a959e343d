"""Jobs over wide daily-profile CSV lines (``profile_lines.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.operators import labelling
from sensorcast.plans.store import extract_daily_profiles
from sensorcast.session import work_dir
from sensorcast.sources import files
from sensorcast.sources.tables import read_profile_lines, spread


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spread(read_profile_lines(spark, data_dir).select("line_id", "file_name", "line_no", "line"))
    return labelling.split_profile_lines(lines)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelling.parse_lines(_split(spark, data_dir))


def parse_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good data line as ``line_id, sensor, date, values, n``."""
    return _parsed(spark, data_dir)


def profile_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines refused for non-numeric value fields, with file and line id."""
    return labelling.quarantined_lines(_split(spark, data_dir))


def profile_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good line's total, length and mean (total over its own length)."""
    return labelling.profile_means(_parsed(spark, data_dir))


def profile_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest profile among the good data lines, and their count."""
    return labelling.profile_width(_parsed(spark, data_dir))


def _labelled(parsed: DataFrame) -> DataFrame:
    return labelling.label_next_day(labelling.latest_line_per_day(parsed))


def _width(days: DataFrame) -> int:
    return days.agg(F.coalesce(F.max(F.size("values")), F.lit(0))).first()[0]


def label_profile_files(spark: SparkSession, profiles: str, out: str) -> DataFrame:
    """Labelled days of the wide profile files in folder ``profiles``.

    Writes lines with junk values to ``out/quarantine`` and one training CSV
    per sensor, newest day first, below ``out/training``.
    """
    split = labelling.split_data_lines(files.read_profile_files(spark, profiles))
    days = files.written(_labelled(labelling.parse_lines(_quarantined(split, out))), f"{out}/days")
    files.write_training_csv_per_sensor(days, f"{out}/training", _width(days))
    return days


def training_set_from_store(
    spark: SparkSession, data_dir: str, replica: int = 1, measure: int = 0, out: str | None = None
) -> DataFrame:
    """Labelled training days by way of the exported profile file of one replica and value copy.

    Files go below ``out``, a new folder (default: one under the checkpoint root).
    """
    out = out or work_dir(spark, "training-set")
    extract_daily_profiles(spark, data_dir, replica, measure, out=f"{out}/profiles")
    return label_profile_files(spark, f"{out}/profiles", out)


def _quarantined(split: DataFrame, root: str) -> DataFrame:
    """``split`` unchanged, after its lines with junk values were written to ``root/quarantine``."""
    labelling.quarantined_lines(split).write.parquet(f"{root}/quarantine")
    return split


def label_next_day(spark: SparkSession, data_dir: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Every sensor's days labelled with the next available day's mean.

    One training CSV per sensor (``sensor=<id>``), newest day first and as wide
    as the longest profile, is written below ``out`` (default: a new folder under
    the checkpoint root), over existing ones only with ``mode="overwrite"``.
    Lines with junk values go to a ``quarantine`` table under the checkpoint root.
    """
    root = work_dir(spark, "training-days")
    days = files.written(_labelled(labelling.parse_lines(_quarantined(_split(spark, data_dir), root))), f"{root}/days")
    files.write_training_csv_per_sensor(days, out or f"{root}/training", _width(days), mode)
    return days


def label_one_sensor(
    spark: SparkSession, data_dir: str, sensor: str | None = None, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Labelled days of one meter (default: the one with the most data lines).

    Only that meter's lines are parsed, so junk in other meters' lines never
    matters.  Its training CSV, newest day first, is written to ``out`` (default:
    a new folder under the checkpoint root), over an existing one only with
    ``mode="overwrite"``.
    """
    return _export_one_sensor(spark, data_dir, sensor, out, mode).select("date", "values", "average")


def _export_one_sensor(spark: SparkSession, data_dir: str, sensor: str | None, out: str | None, mode: str) -> DataFrame:
    """One meter's labelled days, after its training CSV was written."""
    root, split = work_dir(spark, "training-set"), _split(spark, data_dir)
    if sensor is None:
        sensor = labelling.busiest_sensor(split)
    mine = _quarantined(split.where(F.try_element_at("fields", F.lit(1)) == F.lit(sensor)), root)
    days = files.written(_labelled(labelling.parse_lines(mine)), f"{root}/days")
    files.write_training_csv(days, out or f"{root}/training", _width(days), mode)
    return days


def widen_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profiles spread to positions 1..n (n the longest profile), nulls as padding."""
    days = _labelled(_parsed(spark, data_dir))
    width = _width(days)
    padded = days.select("sensor", "date", labelling.pad_to(F.col("values"), width).alias("v"))
    return padded.select("sensor", "date", F.posexplode("v").alias("position", "v")).select(
        "sensor", "date", (F.col("position") + 1).cast("int").alias("position"), "v"
    )


def training_set_export(
    spark: SparkSession, data_dir: str, sensor: str | None = None, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The busiest meter's training rows: position (0 = newest), date, padded values, label.

    Their CSV is written as by :func:`label_one_sensor`.
    """
    days = _export_one_sensor(spark, data_dir, sensor, out, mode)
    width = _width(days)
    newest_first = Window.partitionBy("sensor").orderBy(F.desc("date"))
    return days.select(
        (F.row_number().over(newest_first) - 1).cast("int").alias("position"),
        "date",
        labelling.pad_to(F.col("values"), width).alias("v"),
        "average",
    )
