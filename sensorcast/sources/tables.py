"""Readers for the Parquet tables a data folder holds.

``readings``        raw reading lines in arrival order (``reading_id``)
``keyed_readings``  a snapshot of the keyed, replicated reading store
``profile_lines``   raw lines of wide daily-profile CSV files
``labelled_days``   training days with their next-day label

Readers return lazy DataFrames; callers select the columns they need so the
Parquet scan reads only those.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
KEYED_READINGS = "keyed_readings"
PROFILE_LINES = "profile_lines"
LABELLED_DAYS = "labelled_days"

READING_COLUMNS = ("reading_id", "source_file", "sensor", "ts_text", "value", "extra")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer splits than the cluster has cores.

    A small file stored as one row group scans as one task, which would run all
    row-level parsing on one core.  Such inputs are repartitioned round-robin
    across the default parallelism; inputs that already scan as enough splits
    (any large table) are returned unchanged, so no shuffle is added at scale.
    Pass a plain scan with filters and projections: its splits are known from
    the file listing, while counting the partitions of a shuffle would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # A separate projection keeps ``df`` itself free to be cached later.
    if df.select("*").rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def read_keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEYED_READINGS)


def read_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILE_LINES)


def read_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED_DAYS)


def stream_readings(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The reading lines as a stream of the table's files, all at once or ``files_per_batch`` at a time, oldest first."""
    reader = spark.readStream.schema(read_readings(spark, data_dir).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may also name a single file.
    return reader.parquet(f"{data_dir}/readings.parque[t]")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
