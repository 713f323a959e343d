"""Line checks applied before anything is loaded.

A reading line is valid when its sensor is non-empty, its time text is a real
calendar minute ``year-month-day hour:minute`` and its value is present.  The
value text itself is never checked: blanks, ``NaN`` and ``ERR`` are valid lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.times import minute_fields, parsed_once

EMPTY_SENSOR = "empty_sensor"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

LOCAL = "_local"
MINUTE_COLUMNS = ("epoch", "ts", "date", "minute_of_day", "hhmm", "on_grid", "slot")


def _sensor_ok() -> Column:
    return F.col("sensor").isNotNull() & (F.col("sensor") != "")


def _fields_ok() -> Column:
    return F.col("ts_text").isNotNull() & F.col("value").isNotNull()


def reason(local: Column) -> Column:
    """The first failed check of a line, or null for a valid line."""
    return (
        F.when(~_sensor_ok(), F.lit(EMPTY_SENSOR))
        .when(~_fields_ok(), F.lit(TOO_FEW_FIELDS))
        .when(local.isNull(), F.lit(BAD_TIME))
    )


def with_checks(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Raw lines with ``reason`` (null when valid) and the minute columns, instants being those of ``zone``."""
    staged = parsed_once(lines, "ts_text", LOCAL)
    fields = minute_fields(LOCAL, zone)
    return staged.select(
        *lines.columns, reason(F.col(LOCAL)).alias("reason"), *[fields[c].alias(c) for c in MINUTE_COLUMNS]
    )


def valid_readings(lines: DataFrame) -> DataFrame:
    """Valid lines with the minute columns: the input columns plus ``epoch, ts,
    date, minute_of_day, hhmm, on_grid, slot``."""
    staged = parsed_once(lines.where(_sensor_ok() & _fields_ok()), "ts_text", LOCAL)
    fields = minute_fields(LOCAL)
    kept = staged.where(F.col(LOCAL).isNotNull())
    return kept.select(*lines.columns, *[fields[c].alias(c) for c in MINUTE_COLUMNS])


def invalid_readings(lines: DataFrame) -> DataFrame:
    """One row per refused line: ``reading_id, source_file, reason``."""
    staged = parsed_once(lines.select("reading_id", "source_file", "sensor", "value", "ts_text"), "ts_text", LOCAL)
    r = reason(F.col(LOCAL))
    return staged.select("reading_id", "source_file", r.alias("reason")).where(F.col("reason").isNotNull())


def require_valid(lines: DataFrame) -> DataFrame:
    """Fail the job on an invalid line; pass the lines on unchanged otherwise."""
    staged = parsed_once(lines, "ts_text", LOCAL)
    r = reason(F.col(LOCAL))
    msg = F.concat(F.lit("invalid reading line "), F.col("reading_id").cast("string"), F.lit(": "), r)
    return staged.where(F.when(r.isNotNull(), F.raise_error(msg)).isNull()).drop(LOCAL)
