"""Wide daily-profile lines to labelled training days.

A day's label is the **next available** day's total divided by the **current**
day's number of values: the next day's mean when both days are complete.
Calendar gaps are ignored, and each sensor's newest day gets the placeholder
0.0.  Blank inner fields read as 0.0 and lower the mean; trailing blanks are
dropped and shorten the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.fields import bad_value_count, profile_values, split_fields


def split_profile_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no > 0``) split into ``fields`` with ``n_bad`` junk value fields."""
    return split_data_lines(lines.where(F.col("line_no") != 0))


def split_data_lines(data: DataFrame) -> DataFrame:
    """As :func:`split_profile_lines`, for lines without their headers."""
    staged = data.select("line_id", "file_name", "line", F.explode(F.array(split_fields("line"))).alias("fields"))
    return staged.withColumn("n_bad", bad_value_count(F.col("fields")))


def parse_lines(split: DataFrame) -> DataFrame:
    """Good lines as ``line_id, sensor, date, values, n``."""
    good = split.where(F.col("n_bad") == 0)
    vals = profile_values(F.col("fields"))
    return good.select(
        "line_id",
        F.try_element_at("fields", F.lit(1)).alias("sensor"),
        F.try_to_date(F.try_element_at("fields", F.lit(2)), "yyyy-MM-dd").alias("date"),
        vals.alias("values"),
        F.size(vals).alias("n"),
    )


def quarantined_lines(split: DataFrame) -> DataFrame:
    """Lines with a value field that is neither blank nor a number: ``line_id, file_name, line, n_bad``."""
    return split.where(F.col("n_bad") > 0).select("line_id", "file_name", "line", "n_bad")


def profile_total(values: Column) -> Column:
    """Sum of the values, left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def profile_means(parsed: DataFrame) -> DataFrame:
    """``line_id, sensor, date, total, n, mean`` (mean 0.0 for an empty profile)."""
    total = profile_total(F.col("values"))
    return parsed.select(
        "line_id", "sensor", "date", total.alias("total"), "n",
        F.when(F.col("n") > 0, total / F.col("n")).otherwise(F.lit(0.0)).alias("mean"),
    )


def profile_width(parsed: DataFrame) -> DataFrame:
    """One row: ``width`` (longest profile), ``shortest``, ``lines`` counted."""
    return parsed.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("width"),
        F.coalesce(F.min("n"), F.lit(0)).cast("int").alias("shortest"),
        F.count(F.lit(1)).alias("lines"),
    )


def latest_line_per_day(parsed: DataFrame) -> DataFrame:
    """One line per (sensor, date): the one with the largest line_id."""
    g = parsed.groupBy("sensor", "date").agg(F.max_by(F.col("values"), F.col("line_id")).alias("values"))
    return g


def label_next_day(days: DataFrame, placeholder: float = 0.0) -> DataFrame:
    """Add ``average``: next later day's total over this day's length, per sensor.

    ``days`` has one row per (sensor, date) with ``values``.  The window runs
    over a sensor's days, bounded by the span it reports.
    """
    w = Window.partitionBy("sensor").orderBy("date")
    n = F.size("values")
    nxt = F.lead(profile_total(F.col("values"))).over(w)
    avg = F.when((n > 0) & nxt.isNotNull(), nxt / n).otherwise(F.lit(placeholder))
    return days.select("sensor", "date", "values", avg.alias("average"))


def busiest_sensor(split: DataFrame):
    """The sensor id with the most data lines, ties to the smallest id."""
    counts = split.groupBy(F.try_element_at("fields", F.lit(1)).alias("sensor")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.where(F.col("sensor").isNotNull()).orderBy(F.desc("n"), F.asc("sensor")).limit(1).collect()
    return top[0].sensor if top else None


def pad_to(values: Column, width: int) -> Column:
    """The first ``width`` positions of ``values``, null beyond its length."""
    if width <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.try_element_at(values, i))
