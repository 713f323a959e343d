"""How complete each meter's record is, and where bad lines come from.

All counts are built bottom-up with partial aggregation: distinct
(sensor, minute) first, then (sensor, day), then sensor or file, so no stage
shuffles more than the previous one produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.times import SLOTS_PER_DAY
from sensorcast.functions.values import plain_number
from sensorcast.operators.dedup import minute_columns
from sensorcast.operators.profiles import CLOSE_MINUTE_OF_DAY


def _sensor_days(valid: DataFrame) -> DataFrame:
    """Per (sensor, date): grid slots, off-grid minutes, closing slot, and valid lines."""
    minutes = valid.groupBy("sensor", "epoch").agg(F.count(F.lit(1)).alias("n")).withColumns(minute_columns())
    return minutes.groupBy("sensor", "date").agg(
        F.count(F.when(F.col("on_grid"), 1)).cast("int").alias("grid_slots"),
        F.count(F.when(~F.col("on_grid"), 1)).cast("int").alias("off_grid"),
        F.max(F.col("minute_of_day") == CLOSE_MINUTE_OF_DAY).alias("closed"),
        F.sum("n").alias("lines"),
    )


def day_coverage(valid: DataFrame) -> DataFrame:
    """``sensor, date, grid_slots, off_grid, complete, closed``."""
    d = _sensor_days(valid)
    return d.select(
        "sensor", "date", "grid_slots", "off_grid",
        (F.col("grid_slots") == SLOTS_PER_DAY).alias("complete"), "closed",
    )


def sensor_coverage(valid: DataFrame) -> DataFrame:
    """``sensor, first_day, last_day, days_seen, missing_days, complete_days, lines``."""
    d = _sensor_days(valid)
    s = d.groupBy("sensor").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.count(F.when(F.col("grid_slots") == SLOTS_PER_DAY, 1)).cast("int").alias("complete_days"),
        F.sum("lines").cast("long").alias("lines"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return s.select(
        "sensor", "first_day", "last_day", "days_seen",
        (span - F.col("days_seen")).cast("int").alias("missing_days"), "complete_days", "lines",
    )


def quality_by_file(checked: DataFrame) -> DataFrame:
    """Per ``source_file``: lines, invalid, non_numeric, off_grid, repeats.

    ``checked`` holds every raw line with ``reason`` (null when valid) and, for
    valid lines, ``epoch`` and ``on_grid``.  A repeat is a valid line whose
    sensor and minute already occur in a valid line with a smaller reading_id.
    """
    valid = F.col("reason").isNull()
    # Invalid lines have no minute: they share one key per file and are summed before the shuffle.
    per_minute = checked.groupBy(
        "source_file", F.when(valid, F.col("sensor")).alias("sensor"), F.when(valid, F.col("epoch")).alias("epoch")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.count(F.when(valid & plain_number("value").isNull(), 1)).alias("non_numeric"),
        F.count(F.when(valid & ~F.col("on_grid"), 1)).alias("off_grid"),
        F.min("reading_id").alias("first_id"),
    )
    first_anywhere = F.min("first_id").over(Window.partitionBy("sensor", "epoch"))
    is_first = F.col("epoch").isNotNull() & (F.col("first_id") == first_anywhere)
    sums = per_minute.withColumn("firsts", is_first.cast("long")).groupBy("source_file").agg(
        *[F.sum(c).alias(c) for c in ("lines", "invalid", "non_numeric", "off_grid", "firsts")]
    )
    return sums.select(
        "source_file", "lines", "invalid", "non_numeric", "off_grid",
        (F.col("lines") - F.col("invalid") - F.col("firsts")).alias("repeats"),
    )


def active_sensors_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``date, sensors`` (HyperLogLog++ estimate, relative sd ``rsd``), ``lines`` (exact)."""
    return valid.groupBy("date").agg(
        F.approx_count_distinct("sensor", rsd).alias("sensors"), F.count(F.lit(1)).alias("lines")
    )
