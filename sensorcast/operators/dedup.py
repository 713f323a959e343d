"""Repeated deliveries: one reading per sensor and minute, the latest delivered.

The grouping key is (sensor, epoch minute), so ``2024-9-3 7:5`` and
``2024-09-03 07:05`` are one reading.  The aggregation is partial on the map
side, so a meter that resends the same minute many times is collapsed before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def minute_columns(epoch: str = "epoch") -> dict:
    """Calendar columns of an epoch minute (UTC), independent of the session zone."""
    e = F.col(epoch)
    second_of_day = F.pmod(e, F.lit(86400))
    minute_of_day = (second_of_day / 60).cast("int")
    on_grid = minute_of_day % 10 == 0
    return {
        "ts": F.timestamp_seconds(e),
        "date": F.date_from_unix_date(((e - second_of_day) / 86400).cast("int")),
        "minute_of_day": minute_of_day,
        "on_grid": on_grid,
        "slot": F.when(on_grid, (minute_of_day / 10).cast("int")),
    }


def latest_per_minute(valid: DataFrame, extra: tuple[str, ...] = (), by_day: bool = False,
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep the line with the largest reading_id per (sensor, epoch).

    Input: valid lines (see ``valid_readings``).  Output: ``sensor, epoch,
    reading_id, ts_text, value, deliveries`` plus ``extra`` columns of the
    winning line, and the calendar columns of the minute.

    With ``by_day`` the lines are distributed by (sensor, date) first, so that a
    later grouping by sensor and day needs no shuffle of its own.  With ``keys``
    each of their values has latest lines of its own.
    """
    cols = ["reading_id", "ts_text", "value", *extra]
    win = F.max_by(F.struct(*cols), "reading_id").alias("w")
    keys, calendar = [*keys, "sensor", "epoch"], minute_columns()
    if by_day:
        valid = valid.repartition("sensor", "date")
        keys.append("date")
        del calendar["date"]
    latest = valid.groupBy(*keys).agg(win, F.count(F.lit(1)).alias("deliveries"))
    return latest.select(*keys, *[F.col("w")[c].alias(c) for c in cols], "deliveries").withColumns(calendar)


def duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """Readings delivered more than once with differing value texts.

    Output: ``sensor, ts, deliveries, distinct_values, first_value, winning_value``.
    """
    g = valid.groupBy("sensor", "epoch").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("value").alias("distinct_values"),
        F.min_by("value", "reading_id").alias("first_value"),
        F.max_by("value", "reading_id").alias("winning_value"),
    )
    return g.where(F.col("distinct_values") >= 2).select(
        "sensor",
        F.timestamp_seconds("epoch").alias("ts"),
        "deliveries",
        "distinct_values",
        "first_value",
        "winning_value",
    )


def running_max_before(
    df: DataFrame, keys: list[str], order: str, value: str, block_size: int = 1 << 20
) -> DataFrame:
    """Add ``ahead``: the max of ``value`` over rows of the same ``keys`` with smaller ``order``.

    A plain window partitioned by ``keys`` would put a hot key in one task.
    Rows are instead cut into blocks of ``block_size`` consecutive ``order``
    values: a window runs inside each (keys, block), a small per-block table
    carries the running max across blocks, and a join adds it back.
    ``order`` must be unique within ``keys``.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    part = keys + ["_blk"]
    inside = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    # Both windows share one shuffle by (keys, block); the per-block table below
    # reads the block maximum from the same pass, so the input is read once.
    b = b.withColumns({"_in": F.max(value).over(inside), "_bmax": F.max(value).over(whole)})
    per_block = b.groupBy(*part).agg(F.max("_bmax").alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(across)).drop("_bmax")
    return (
        b.join(carry, on=part, how="left")
        .withColumn("ahead", F.greatest("_in", "_carry"))
        .drop("_blk", "_in", "_bmax", "_carry")
    )


def late_readings(valid: DataFrame, min_lateness_minutes: int = 24 * 60, block_size: int = 1 << 20) -> DataFrame:
    """Lines whose minute lies at least a day behind an earlier-arrived line of the same sensor.

    Output: ``reading_id, sensor, ts, lateness_minutes``.
    """
    ahead = running_max_before(valid.select("reading_id", "sensor", "epoch"), ["sensor"], "reading_id", "epoch",
                               block_size)
    late = ahead.withColumn("lateness_minutes", ((F.col("ahead") - F.col("epoch")) / 60).cast("long"))
    return late.where(F.col("ahead") - F.col("epoch") >= min_lateness_minutes * 60).select(
        "reading_id", "sensor", F.timestamp_seconds("epoch").alias("ts"), "lateness_minutes"
    )
