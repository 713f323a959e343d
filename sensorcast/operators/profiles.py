"""Day profiles: readings reshaped to one row per sensor and day.

Two groupings are offered:

* by slot (``numeric_day_profiles``, ``text_day_profiles``): each reading on the
  10-minute grid lands in slot ``hour*6 + minute/10`` of its own day; empty
  slots stay null and off-grid minutes are ignored;
* by position (``closed_segments``): values are gathered in time order and a
  day is cut at each closing (23:50) reading, so gaps shift later values and
  a day without its closing reading runs into the next one.  Segments never
  cross sensors and an unclosed tail is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.times import SLOTS_PER_DAY
from sensorcast.functions.values import plain_number

CLOSE_MINUTE_OF_DAY = 23 * 60 + 50


def _slot_array(entries: Column, width: int = SLOTS_PER_DAY) -> Column:
    """Spread ``array<struct<slot, v>>`` (unique slots) into a ``width``-long array."""
    m = F.map_from_entries(entries)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.try_element_at(m, i))


def slot_profiles(latest: DataFrame, value: Column, keys: tuple[str, ...] = ("sensor", "date")) -> DataFrame:
    """One row per key with the 144-slot array of ``value`` and the filled-slot count.

    ``latest`` must hold at most one row per (keys, slot): deduplicate first.
    Output: ``*keys, values, n_slots`` where ``n_slots`` counts slots with a row.
    """
    grid = latest.where(F.col("slot").isNotNull())
    agg = grid.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("slot"), value.alias("v"))).alias("_e"),
        F.count(F.lit(1)).cast("int").alias("n_slots"),
    )
    return agg.select(*keys, _slot_array(F.col("_e")).alias("values"), "n_slots")


def numeric_day_profiles(latest: DataFrame) -> DataFrame:
    """``sensor, date, values array<double>, n_slots`` from deduplicated readings.

    A value that is not a plain decimal number is null in its slot but still
    counts as filled.  Built as a pivot of 144 ``max(CASE slot = i ...)``
    aggregates: fixed-width double buffers keep it in one code-generated hash
    aggregate with map-side partial aggregation (each slot holds one row).
    """
    grid = latest.where(F.col("slot").isNotNull()).select("sensor", "date", "slot", plain_number("value").alias("x"))
    return _pivot_slots(grid, F.count(F.lit(1)).cast("int").alias("n_slots"))


def _pivot_slots(grid: DataFrame, *counts: Column) -> DataFrame:
    """``sensor, date, values`` from rows of ``sensor, date, slot, x``, and further aggregates of a day's rows."""
    slots = [F.expr(f"max(CASE WHEN slot = {i} THEN x END) AS _s{i}") for i in range(SLOTS_PER_DAY)]
    agg = grid.groupBy("sensor", "date").agg(*counts, *slots)
    values = F.expr("array(" + ", ".join(f"_s{i}" for i in range(SLOTS_PER_DAY)) + ")")
    return agg.select("sensor", "date", values.alias("values"), *(c for c in agg.columns if c not in ("sensor", "date") and not c.startswith("_s")))


def gap_filled_profiles(latest: DataFrame, longest: int = 6) -> DataFrame:
    """``sensor, date, values array<double>, n_interpolated``: day profiles whose short gaps lie on a straight line.

    A gap of at most ``longest`` slots between two numbers of a sensor is filled,
    across midnight too; longer ones stay null.  A day needs a number of its own.
    The window runs over a sensor's numbers on the 10-minute grid, whose count
    is bounded by the span of days however often the sensor reports.
    """
    grid = latest.where(F.col("slot").isNotNull()).select(
        "sensor", (F.unix_date("date").cast("long") * SLOTS_PER_DAY + F.col("slot")).alias("at"), plain_number("value").alias("x"))
    after = Window.partitionBy("sensor").orderBy("at")
    numbers = grid.where("x is not null").withColumns({"next_at": F.lead("at").over(after), "next_x": F.lead("x").over(after)})
    gap = F.col("next_at") - F.col("at")
    until = F.when(gap - 1 <= longest, F.col("next_at") - 1).otherwise(F.col("at"))
    placed = numbers.select("sensor", "at", "x", "next_x", gap.alias("gap"), F.explode(F.sequence("at", F.coalesce(until, "at"))).alias("k"))
    step = F.col("k") - F.col("at")
    filled = placed.select(
        "sensor", F.date_from_unix_date(F.floor(F.col("k") / SLOTS_PER_DAY).cast("int")).alias("date"), F.pmod("k", F.lit(SLOTS_PER_DAY)).cast("int").alias("slot"),
        F.when(step == 0, F.col("x")).otherwise(F.col("x") + (F.col("next_x") - F.col("x")) * step / F.col("gap")).alias("x"), (step > 0).alias("made"))
    days = _pivot_slots(filled, F.count_if("made").cast("int").alias("n_interpolated"), F.count_if(~F.col("made")).alias("n_own"))
    return days.where("n_own > 0").drop("n_own")


def changed_days(valid: DataFrame) -> DataFrame:
    """``sensor, date, n_slots, day_mean, next_day_mean, change`` of the days that new lines change.

    ``valid`` holds valid lines, old and new, told apart by ``is_new``.  ``change``
    is ``new`` for a day without old lines on the grid, ``changed`` if a slot was
    filled or got another number, and ``label`` if only the next day's mean may
    differ.  All other days keep both means.
    """
    old = ~F.col("is_new")
    slots = valid.where(F.col("slot").isNotNull()).groupBy("sensor", "date", "slot").agg(
        F.max_by("value", "reading_id").alias("now"), F.max_by("value", F.when(old, F.col("reading_id"))).alias("before"), F.bool_or(old).alias("had"))
    number = lambda text: F.coalesce(plain_number(text), F.lit(0.0))
    grid = slots.select("sensor", "date", "slot", number("now").alias("x"), "had", (~F.col("had") | (number("now") != number("before"))).alias("touched"))
    days = _pivot_slots(grid, F.count("*").cast("int").alias("n_slots"), F.bool_or("had").alias("had"), F.bool_or("touched").alias("touched"))
    labelled = with_next_day_mean(days.withColumn("day_mean", day_mean(F.col("values"))))
    next_touched = F.lead("touched").over(Window.partitionBy("sensor").orderBy("date"))
    change = F.when(~F.col("had"), "new").when(F.col("touched"), "changed").when(next_touched, "label")
    return labelled.select("sensor", "date", "n_slots", "day_mean", "next_day_mean", change.alias("change")).where("change is not null")


def text_day_profiles(latest: DataFrame) -> DataFrame:
    """``sensor, date, values array<string>, n_filled``: value text unchanged."""
    p = slot_profiles(latest, F.col("value"))
    return p.withColumnRenamed("n_slots", "n_filled")


def day_mean(values: Column, width: int = SLOTS_PER_DAY) -> Column:
    """Sum of the slot values over ``width``, empty or non-numeric slots counting 0.0."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return total / F.lit(float(width))


def with_next_day_mean(days: DataFrame, mean: str = "day_mean", placeholder: float | None = 0.0) -> DataFrame:
    """Add ``next_day_mean``: ``mean`` of the same sensor's next later day, whatever the gap.

    The window is partitioned by sensor over one row per sensor-day, so a
    sensor's partition is bounded by the number of days it reports.
    """
    w = Window.partitionBy("sensor").orderBy("date")
    nxt = F.lead(mean).over(w)
    if placeholder is not None:
        nxt = F.coalesce(nxt, F.lit(placeholder))
    return days.withColumn("next_day_mean", nxt)


def closed_segments(rows: DataFrame, value: str = "value") -> DataFrame:
    """Positional day segments cut at each closing reading.

    ``rows`` holds one row per (sensor, epoch) with ``sensor, epoch, date,
    <value>`` and a boolean ``is_close``, at most one closing row per day.  A
    closing row ends the segment made of it and the sensor's earlier rows since
    the previous close.  Output: ``sensor, date`` (the closing row's day),
    ``values`` (in time order) and ``n``.

    The rows are read once: one aggregate gathers each day's readings and its
    closing minute; a window over the per-day table (bounded by the days a
    sensor reports, never by its raw rows) finds the next closing day; each day
    then splits into the part up to its own close and the part that belongs to
    the next close, and the parts are regrouped by segment.
    """
    days = rows.groupBy("sensor", "date").agg(
        F.max(F.when(F.col("is_close"), F.col("epoch"))).alias("close_at"),
        F.collect_list(F.struct(F.col("epoch"), F.col(value).alias("v"))).alias("_e"),
    )
    after = Window.partitionBy("sensor").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn(
        "next_close", F.min(F.when(F.col("close_at").isNotNull(), F.col("date"))).over(after)
    )
    closed = F.col("close_at").isNotNull()
    head = F.filter("_e", lambda e: closed & (e["epoch"] <= F.col("close_at")))
    tail = F.filter("_e", lambda e: ~closed | (e["epoch"] > F.col("close_at")))
    pieces = days.select(
        "sensor",
        F.explode(F.array(
            F.struct(F.when(closed, F.col("date")).alias("seg_date"), head.alias("part")),
            F.struct(F.col("next_close").alias("seg_date"), tail.alias("part")),
        )).alias("p"),
    ).where(F.col("p.seg_date").isNotNull() & (F.size("p.part") > 0))
    out = pieces.groupBy("sensor", F.col("p.seg_date").alias("date")).agg(
        F.array_sort(F.flatten(F.collect_list("p.part"))).alias("_s")
    )
    return out.select("sensor", "date", F.transform("_s", lambda e: e["v"]).alias("values"),
                      F.size("_s").alias("n"))


def slot_means(latest: DataFrame) -> DataFrame:
    """Per sensor, day and 10-minute slot, the mean of the numeric winners in it.

    Every minute, on or off the grid, belongs to slot ``minute_of_day / 10``.
    Output: ``sensor, date, slot, readings, slot_mean``.
    """
    nums = latest.select(
        "sensor", "date", (F.col("minute_of_day") / 10).cast("int").alias("slot"), plain_number("value").alias("x")
    ).where(F.col("x").isNotNull())
    return nums.groupBy("sensor", "date", "slot").agg(
        F.count(F.lit(1)).cast("int").alias("readings"), F.avg("x").alias("slot_mean")
    )
