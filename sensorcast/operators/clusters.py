"""Typical day shapes of meters, and groups of meters with like shapes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.values import plain_number

HOURS = 24


def typical_shapes(latest: DataFrame) -> DataFrame:
    """``sensor, shape``: the median reading of each hour of the day, divided by the mean of these medians.

    Takes deduplicated readings with ``minute_of_day``; only plain numbers count.
    The shape is null if an hour has no reading or the mean is not above 0.
    Medians are taken over counts of equal values, so a busy meter's readings
    are mostly added up before they are shuffled.
    """
    numbers = latest.select("sensor", F.floor(F.col("minute_of_day") / 60).alias("hour"), plain_number("value").alias("x")).where("x is not null")
    medians = numbers.groupBy("sensor", "hour", "x").agg(F.count("*").alias("n")).groupBy("sensor", "hour").agg(
        F.percentile("x", F.lit(0.5), F.col("n")).alias("median"))
    days = medians.groupBy("sensor").agg(F.sort_array(F.collect_list(F.struct("hour", "median")))["median"].alias("medians"))
    mean = F.aggregate("medians", F.lit(0.0), lambda total, m: total + m) / HOURS
    known = (F.size("medians") == HOURS) & (F.col("mean") > 0) & (F.col("mean") < float("inf"))
    return days.withColumn("mean", mean).select("sensor", F.when(known, F.transform("medians", lambda m: m / F.col("mean"))).alias("shape"))


def _nearest(centres: list[np.ndarray]) -> Column:
    """The nearest centre's ``distance`` (squared) and ``cluster``, counted from 1; ties go to the smaller number."""
    def distance(centre: np.ndarray) -> Column:
        gaps = F.zip_with("shape", F.lit(centre.tolist()), lambda x, c: (x - c) * (x - c))
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i + 1).alias("cluster")) for i, c in enumerate(centres))))


def _spread_out(shapes: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    """Up to ``k`` distinct shapes: a seeded first one, then always the one farthest from those taken."""
    first = shapes.agg(F.min_by("shape", F.struct(F.xxhash64("sensor", F.lit(seed)), "sensor"))).first()[0]
    centres = [] if first is None else [np.array(first)]
    while centres and len(centres) < k:
        gap = F.struct(_nearest(centres)["distance"].alias("distance"), "sensor", "shape")
        farthest = shapes.agg(F.max(gap)).first()[0]
        if farthest["distance"] == 0:
            break
        centres.append(np.array(farthest["shape"]))
    return centres


def group_by_shape(shapes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``shapes`` with ``cluster``, 1 to ``k``: k-means over ``shape``, run until the centres stand still.

    The first centres lie far apart, so groups that are clearly separate each
    get one, however many meters they hold; a meter unlike all others may form
    a group alone.  A group that runs empty takes the shape farthest from its
    own centre.  Fewer than ``k`` distinct shapes give fewer groups, and null
    shapes a null group.  ``shapes`` is read once a round, so pass a written
    table; only the centres reach the driver.
    """
    known = shapes.where("shape is not null")
    centres = _spread_out(known, k, seed)
    moved = bool(centres)
    while moved:
        near = known.select("sensor", "shape", _nearest(centres).alias("near")).groupBy("near.cluster").agg(
            F.array(*(F.avg(F.col("shape")[h]) for h in range(HOURS))).alias("mean"),
            F.max(F.struct("near.distance", "sensor", "shape")).alias("farthest")).collect()
        # Sums depend on their order in the last digits; rounding keeps runs with one seed alike.
        after = {r["cluster"]: np.round(r["mean"], 9) for r in near}
        alone = [i for i in range(1, len(centres) + 1) if i not in after]
        if alone:
            after[alone[0]] = np.array(max(r["farthest"] for r in near)["shape"])
        renewed = [after.get(i + 1, c) for i, c in enumerate(centres)]
        moved = any((a != b).any() for a, b in zip(centres, renewed))
        centres = renewed
    cluster = F.when(F.col("shape").isNotNull(), _nearest(centres)["cluster"]) if centres else F.lit(None)
    return shapes.withColumn("cluster", cluster.cast("int"))
