"""Features of a labelled day and label scaling.

The forecasters use the day's 144 slot readings (missing slots as 0.0); the
label is the next day's mean.  The neural network's output unit is logistic,
so its label is divided by the table's maximum and predictions are scaled
back afterwards.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.times import SLOTS_PER_DAY

SLOT_COLUMNS = [f"v{i}" for i in range(1, SLOTS_PER_DAY + 1)]


def slot_array(width: int = SLOTS_PER_DAY) -> Column:
    """``v1 .. v<width>`` as one ``array<double>``, nulls read as 0.0.

    Written as one SQL expression: building 144 columns one call at a time
    costs more driver time than the plan it makes.
    """
    items = ", ".join(f"coalesce(cast(v{i} AS DOUBLE), 0.0D)" for i in range(1, width + 1))
    return F.expr(f"array({items})")


def slot_vector(width: int = SLOTS_PER_DAY) -> Column:
    """The slot array as an ML vector."""
    return array_to_vector(slot_array(width))


def label_scale(df: DataFrame, column: str = "average") -> float | None:
    """The largest value of ``column`` over the whole table."""
    return df.agg(F.max(column).cast("double").alias("m")).first().m


def scale_by_max(df: DataFrame, column: str = "average", scale: float | None = None) -> tuple[DataFrame, float | None]:
    """Add ``scaled = column / scale`` (null when the scale is 0) and ``scale``.

    The scale is the table's maximum unless given; it is returned so that
    :func:`unscale` can undo the scaling.
    """
    if scale is None:
        scale = label_scale(df, column)
    s = F.lit(scale).cast("double")
    return df.withColumns({"scaled": F.try_divide(F.col(column), F.when(s != 0, s)), "scale": s}), scale


def unscale(c: Column, scale: float) -> Column:
    return c * F.lit(float(scale))


def date_levels(df: DataFrame, column: str = "date") -> DataFrame:
    """Distinct values of ``column`` with ``level_index`` 0, 1, ... in ascending order.

    The distinct dates form a small table (one row per day of the span), so
    the ranking window runs over that table only.
    """
    levels = df.select(column).distinct()
    return levels.withColumn("level_index", (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def with_levels(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Add ``level``, the place of ``column``'s value among its distinct values from 0, and return the largest one.

    A null has the baseline's level 0.
    """
    levels = date_levels(df.where(F.col(column).isNotNull()), column)
    largest = levels.agg(F.max("level_index")).first()[0] or 0
    numbered = df.join(levels, on=column, how="left")
    return numbered.select(*df.columns, F.coalesce("level_index", F.lit(0)).alias("level")), largest


def encode_date_factor(df: DataFrame, column: str = "date") -> DataFrame:
    """Treatment coding of a date factor: one row per input row off the baseline
    (earliest) date, with ``level_index`` 1 for the second-earliest date and so on."""
    coded = df.join(date_levels(df, column), on=column, how="inner")
    return coded.where(F.col("level_index") >= 1)
