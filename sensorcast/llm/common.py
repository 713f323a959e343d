"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.session import checkpoint_root, work_dir

# Hash ranges a group's rows are split into before a running total is taken.
HASH_RANGES = 1 << 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so lost executors never force a rerun of what led to it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder, for wide rows of which later steps read some columns."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_total(df: DataFrame, group: str, amount: str, order_hash: str, tie: str, out: str, range_bits: int = 48) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows before this one in its group.

    Rows of a group are ordered by ``order_hash`` (a long spread over its whole
    range), then ``tie``.  A group may hold a large share of all rows, so it is
    cut into hash ranges: one window sums inside a range, another runs over the
    ranges' totals (at most ``HASH_RANGES`` rows a group).  Null groups count as
    one group.  Numbers counted from 0 can stand for the hash if ``range_bits``,
    the bits that differ inside a range, is small.
    """
    ranged = df.withColumn("_range", F.shiftright(F.col(order_hash), range_bits))
    inside = Window.partitionBy(group, "_range").orderBy(order_hash, tie).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy(F.col(group).alias("_g"), F.col("_range").alias("_r")).agg(F.sum(amount).alias("_t"))
        .select("_g", "_r", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = local.join(totals, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
    return joined.withColumn(out, (F.col("_local") + F.col("_before")).cast("long")).drop("_g", "_r", "_range", "_local", "_before")
