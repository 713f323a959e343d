"""Repeatable train/test splits.

Every draw is a hash of the seed and the row's key (sensor and date), so a
row's side does not depend on partitioning or row order, and the same seed
always gives the same split.  The hash is the first 32 bits of an MD5 digest
of ``"<seed>|<sensor>|<date>"``, which any SQL engine can reproduce.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.metrics import exact_quantiles
from sensorcast.sources.store import position_by


def key_uniform(seed: int, *keys: str, salt: str | None = None) -> Column:
    """A uniform draw in [0, 1) from the seed and the row's key columns."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    if salt is not None:
        parts.append(F.lit(salt))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(1 << 32))


def random_split(df: DataFrame, train: float = 0.7, seed: int = 42, keys=("sensor", "date")) -> DataFrame:
    """Add ``is_train``: the row's keyed draw falls below ``train``."""
    return df.withColumn("is_train", key_uniform(seed, *keys) < F.lit(train))


def holdout(df: DataFrame, train: DataFrame, keys=("sensor", "date")) -> DataFrame:
    """Rows of ``df`` whose key is not in ``train``; repeated rows stay repeated."""
    return df.join(train.select(*keys), on=list(keys), how="left_anti")


def quartile_bins(column: Column, cuts: list[float]) -> Column:
    """Right-closed bins between distinct cuts; the lowest bin also holds the minimum."""
    distinct = sorted(set(c for c in cuts if c is not None))
    if len(distinct) <= 1:
        return F.lit(1)
    expr = F.lit(len(distinct) - 1)
    for i in range(len(distinct) - 2, 0, -1):
        expr = F.when(column <= F.lit(distinct[i]), F.lit(i)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, label: str = "average", train: float = 0.7, seed: int = 42,
                     keys=("sensor", "date")) -> DataFrame:
    """Add ``bin`` (1-based quartile bin of ``label``) and ``is_train``.

    Exactly ``ceil(train * m)`` of a bin's ``m`` rows train: rows are ranked in
    each bin by their keyed draw, across the cluster (range-partitioned sort),
    not inside one task per bin.
    """
    cuts = exact_quantiles(df, label, [0.0, 0.25, 0.5, 0.75, 1.0])
    binned = df.withColumn("bin", quartile_bins(F.col(label), cuts).cast("int")).withColumn(
        "_u", key_uniform(seed, *keys)
    )
    quota = F.ceil(F.col("_m") * F.lit(train))
    numbered = position_by(binned, ["bin", "_u", *keys])
    firsts = numbered.groupBy("bin").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_m"))
    ranked = numbered.join(F.broadcast(firsts), on="bin")
    return ranked.withColumn("is_train", (F.col("position") - F.col("_first")) < quota).drop(
        "_u", "position", "_first", "_m"
    )


def approx_stratified_split(df: DataFrame, label: str = "average", train: float = 0.7, seed: int = 42,
                            keys=("sensor", "date"), accuracy: int = 10_000) -> DataFrame:
    """Stratified split for very large inputs: sketched quartile cuts and, in each
    bin, training when the keyed draw falls below ``train``."""
    q = df.agg(F.percentile_approx(F.col(label), [0.0, 0.25, 0.5, 0.75, 1.0], accuracy).alias("q")).first().q
    cuts = list(q) if q is not None else []
    binned = df.withColumn("bin", quartile_bins(F.col(label), cuts).cast("int"))
    return binned.withColumn("is_train", key_uniform(seed, *keys) < F.lit(train))


__all__ = ["key_uniform", "random_split", "holdout", "quartile_bins", "stratified_split",
           "approx_stratified_split"]
