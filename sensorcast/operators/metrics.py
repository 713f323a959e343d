"""Forecast error metrics and order statistics of the label.

Percentage errors divide by ``max(obs, 2**-26)``, not by ``|obs|``: an
observation of 0 (a newest-day placeholder) gives a huge percentage, exactly
as the forecasting scripts this library replaces reported it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.quantiles import values_at

# Square root of the double-precision machine epsilon.
TOLERANCE = 2.0 ** -26

METRICS = ("me", "rmse", "mae", "mpe", "mape", "r_squared")


def accuracy(df: DataFrame, pred: str | Column, obs: str | Column, na_rm: bool = False,
             tol: float = TOLERANCE, with_count: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row: ``me, rmse, mae, mpe, mape, r_squared`` of ``obs - pred``.

    With ``na_rm`` pairs with a missing value are dropped first; otherwise one
    missing pair makes every metric null.  ``r_squared`` is ``1 - SSE/SST``
    (null for constant ``obs``; negative when worse than the mean).  With
    ``with_count`` the row starts with ``n``, the number of pairs used.  With
    ``keys`` there is one row per key instead.
    """
    pred = F.col(pred) if isinstance(pred, str) else pred
    obs = F.col(obs) if isinstance(obs, str) else obs
    pairs = df.select(*keys, obs.alias("o"), pred.alias("p"))
    if na_rm:
        pairs = pairs.where(F.col("o").isNotNull() & F.col("p").isNotNull())
    err = F.col("o") - F.col("p")
    perr = F.lit(100.0) * err / F.greatest(F.col("o"), F.lit(tol))
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(err).alias("n_ok"),
        F.avg(err).alias("me"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(perr).alias("mpe"),
        F.avg(F.abs(perr)).alias("mape"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("o") * F.count("o")).alias("sst"),
    )
    complete = F.col("n") == F.col("n_ok")
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))
    r2 = F.when(F.col("sst") > 0, r2)
    count = [F.col("n").cast("long").alias("n")] if with_count else []
    return agg.select(*keys, *count, *[F.when(complete, F.col(m)).cast("double").alias(m) for m in METRICS[:-1]],
                      F.when(complete, r2).cast("double").alias("r_squared"))


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation at position ``p*(n-1)``, nulls skipped."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    places = [p * (n - 1) for p in probs]
    values = values_at(df, column, [k for at in places for k in (int(at), min(int(at) + 1, n - 1))])
    lower = [(values[int(at)], values[min(int(at) + 1, n - 1)], at % 1) for at in places]
    return [a + (b - a) * part if part else a for a, b, part in lower]


def six_number_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: exact ``min, q1, median, mean, q3, max`` of ``column``."""
    q1, med, q3 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    x = F.col(column)
    base = df.agg(F.min(x).cast("double").alias("min"), F.avg(x).cast("double").alias("mean"),
                  F.max(x).cast("double").alias("max"))
    return base.select(
        "min", F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"), "mean",
        F.lit(q3).cast("double").alias("q3"), "max",
    )
