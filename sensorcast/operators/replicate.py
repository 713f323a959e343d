"""The store's amplification step: F numbered row copies and C value copies.

Each winning reading becomes F rows keyed ``<r>-<sensor><epoch>`` with the
sensor tagged ``<r><sensor>``, and its value text is copied unchanged into
``measure_0 .. measure_{C-1}``.  Deduplicate before replicating: the shuffle
then carries one row per reading instead of F.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.keys import row_key, tag_sensor


def check_copies(copies: int, measures: int | None = None) -> None:
    """Reject copy counts below 1 before any work is planned."""
    if not isinstance(copies, int) or copies < 1:
        raise ValueError(f"row copies must be an integer of at least 1, got {copies!r}")
    if measures is not None and (not isinstance(measures, int) or measures < 1):
        raise ValueError(f"value copies must be an integer of at least 1, got {measures!r}")


def replicate_rows(latest: DataFrame, copies: int) -> DataFrame:
    """One row per input row and replica 0 .. copies-1, with ``row_key`` and ``tagged_sensor``.

    Input needs ``sensor`` and ``epoch``.  The copies come from a generator, so
    no join or shuffle is added.
    """
    check_copies(copies)
    rep = latest.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("replica"))
    return rep.withColumns(
        {"row_key": row_key("replica", "sensor", "epoch"), "tagged_sensor": tag_sensor("replica", "sensor")}
    )


def replicate_measures(df: DataFrame, measures: int, value: str = "value") -> DataFrame:
    """Copy ``value`` into ``measure_0 .. measure_{measures-1}``, text unchanged."""
    check_copies(1, measures)
    return df.withColumns({f"measure_{i}": F.col(value) for i in range(measures)})


def store_rows(latest: DataFrame, copies: int, measures: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the keyed store built from deduplicated readings.

    Output: ``row_key, replica, tagged_sensor, ts_text, ts, measure_0 ..``, and
    ``reading_id`` (the delivery each row came from, used to resolve merges), then ``extra``.
    """
    check_copies(copies, measures)
    rows = replicate_measures(replicate_rows(latest, copies), measures)
    return rows.select(
        "row_key", "replica", "tagged_sensor", "ts_text", F.timestamp_seconds("epoch").alias("ts"),
        *[f"measure_{i}" for i in range(measures)], "reading_id", *extra,
    )
