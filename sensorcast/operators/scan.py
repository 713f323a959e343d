"""Reading one replica and one value copy back out of the keyed store.

Exact scans select ``replica == r``; on a store partitioned by replica that is
a partition filter, and only the chosen measure column is read.  The prefix
scan reproduces a key-prefix range scan: replica 1 also returns replicas 10
and 11, and ids are untagged by removing the first occurrence of the digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.keys import untag_exact, untag_first_occurrence


def check_scan(store: DataFrame, replica: int, measure: int) -> str:
    """Validate the scan parameters against the store; returns the measure column."""
    if not isinstance(replica, int) or replica < 0:
        raise ValueError(f"replica must be a non-negative integer, got {replica!r}")
    if not isinstance(measure, int) or measure < 0:
        raise ValueError(f"measure must be a non-negative integer, got {measure!r}")
    col = f"measure_{measure}"
    if col not in store.columns:
        raise ValueError(f"the store has no value copy {measure} (column {col})")
    return col


def scan_replica(store: DataFrame, replica: int, measure: int) -> DataFrame:
    """``row_key, sensor, ts_text, ts, value`` of one replica, sensor untagged."""
    col = check_scan(store, replica, measure)
    rows = store.where(F.col("replica") == replica)
    return rows.select(
        "row_key", untag_exact("tagged_sensor", F.lit(replica)).alias("sensor"), "ts_text", "ts",
        F.col(col).alias("value"),
    )


def scan_replica_prefix(store: DataFrame, replica: int, measure: int) -> DataFrame:
    """Rows whose key starts with the replica digits, untagged the first-occurrence way.

    Output: ``row_key, replica, sensor, ts_text, value``.
    """
    col = check_scan(store, replica, measure)
    digits = str(replica)
    rows = store.where(F.col("row_key").startswith(digits))
    return rows.select(
        "row_key", "replica", untag_first_occurrence("tagged_sensor", digits).alias("sensor"), "ts_text",
        F.col(col).alias("value"),
    )


def untag_both_ways(store: DataFrame, scanned_replica: int = 1) -> DataFrame:
    """Per distinct (tagged_sensor, replica): the exact and the first-occurrence untagging."""
    pairs = store.select("tagged_sensor", "replica").distinct()
    return pairs.select(
        "tagged_sensor", "replica",
        untag_exact("tagged_sensor", F.col("replica")).alias("exact_sensor"),
        untag_first_occurrence("tagged_sensor", str(scanned_replica)).alias("first_occurrence"),
    )
