"""Sums of number arrays that tasks return, added up on the executors."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_IN = 32


def to_blob(numbers: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, numbers, allow_pickle=False)
    return buffer.getvalue()


def from_blob(blob: bytes) -> np.ndarray:
    return np.load(io.BytesIO(blob), allow_pickle=False)


def _add_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of rows with the same ``part``, holding the sum of its arrays."""
    part, total = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([to_blob(total)], pa.binary())], ["part", "numbers"])

    for batch in batches:
        for at, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
            if total is not None and at != part:
                yield row()
                total = None
            numbers = from_blob(blob.as_py())
            part, total = at, numbers if total is None else total + numbers
    if total is not None:
        yield row()


def sum_arrays(parts: DataFrame, n_parts: int) -> np.ndarray | None:
    """The sum of the equally long arrays in ``parts`` (``part long, numbers binary``), or None without any.

    ``part`` numbers the arrays from 0 to ``n_parts`` - 1; gaps and repeats are
    fine.  Up to ``FAN_IN`` neighbours are added in one task, then their sums,
    so the Spark driver receives a single array however many tasks there were.
    Arrays are added in the order of ``part``, which keeps sums of
    floating-point numbers repeatable.
    """
    while n_parts > 1:
        n_parts = -(-n_parts // FAN_IN)
        grouped = parts.select(F.floor(F.col("part") / FAN_IN).alias("group"), "part", "numbers")
        grouped = grouped.repartition(n_parts, "group").sortWithinPartitions("group", "part")
        parts = grouped.select("group", "numbers").mapInArrow(_add_groups, "part long, numbers binary")
    total = None
    for row in parts.select("numbers").collect():
        numbers = from_blob(row.numbers)
        total = numbers if total is None else total + numbers
    return total
