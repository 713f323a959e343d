"""Small inputs built by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

LINE_SCHEMA = "reading_id long, source_file string, sensor string, ts_text string, value string"


def reading_lines(spark, rows, source="test.csv"):
    """Made-up reading lines from (sensor, ts_text, value) tuples, ids in list order."""
    data = [(i + 1, source, s, t, v) for i, (s, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def complete_day_rows(sensor: str, date: str, k: int):
    """144 readings of one day with value 10k + slot/4, whole values without a fraction."""
    out = []
    for slot in range(144):
        v = 10 * k + slot / 4
        text = str(int(v)) if v == int(v) else repr(v)
        out.append((sensor, f"{date} {slot // 6:02d}:{slot % 6 * 10:02d}", text))
    return out


def complete_days(spark):
    rows = complete_day_rows("S001", "2024-01-01", 1) + complete_day_rows("S001", "2024-01-02", 2) \
        + complete_day_rows("S002", "2024-01-01", 3)
    return reading_lines(spark, rows)


def deliver(lines, root, run, batches=4, stop_after=None):
    """Write ``lines`` in about ``batches`` files of consecutive ids below ``root`` and run a job on the stream after each.

    Called again on the same ``root``, it goes on where it stopped; ``stop_after``
    ends the call after that many files.
    """
    folder = os.path.join(root, "input")
    os.makedirs(folder, exist_ok=True)
    ids = sorted(r.reading_id for r in lines.select("reading_id").collect())
    size = -(-len(ids) // batches)
    new = [k for k in range(batches) if ids[k * size:] and not os.path.exists(os.path.join(folder, f"delivery-{k}"))]
    for k in new[:stop_after]:
        part = ids[k * size:(k + 1) * size]
        lines.where(F.col("reading_id").between(part[0], part[-1])).write.parquet(os.path.join(folder, f"delivery-{k}"))
        run(lines.sparkSession.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(folder))
