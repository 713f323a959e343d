"""Typical day shapes and groups of meters, on made-up readings and shapes."""

import numpy as np
import pytest
from helpers import reading_lines

from sensorcast.operators import clusters
from sensorcast.plans import readings


def grouped(spark, shapes, k=4, seed=7):
    rows = [(f"M{i:04d}", None if s is None else [float(x) for x in s]) for i, s in enumerate(shapes)]
    table = spark.createDataFrame(rows, "sensor string, shape array<double>").repartition(3)
    return [r["cluster"] for r in clusters.group_by_shape(table, k, seed).orderBy("sensor").collect()]


def test_shapes_are_medians_without_their_level(spark, scratch_dir):
    rows = [("A", f"2024-01-0{d} {h:02d}:05", str(v * (h + 1))) for h in range(24) for d, v in ((1, 10), (2, 20), (3, 900))]
    rows += [("A", "2024-01-04 00:00", "30"), ("A", "2024-01-05 00:00", "ERR"), ("B", "2024-01-01 00:00", "1"), ("D", "2024-01-01 00:00", "-")]
    rows += [("C", f"2024-01-01 {h:02d}:00", "0") for h in range(24)]
    reading_lines(spark, rows).write.parquet(f"{scratch_dir}/readings.parquet")
    found = {r["sensor"]: (r["shape"], r["cluster"]) for r in readings.group_meters_by_shape(spark, scratch_dir).collect()}
    medians = np.array([25.0] + [20.0 * (h + 1) for h in range(1, 24)])
    assert found["A"][0] == pytest.approx(medians / medians.mean()) and found["A"][1] == 1
    assert found["B"] == found["C"] == (None, None) and "D" not in found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_separate_groups_are_found_whatever_their_sizes(spark, seed):
    rng = np.random.default_rng(seed)
    group = np.repeat(range(4), [200, 30, 5, 1])
    found = grouped(spark, rng.normal(0, 5, (4, 24))[group] + rng.normal(0, 0.01, (len(group), 24)), seed=seed)
    assert len(set(zip(group, found))) == len(set(found)) == 4


def test_every_shape_is_nearest_to_its_own_mean(spark):
    shapes = np.random.default_rng(5).random((300, 24))
    found = np.array(grouped(spark, shapes, k=6))
    means = np.stack([shapes[found == c].mean(axis=0) for c in range(1, 7)])
    gaps = np.linalg.norm(shapes[:, None] - means, axis=2)
    assert (gaps[np.arange(300), found - 1] <= gaps.min(axis=1) + 1e-6).all()
    assert found.tolist() == grouped(spark, shapes, k=6)


def test_few_equal_and_missing_shapes(spark):
    one, two = np.ones(24), np.arange(24)
    found = grouped(spark, [one, one, None, two])
    assert found[0] == found[1] != found[3] and found[2] is None
    assert grouped(spark, [None]) == [None] and grouped(spark, []) == []
