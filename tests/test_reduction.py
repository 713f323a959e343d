"""Arrays that tasks return, summed on the executors."""

import numpy as np
import pytest

from sensorcast.operators import reduction


@pytest.mark.parametrize("n_parts, tasks", [(1, 1), (5, 3), (70, 7), (1_100, 8)])
def test_sums_do_not_depend_on_the_layout(spark, monkeypatch, n_parts, tasks):
    rng = np.random.default_rng(n_parts)
    arrays = rng.normal(size=(n_parts, 4)) * 10.0 ** rng.integers(-9, 9, (n_parts, 1))
    rows = [(i, reduction.to_blob(a)) for i, a in enumerate(arrays) if i % 6 != 5]
    totals = [reduction.sum_arrays(spark.createDataFrame(r, "part long, numbers binary").repartition(t), n_parts).tolist()
              for r, t in ((rows, tasks), (rows[::-1], 1))]
    assert totals[0] == totals[1]
    assert np.allclose(totals[0], arrays[[i for i, _ in rows]].sum(axis=0))


def test_without_arrays_there_is_no_sum(spark):
    assert reduction.sum_arrays(spark.createDataFrame([], "part long, numbers binary"), 40) is None
