"""Each job with reference SQL returns the same rows as DuckDB on the test tables."""

import pytest

from conftest import sf_dir
from oracle import assert_same_rows, reference_sql
from sensorcast.plans import catalog

CASES = sorted(catalog.WITH_REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    job = catalog.JOBS[name]
    assert_same_rows(job(spark, sf_dir(folder)), reference_sql(name), sf_dir(folder))
