"""Every job that has reference SQL matches an independent DuckDB evaluation."""

import pytest

from patronage.plans import oracles
from patronage.plans.registry import JOBS
from tests.compare import assert_same, duckdb_result
from tests.conftest import sf_dir

NAMES = [n for n in oracles.available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["0.001", "0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    data_dir = sf_dir(sf)
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, oracles.sql_text(name))
    assert_same(actual, expected, rel=1e-9, abs_tol=1e-9)
