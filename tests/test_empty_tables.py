"""Test that every job succeeds on empty input tables, as it must for a new retailer."""

import pytest

from pricelens.plans.registry import discover_jobs
from tests.building import write_tables


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_jobs):
    return start_jobs(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize(
    "name",
    [name for name, job in discover_jobs().items() if job.__module__.endswith(".jobs")],
)
def test_job_succeeds_on_empty_tables(results, name):
    result = results[name].result()
    if name == "load_sales_tables":
        assert result["n_rows"].to_pylist() == [0] * 16
    else:
        assert len(result) == 0
