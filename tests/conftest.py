import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from pricelens.plans.registry import discover_jobs
from pricelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="module")
def start_jobs(request):
    """Yield a function that submits the jobs for the module's selected tests to a thread pool.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    """
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    jobs = discover_jobs()
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_jobs(session, folder) -> dict[str, Future]:
        return {
            name: pool.submit(
                lambda job=jobs[name]: job(session, str(folder)).toArrow()
            )
            for name in job_names
        }

    yield submit_jobs
    pool.shutdown(cancel_futures=True)
