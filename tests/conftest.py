import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from staylens.session import build_session, get_local_settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the dataset in TEST_DATA_DIR to run the queries on",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the awkward dataset"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **get_local_settings(cores=4),
        # Retry failed tasks once, to mimic task retries on a cluster.
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("staylens-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, request):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(request.config.getoption("--seed"))
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pending_outcomes(request, spark):
    """Run a test module's queries concurrently, since a small query uses only one core."""

    def run_query(query, dataset_dir):
        result_df = query(spark, dataset_dir)
        return SimpleNamespace(
            folder=dataset_dir, result=result_df, rows=result_df.toArrow()
        )

    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in tests:
            query, dataset_fixture = test.callspec.params["outcome"]
            futures[test.nodeid] = pool.submit(
                run_query, query, request.getfixturevalue(dataset_fixture)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, pending_outcomes):
    """Return the dataset ``folder``, ``result`` DataFrame and Arrow ``rows`` for a (query, dataset fixture name) parameter."""
    return pending_outcomes.pop(request.node.nodeid).result()
