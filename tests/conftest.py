import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from functools import cache
from pathlib import Path

import pytest

from formline.catalog import discover_queries
from formline.session import build_session
from formline.sources.store import Store
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import this package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def start_query(spark):
    """Submit a query and return a future of its result, cached per query and tables directory for the session."""
    queries = discover_queries()
    with ThreadPoolExecutor(4) as pool:
        yield cache(
            lambda name, tables_dir: pool.submit(
                lambda: queries[name](spark, tables_dir).toArrow()
            )
        )
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result_of(start_query):
    return lambda name, tables_dir: start_query(name, tables_dir).result()


@pytest.fixture
def results_together(request, start_query):
    """Run all of a parametrized test's queries concurrently and return the result for the current case."""

    def get_result(tables_dir: str):
        for item in request.session.items:
            if item.function is request.function:
                start_query(item.callspec.params["name"], tables_dir)
        return start_query(request.node.callspec.params["name"], tables_dir).result()

    return get_result


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
