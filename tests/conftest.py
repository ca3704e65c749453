import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimsieve.operators.skew import MIN_SHARE_SETTING
from claimsieve.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparison")

MAX_CONCURRENT_CASES = 6
# Tests are short, so favour fast JIT compilation over peak performance.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "claimsieve tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Split hot keys even in tiny tables, to exercise the skew handling used at scale.
            MIN_SHARE_SETTING: "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def start_cases(
    request, spark
) -> Iterator[Callable[[Callable, Callable], dict[str, Future]]]:
    """Yield a function that submits `run_case(session, **params)` for a test's selected cases.

    Small jobs are dominated by single-threaded query planning, so parametrized cases run
    concurrently, each in its own session. The returned futures are keyed by case name.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)

    def submit_cases(test_func: Callable, run_case: Callable) -> dict[str, Future]:
        cases = [case for case in request.session.items if case.function is test_func]
        return {
            case.name: pool.submit(run_case, spark.newSession(), **case.callspec.params)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables with a few thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, corrupt data and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
