"""Fixtures for Spark sessions, data directories and lakes, and support for running tests concurrently."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from smeltlake.operators.skew import HOT_KEY_ROWS_SETTING
from smeltlake.session import apply_defaults, build_session
from smeltlake.storage.lake import Lake
from tests import odd_feeds

MAX_CONCURRENT_TESTS = 6
SHARED_FIXTURES = (
    "spark",
    "strained",
    "small_dir",
    "medium_dir",
    "large_dir",
    "odd_dir",
)
TEST_FUTURES_KEY = pytest.StashKey[dict[str, Future]]()

# The suite's thousands of tiny jobs are too short to benefit from the optimising JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.broadcast.blockSize": "256k",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("smeltlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session that simulates large data with a low hot-key threshold and no auto-broadcast joins."""
    session = apply_defaults(spark.newSession())
    session.conf.set(HOT_KEY_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_feeds.write_archive(tmp_path_factory.mktemp("odd"), odd_feeds.tables())


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all Spark tests needing only shared fixtures and a temp directory concurrently when the first is called."""
    if not _is_self_contained(pyfuncitem):
        return None
    futures = pyfuncitem.session.stash.setdefault(TEST_FUTURES_KEY, {})
    if not futures:
        with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
            for test in filter(_is_self_contained, pyfuncitem.session.items):
                futures[test.nodeid] = pool.submit(
                    test.function, **_resolve_arguments(test, pyfuncitem._request)
                )
    futures[pyfuncitem.nodeid].result()
    return True


def _get_required_fixtures(test: pytest.Function) -> set[str]:
    return (
        inspect.signature(test.function).parameters.keys()
        - _get_parameters(test).keys()
    )


def _get_parameters(test: pytest.Function) -> dict:
    """Return a test's direct `parametrize` values. Fixture params are excluded, as they are not fixture values."""
    mark_argnames = (
        mark.args[0]
        for mark in test.iter_markers("parametrize")
        if not mark.kwargs.get("indirect")
    )
    names = (
        name
        for argnames in mark_argnames
        for name in (argnames.split(",") if isinstance(argnames, str) else argnames)
    )
    return {name: test.callspec.params[name] for name in map(str.strip, names)}


def _is_self_contained(test: pytest.Function) -> bool:
    required = _get_required_fixtures(test)
    return bool(required & {"spark", "strained", "lake"}) and required <= {
        *SHARED_FIXTURES,
        "tmp_path",
        "lake",
    }


def _resolve_arguments(test: pytest.Function, request: pytest.FixtureRequest) -> dict:
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("case")
    per_test_fixtures = {
        "tmp_path": tmp_dir,
        "lake": Lake(request.getfixturevalue("spark"), str(tmp_dir / "lake")),
    }
    return _get_parameters(test) | {
        name: per_test_fixtures.get(name) or request.getfixturevalue(name)
        for name in _get_required_fixtures(test)
    }


@pytest.fixture(scope="module")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_cases) -> Callable[[Callable], None]:
    """Run a check concurrently for all of a test's parametrised cases, and wait for the current case.

    Jobs on small datasets leave most cores idle, so this greatly reduces the suite's runtime.
    """
    pool, futures = started_cases

    def run_check(check: Callable) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        futures[request.node.nodeid].result()

    return run_check
