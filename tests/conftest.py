"""Fixtures shared by all tests."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from uuid import uuid4

import pytest

from ovenbird.session import build_session
from tests.support.messy_shop import generate_messy_tables
from tests.support.tables import write_tables

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that rejects implicit cross joins and uses a DST time zone to expose time zone bugs.

    A failed task is retried once, to mimic task retries on a cluster.
    """
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("ovenbird-tests", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of three datasets: realistic tables, small edge-case tables, and empty tables."""
    return {
        "sample": str(data_root / "sf0.01"),
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def new_path(tmp_path_factory):
    """Return a factory for unique temporary paths."""
    root = tmp_path_factory.mktemp("paths")
    return lambda: root / uuid4().hex


@pytest.fixture(scope="session")
def shop(new_path):
    """Return a factory that writes the given tables to a new directory and returns its path. Other tables are empty."""
    return lambda **tables: write_tables(new_path(), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request, tmp_path_factory):
    """Run a module's selected ``side_by_side`` tests concurrently, before its other tests.

    Each is too small to keep the cores busy. They may use parameters, ``tmp_path`` and fixtures of wider scope.
    """

    def resolve_argument(item, name: str):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        for item in request.session.items:
            if item.module is request.module and item.get_closest_marker(
                "side_by_side"
            ):
                arguments = {
                    name: resolve_argument(item, name)
                    for name in signature(item.function).parameters
                }
                item.stash[_FUTURE_KEY] = pool.submit(item.function, **arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test that already ran in the thread pool, instead of calling it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
