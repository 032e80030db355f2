from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from depotbook import local_session
from tests.roughening import write_fuzzed_copy

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to a dataset large enough to train the models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough(data_root, tmp_path_factory) -> str:
    """Return the path to a small fuzzed dataset with many nulls, duplicates and edge cases."""
    return write_fuzzed_copy(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="class")
def ahead(request):
    """Run jobs for a class's selected tests concurrently, keyed by their ``name`` parameter.

    Small Spark jobs spend most of their time waiting, so this is much faster. Each test awaits its
    own future, so errors are raised in the test they belong to.
    """
    items = (item for item in request.session.items if item.cls is request.cls)
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield lambda job: {name: pool.submit(job, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path containing a space, to check that paths are never treated as URLs."""
    return str(tmp_path / "out put")


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
