from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry.operators import joins
from tableferry.queries.workspace import Workspace
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.getbasetemp()
    session = (
        # Allow two retries per task, as on a cluster, so that tests can trigger task retries.
        SparkSession.builder.master("local[*,3]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Mount the temp folders on ViewFs, a file system that only Hadoop can open.
        .config("spark.hadoop.fs.viewfs.mounttable.mount.link./tmp", base_dir.as_uri())
        # Use a zone with daylight saving time to expose accidental time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder, data_root / "sf0.001", with_rows=True)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    awkward_tables.write(folder, data_root / "sf0.001", with_rows=False)
    return str(folder)


@pytest.fixture(params=["given", "awkward", "empty"])
def data_dir(request) -> str:
    """Return the input folder for each dataset: provided, synthetic edge-case, and empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def space(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test with broadcast joins, then with the salted joins used for large lookups."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
