"""Shared pytest fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cohortlens.execution import CHUNK_SETTING, SMALL_TABLE_SETTING
from cohortlens.session import build_session
from cohortlens.sources.folders import Folder
from tests.tables import generate_edge_case_rows, write_tables

# Force the large-table code paths: no table counts as small, and four rows make a hot key.
LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_SETTING: "-1",
    CHUNK_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_JAVA_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    derby_log_option = f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}"
    session = build_session(
        "cohortlens-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "20",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} {derby_log_option}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of sample tables for 200 employees."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory of sample tables for 2,000 employees."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables with nulls, duplicates, invalid codes and a hot account key."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@contextmanager
def spark_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    """Run a test twice: with the default settings and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that injects a one-time failure just before a table version commits."""
    original_create_file = Folder.create_file

    def inject_failure(table: str, version: int = 1) -> None:
        def failing_create_file(folder, name, content):
            if (folder / name).endswith(f"/{table}/versions/{version}.json"):
                monkeypatch.setattr(Folder, "create_file", original_create_file)
                raise RuntimeError("simulated stop")
            original_create_file(folder, name, content)

        monkeypatch.setattr(Folder, "create_file", failing_create_file)

    return inject_failure
