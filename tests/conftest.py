"""Shared pytest fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyloom.session import build_session, temporary_settings
from tallyloom.sources.schemas import SCHEMAS
from tests.hostile import write_adversarial_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "10",
            "spark.ui.showConsoleProgress": "false",
            # Far from both UTC and the sensors' time zone, to expose any reliance on this setting.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Return the directory of the medium-sized sample dataset."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(samples):
    """Return the directory of the smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Return a directory of generated tables in which nearly every row is an edge case."""
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with an empty table for each declared schema."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
