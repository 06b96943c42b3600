from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from kerbline.session import build_session
from tests.builders import RawFiles
from tests.messy import generate_messy_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with an offset and daylight saving to catch code that assumes UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("kerbline tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a staged sample of a few thousand crashes with typical quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return generate_messy_files().write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return RawFiles().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def files() -> RawFiles:
    return RawFiles()
