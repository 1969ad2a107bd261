import os
from pathlib import Path

import pytest

from foreglass.runtime import build_session
from tests.support import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        # The sample data includes 02:00 on 10 March 2024, a DST gap in this time zone. Results must be unaffected.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("foreglass-tests", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def inputs(tmp_path):
    return Inputs(tmp_path / "in")


@pytest.fixture
def other_inputs(tmp_path):
    return Inputs(tmp_path / "other")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
