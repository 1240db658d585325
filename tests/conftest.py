import os
import subprocess
import sys
from pathlib import Path

import pytest

from hostweave.session import build_session

JAVA_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of tables inside TEST_DATA_DIR to test on",
    )


def local_session(checkpoint_dir: str):
    session = build_session(
        "hostweave-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoint_dir,
            # Use an unusual session time zone, since results must not depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with local_session(str(tmp_path_factory.mktemp("shared"))) as session:
        yield session


@pytest.fixture(scope="session", autouse=True)
def training_process(request, tmp_path_factory):
    """Start the slow training runs in a subprocess before the first test, if any selected test needs them."""
    if not any("trained" in test.fixturenames for test in request.session.items):
        yield None
        return
    args = [
        "-m",
        "tests.training_runs",
        request.getfixturevalue("tables"),
        tmp_path_factory.mktemp("trained"),
    ]
    with subprocess.Popen(
        [sys.executable, *args], cwd=Path(__file__).parents[1]
    ) as process:
        yield process
        process.terminate()


@pytest.fixture(scope="session")
def trained(training_process) -> Path:
    """Wait for the training runs to finish and return their output directory."""
    assert training_process.wait() == 0
    return training_process.args[-1]


@pytest.fixture(scope="session")
def tables(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--scale')}"


@pytest.fixture(scope="session")
def tiny_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
