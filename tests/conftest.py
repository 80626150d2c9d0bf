import os
from pathlib import Path

import pytest

from beatledger.session import build_session
from tests.support.exports import generate_dirty_exports, write_exports

# On tables this small, code generation and compilation cost far more time than they save.
_TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "20",
    "spark.ui.retainedStages": "20",
    "spark.buffer.pageSize": "256k",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **_TEST_SPARK_SETTINGS,
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample exports at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small raw export tables with nulls, ties, bad values and duplicates."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_exports(seed=1)
    )
