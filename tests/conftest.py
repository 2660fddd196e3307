from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyway.session import build_session

pytest.register_assert_rewrite("tests.support", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a large UTC offset to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
