from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from nightrate.operators.joins import (
    BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    TILE_ROWS_CONF,
)
from nightrate.session import create_local_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Tests run thousands of tiny jobs, for which the optimizing JIT costs more than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = create_local_session(8, {"spark.driver.extraJavaOptions": jvm_options})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with broadcast joins disabled and very low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_CONF, "-1")
    session.conf.set(HOT_KEY_ROWS_CONF, "4")
    session.conf.set(TILE_ROWS_CONF, "4")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request) -> SparkSession:
    """Run a test once with broadcast joins and once with the join strategies for large inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
