"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest

from byline.session import create_session
from byline.sources.workspace import temporary_workspace

# The tests run thousands of tiny jobs, so runtime is dominated by codegen and plan string generation.
TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    with temporary_workspace(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and partition coalescing and lowering the skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
