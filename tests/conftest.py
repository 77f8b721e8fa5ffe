"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from rowgauge.presets import deal_rules
from rowgauge.queries.data import AUDIT_DATE
from rowgauge.rules import RuleSet
from rowgauge.session import get_session
from rowgauge.sources.output import OutputFolder

# Each example triggers Spark jobs, so use a few examples with many rows and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rules() -> RuleSet:
    return deal_rules(AUDIT_DATE)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark option for the duration of one test."""
    changed_keys = []

    def set_option(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins and partition coalescing so small tables get large-table plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
