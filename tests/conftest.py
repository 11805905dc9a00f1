from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayframe.plans.study import Study, open_study
from stayframe.session import build_session
from tests.deliveries import generate_edge_case_tables, write_delivery
from tests.support import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_study(spark: SparkSession, samples: Path) -> Study:
    return open_study(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="session")
def large_study(spark: SparkSession, samples: Path) -> Study:
    """Return a study with over a thousand cohort stays, enough for model evaluation."""
    return open_study(spark, str(samples / "sf0.1"))


@pytest.fixture(scope="session")
def awkward_study(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Study:
    return open_study(
        spark,
        write_delivery(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
    )


@pytest.fixture(scope="session")
def empty_study(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Study:
    return open_study(spark, write_delivery(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: disable broadcast joins and split groups into blocks."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
