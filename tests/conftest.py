"""Shared fixtures: a local Spark session and test data exports."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pledgemart.jobs import JOBS
from pledgemart.operators.joins import ROWS_PER_SALT_SETTING
from pledgemart.session import create_session, configure_session
from pledgemart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import Record, parse_records, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny tasks and write thousands of tiny files.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """A session that forces large-table plans on small data: no auto-broadcast, heavy salting."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SALT_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample exports, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_export(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse with a catalog namespace prefix unique to the test."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Run a job by name on an export built from the given records or text tables."""

    def run_job(name: str, **tables: str | Iterable[Record]) -> DataFrame:
        parsed_tables = {
            table: parse_records(rows)
            for table, rows in tables.items()
            if isinstance(rows, str)
        }
        return JOBS[name](spark, write_export(tmp_path, **tables | parsed_tables))

    return run_job
