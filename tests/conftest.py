import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from viewtrail.session import build_session
from viewtrail.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so run tests in one far from UTC.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "4g",
        # Query planning dominates on tiny tables, and is fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        f"-XX:+UseParallelGC -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path: Path) -> Callable[[dict], Warehouse]:
    """Return a factory that builds a warehouse seeded with the given rows for each table."""
    return lambda tables: Warehouse(spark, write_tables(tmp_path, tables))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
