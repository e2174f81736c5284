"""Shared Spark session and source data fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillroll.session import create_local_session, with_settings
from tillroll.storage.tables import Warehouse

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Fail on implicit cross joins caused by a missing join key.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_local_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(with_settings(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(shops.LARGE_INPUT_CONF)


@pytest.fixture
def many_tasks(configure: Callable[[dict[str, str]], None]) -> None:
    """Use enough input and shuffle partitions to expose skew, with AQE off to avoid coalescing."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.minPartitionNum": "24",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def far_time_zone(configure: Callable[[dict[str, str]], None]) -> None:
    configure(shops.NON_UTC_CONF)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample shop data at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_raw_tables(
        tmp_path_factory.mktemp("messy"), **shops.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes raw tables. Omitted tables are empty, omitted values null."""
    shop_ids = count()
    return lambda **tables: shops.write_raw_tables(
        tmp_path / f"shop{next(shop_ids)}", **tables
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
