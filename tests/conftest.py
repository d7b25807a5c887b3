import os
from pathlib import Path

import pytest

from cartcast.session import session_builder
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("cartcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a dataset with 100 users."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset with 1,000 users, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Path to the small dataset with edge-case rows added to every table."""
    return shops.write_dataset(
        tmp_path_factory.mktemp("odd"), shops.EDGE_CASE_ROWS, on_top_of=small_dir
    )


@pytest.fixture(scope="session")
def four_users_dir(tmp_path_factory) -> str:
    """Path to a dataset small enough to compute expected results by hand."""
    return shops.write_dataset(
        tmp_path_factory.mktemp("four_users"), shops.FOUR_USER_DATASET
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return shops.write_dataset(tmp_path_factory.mktemp("empty"), {})
