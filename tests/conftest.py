import os
from pathlib import Path

import pytest

from stayline.session import get_or_create_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths by disabling partition coalescing and size-based broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.stayline.broadcastBytes": "0",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return odd_tables.write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return odd_tables.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))
