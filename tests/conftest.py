"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest

from chalkline.session import (
    BROADCAST_BYTES_KEY,
    SLICE_ROWS_KEY,
    changed_settings,
    build_local_session,
)
from chalkline.sources.tables import TableReader
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone far from UTC to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return TableReader(spark, awkward_dir)


@pytest.fixture
def as_if_huge(spark):
    """Force large-input code paths on small inputs by disabling broadcast joins and lowering the group slice size."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_KEY: "0",
        SLICE_ROWS_KEY: "4",
    }
    with changed_settings(spark, conf_overrides):
        yield
