"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.helpers import setting
from tests.variants import (
    write_edge_case_inputs,
    write_empty_inputs,
    write_skewed_inputs,
)
from viewmill.operators.skew import HOT_KEY_ROWS_CONF
from viewmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        "viewmill-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            # Limit UI history, or thousands of small jobs would exhaust the default heap.
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample inputs at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the sample input directory for the medium scale factor."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def crowded(data_root, tmp_path_factory):
    """Return a directory of inputs with colliding edge-case ids and tied timestamps."""
    return write_edge_case_inputs(
        data_root / "sf0.001", tmp_path_factory.mktemp("crowded")
    )


@pytest.fixture(scope="session")
def hostile(data_root, tmp_path_factory):
    """Return a directory of inputs with nulls, duplicates and hot keys."""
    return write_skewed_inputs(
        data_root / "sf0.001", tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty(data_root, tmp_path_factory):
    """Return a directory of empty input tables."""
    return write_empty_inputs(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture
def low_hot_key_threshold(spark):
    """Lower the hot key threshold so that small inputs exercise the key-splitting code."""
    with setting(spark, HOT_KEY_ROWS_CONF, 4):
        yield
