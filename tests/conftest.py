from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallymark.operators import scans
from tallymark.session import build_session
from tallymark.storage import CHECKPOINT_DIR_CONFIG_KEY, Folder

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@contextmanager
def large_input_paths(spark):
    """Force the large-input code paths: disable auto-broadcast joins and use multi-level scans."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scans, "MAX_WINDOW_ROWS", 4)
        spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
        try:
            yield
        finally:
            spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-input and the large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
