"""Shared Spark session and dataset fixtures."""

import pytest

from spendsieve.operators.lookups import BROADCAST_LIMIT_SETTING
from spendsieve.runtime import build_session
from tests import awkward
from tests.support import get_dataset_path, settings

# Disable partition coalescing and broadcast joins so small inputs exercise the same code paths as large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def sample_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the sample, synthetic edge-case (run with large-input settings) and empty datasets."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
