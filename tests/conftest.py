import os
from pathlib import Path

import pytest

from tests.made_up import write_edge_case_tables
from tracesift.session import (
    BROADCAST_CENTROID_WEIGHTS,
    BROADCAST_LOOKUP_BYTES,
    TASK_ROWS,
    build_session,
    overridden,
)

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark():
    # Use a zone with a half-hour offset and DST to verify that no result depends on the session time zone.
    sql_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # The tests run thousands of tiny jobs, which gain nothing from the optimising JIT compiler.
    driver_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", sql_conf | driver_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_plans(spark):
    """Lower every size threshold so that small inputs use the query plans meant for very large ones."""
    conf_overrides = {
        BROADCAST_LOOKUP_BYTES.setting: "0",
        TASK_ROWS.setting: "0",
        BROADCAST_CENTROID_WEIGHTS.setting: "300",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf_overrides):
        yield


@pytest.fixture(params=["small data", "large data"])
def both_plans(request):
    if request.param == "large data":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
