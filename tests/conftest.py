from __future__ import annotations

import os

import pytest

from aidlake.session import build_session
from tests.support.samples import write_edge_case_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so the tests run in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("aidlake-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run against both the sample tables and small ones with nulls, duplicates and edge cases."""
    return request.getfixturevalue(request.param)
