import os
from pathlib import Path

import pytest

from tests.support.ledger import write_ledger
from tests.support.sessions import CLUSTER_LIKE_CONF, new_session
from tidytill.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            # Compilation dominates the runtime on tiny tables, so limit JIT optimisation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces small inputs through the code paths for large, skewed tables."""
    return new_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(params=["spark", "cluster_like"])
def any_session(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def ledger(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("ledger") / "lines.parquet")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
