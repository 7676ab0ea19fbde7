import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from hireloom.session import build_session
from tests.builders import Tables
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with DST and a half-hour UTC offset to catch time zone-dependent results."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("hireloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="module")
def start_cases(request):
    """Yield a helper that submits a function per selected test in a module and returns the futures.

    Jobs on small inputs mostly wait for Spark, so running them in a thread pool is much faster.
    """
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield lambda run_case: {
        item.name: pool.submit(run_case, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir_if_any() -> str | None:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return data_dir and os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sample_dir(sample_dir_if_any) -> str:
    return sample_dir_if_any or pytest.skip("TEST_DATA_DIR names no sample tables")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Return a builder with active sources ``north`` and ``south`` and otherwise empty tables."""
    builder = Tables(tmp_path / "data")
    builder.add_sources("north", "south")
    return builder


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    """Return a warehouse path that requires URI escaping."""
    return str(tmp_path / "wäre house%20#1")
