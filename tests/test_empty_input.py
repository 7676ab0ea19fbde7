"""Test that every job runs on empty tables, the state before the first delivery."""

import pytest

from hireloom.jobs import JOBS
from tests.builders import Tables

# These jobs return rows per entity or active source, even when the input is empty.
EXPECTED_ROW_COUNTS = {
    "active_sources": 1,
    "high_water_mark": 3,
    "incremental_sync": 1,
    "refresh_all": 6,
    "source_freshness": 3,
    "sync_after_exception": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables = Tables(tmp_path_factory.mktemp("empty"))
    tables.add_sources("north")
    return tables.path


@pytest.fixture(scope="module")
def results(spark, start_cases, empty_dir):
    return start_cases(lambda name: JOBS[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(request, results, name):
    assert len(results[request.node.name].result()) == EXPECTED_ROW_COUNTS.get(name, 0)
