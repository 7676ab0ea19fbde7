"""Test that journal loads reuse shared work and stage the same rows as independent loads."""

from collections import Counter
from contextlib import suppress

import pytest

from hireloom.entities import ENTITIES_BY_MODE
from hireloom.plans.changes import DEFAULT_RUN_TIME
from hireloom.plans.journal import load_journal
from hireloom.plans.page_index import PageIndex
from hireloom.plans.sync import IncompleteListingsError, create_fixed_schema_sync
from hireloom.storage.target import TargetTable
from hireloom.storage.warehouse import Warehouse, open_folders
from tests.builders import record, api_timestamp_at
from tests.compare import to_sorted_tuples


def test_watermarks_and_page_index_are_read_once_for_all_deliveries(
    spark, tables, monkeypatch
):
    calls = []

    def spy_on(cls: type, name: str) -> None:
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    spy_on(TargetTable, "latest_updates")
    spy_on(PageIndex, "entries")
    spy_on(PageIndex, "worth_parsing")
    for run_no in (1, 2):
        tables.add_page(
            "candidate",
            [record(run_no, updated_at=api_timestamp_at(run_no))],
            run_no=run_no,
        )

    assert to_sorted_tuples(
        load_journal(spark, tables.path), "run_no", "staged_keys"
    ) == [(1, 1), (2, 1)]
    assert Counter(calls) == {"latest_updates": 3, "entries": 2, "worth_parsing": 1}


def test_staging_matches_independent_loads_for_edge_case_pages(
    spark, tables, warehouse_dir
):
    old, new = (record(1, updated_at=api_timestamp_at(day)) for day in (1, 9))
    tables.add_stored(
        "wh_candidates", {"id": "9", "updated_at": api_timestamp_at(5)}, {"id": "9"}
    )
    tables.add_page("candidate", [old])
    tables.add_page("candidate", [old, old], source="south")
    for page, records in enumerate(
        [[new, new | {"id": None}], [old], [], [new, record(2)]], 1
    ):
        tables.add_page("candidate", records, run_no=2, scan_id=1, page=page)
    tables.add_page("candidate", None, source="south", run_no=2)
    tables.add_page("candidate", [new], source="south", run_no=3)

    assert to_sorted_tuples(
        load_journal(spark, tables.path, warehouse_dir).drop("log_message")
    ) == [
        ("FACT", 1, [], 1, "SUCCESS"),
        ("FACT", 2, ["south/candidate"], 1, "ERROR"),
        ("FACT", 3, ["south/candidate"], 0, "ERROR"),
    ]
    data, baseline_warehouse = open_folders(spark, tables.path, None)
    for run_no in (1, 2, 3):
        sync = create_fixed_schema_sync(
            data,
            baseline_warehouse,
            DEFAULT_RUN_TIME,
            hold_back_incomplete=True,
            delivery=run_no,
        )
        with suppress(IncompleteListingsError):
            sync.stage(*ENTITIES_BY_MODE["FACT"])
    journal_warehouse = Warehouse(spark, warehouse_dir)
    columns = baseline_warehouse.staging.read().columns
    assert to_sorted_tuples(
        journal_warehouse.staging.read(), *columns
    ) == to_sorted_tuples(baseline_warehouse.staging.read())
    assert to_sorted_tuples(journal_warehouse.rejects.read()) == to_sorted_tuples(
        baseline_warehouse.rejects.read()
    )


def test_load_logs_failure_in_shared_work(spark, tables, warehouse_dir, monkeypatch):
    def raise_os_error(*_):
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(TargetTable, "latest_updates", raise_os_error)
    tables.add_page("candidate", [record(1, updated_at=api_timestamp_at())])
    with pytest.raises(OSError):
        load_journal(spark, tables.path, warehouse_dir)
    (entry,) = Warehouse(spark, warehouse_dir).run_log.read().collect()
    assert entry.log_type == "ERROR" and "made up for the test" in entry.log_message
