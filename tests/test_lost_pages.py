"""Test that a listing's watermark does not advance until its missing records are re-extracted."""

import pytest
from pyspark.errors import AnalysisException

from hireloom.entities import ACTIVITY, CANDIDATE, FACTS, ROLE
from hireloom.plans.extract import Extract
from hireloom.plans.journal import load_journal
from hireloom.plans.loads_sql import PARTIAL_REFRESH_OUTCOMES
from hireloom.plans.sync import IncompleteListingsError, Sync
from hireloom.storage.warehouse import Warehouse, open_folders
from tests.builders import (
    API_BASE_URL,
    at,
    make_list_body,
    record,
    make_relationship,
    api_timestamp_at,
)
from tests.compare import run_sql, to_sorted_tuples
from tests.test_extract import make_fake_client


def make_scheduled_sync(spark, data_dir: str, warehouse_dir: str) -> Sync:
    folders = open_folders(spark, data_dir, warehouse_dir)
    return Sync(*folders, hold_back_incomplete=True, skip_merged=True)


def test_rescan_closes_gap_only_if_lower_bound_covers_it(spark, tables, warehouse_dir):
    lower_bounds = {
        "same": (3, 3),
        "later": (3, 4),
        "unknown": (3, None),
        "mark": (None, 2),
    }
    tables.add_sources(*lower_bounds)
    for source, days in lower_bounds.items():
        tables.add_stored(
            "wh_candidates",
            {"id": "9", "source": source, "updated_at": api_timestamp_at(2)},
        )
        for run_no, day in enumerate(days, 1):
            body = make_list_body(
                [record(run_no, updated_at=api_timestamp_at(5))], page_count=3 - run_no
            )
            for entity in ("candidate", "roles"):
                tables.add_page(entity, body, source=source, run_no=run_no)
            if day:
                tables.add_bound("candidate", at(day), source=source, run_no=run_no)
    result = make_scheduled_sync(spark, tables.path, warehouse_dir).run_entities(
        CANDIDATE, ROLE
    )
    assert result.held_back == ["later/candidate", "unknown/candidate"]
    assert {row.source for row in result.merges[CANDIDATE].counts} == {"same", "mark"}


def test_reextraction_releases_held_back_listing(spark, tables, warehouse_dir):
    url = f"{API_BASE_URL}/candidates"
    sync = make_scheduled_sync(spark, tables.path, warehouse_dir)
    data_by_url = {
        url: [record(id, updated_at=api_timestamp_at(id)) for id in range(1, 62)]
    }

    def extract_and_sync(failures: dict) -> list[str]:
        client = make_fake_client(data_by_url, failures)
        Extract(sync.data.active_sources(), sync.data, sync.warehouse, client).run(
            "FACT"
        )
        return sync.run_entities(CANDIDATE).held_back

    assert extract_and_sync({("south", url, "2"): [403]}) == ["south/candidate"]
    assert extract_and_sync({}) == []
    assert sync.warehouse.target(CANDIDATE).read().count() == 2 * 61


def test_scheduled_sync_holds_back_all_incomplete_listings(
    spark, sample_dir, warehouse_dir
):
    outcomes = run_sql(PARTIAL_REFRESH_OUTCOMES, sample_dir)
    failed_listings = sorted(
        f"{r['source']}/{r['entity']}" for r in outcomes if r["status"] == "ERROR"
    )
    assert (
        make_scheduled_sync(spark, sample_dir, warehouse_dir)
        .run_entities(*FACTS)
        .held_back
        == failed_listings
    )


def test_staging_logs_and_raises_on_incomplete_or_missing_input(
    spark, tables, warehouse_dir
):
    tables.add_page("roles", [record(1)])
    tables.add_page("roles", make_list_body([record(1)], page_count=2), source="south")
    with pytest.raises(IncompleteListingsError, match="south/roles") as exc_info:
        make_scheduled_sync(spark, tables.path, warehouse_dir).stage(ROLE)
    assert to_sorted_tuples(exc_info.value.result.staged, "source") == [("north",)]
    with pytest.raises(AnalysisException):
        make_scheduled_sync(spark, f"{tables.path}/mistyped", warehouse_dir).stage(ROLE)

    log_entries = to_sorted_tuples(
        Warehouse(spark, warehouse_dir).run_log.read(), "log_type", "log_message"
    )
    assert [log_type for log_type, _ in log_entries] == [
        "ERROR"
    ] * 2 and "PATH_NOT_FOUND" in log_entries[0][1]


def test_journal_stages_and_reports_each_delivery(spark, tables, warehouse_dir):
    for run_no in (1, 2):
        activities_url = f"a{run_no}"
        run_kwargs = {"run_no": run_no}
        candidate = record(
            run_no,
            {"activities": make_relationship(activities_url)},
            updated_at=api_timestamp_at(run_no),
        )
        for source, page_count in [("north", 1), ("south", 3 - run_no)]:
            activities = make_list_body([record(run_no, code="stage")], page_count)
            tables.add_page("candidate", [candidate] * 2, source=source, **run_kwargs)
            tables.add_page(
                "activities",
                activities,
                source=source,
                url=activities_url,
                **run_kwargs,
            )
            tables.add_page(
                "roles",
                make_list_body([record(1)], page_count),
                source=source,
                **run_kwargs,
            )

    assert to_sorted_tuples(
        load_journal(spark, tables.path, warehouse_dir).drop("log_message")
    ) == [
        ("DIM", 1, ["south/roles"], 1, "ERROR"),
        ("DIM", 2, [], 2, "SUCCESS"),
        ("FACT", 1, ["south/candidate"], 1, "ERROR"),
        ("FACT", 2, ["south/candidate"], 1, "ERROR"),
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    activities = warehouse.staging.read().where(f"entity = '{ACTIVITY.name}'")
    assert to_sorted_tuples(activities, "source", "candidate_id") == [
        ("north", "1"),
        ("north", "2"),
    ]
    assert not warehouse.target_names()


def test_scan_completeness_is_checked_across_deliveries(spark, tables, warehouse_dir):
    for source, pages in [("north", [1, 2]), ("south", [1, 3])]:
        for run_no, page in enumerate(pages, 1):
            body = make_list_body(
                [record(page, updated_at=api_timestamp_at(page))], page_count=pages[-1]
            )
            for entity in ("candidate", "roles"):
                tables.add_page(
                    entity, body, source=source, run_no=run_no, scan_id=1, page=page
                )

    assert to_sorted_tuples(
        load_journal(spark, tables.path, warehouse_dir).drop("log_message")
    ) == [
        ("DIM", 1, ["south/roles"], 1, "ERROR"),
        ("DIM", 2, ["south/roles"], 1, "ERROR"),
        ("FACT", 1, ["south/candidate"], 1, "ERROR"),
        ("FACT", 2, ["south/candidate"], 1, "ERROR"),
    ]
