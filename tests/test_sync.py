import json
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    CANDIDATE,
    COMPANY,
    JOB,
    ENTITIES_BY_MODE,
    STAGE,
)
from hireloom.functions.text import quoted
from hireloom.operators.marks import DEFAULT_WATERMARK
from hireloom.plans import loads
from hireloom.plans.changes import DEFAULT_RUN_TIME, staging_rows
from hireloom.plans.refresh import LoadCancelledError
from hireloom.plans.repairs import sync_run_by_run
from hireloom.plans.sync import Sync
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import lost_links
from hireloom.storage.warehouse import Warehouse, open_folders
from tests.builders import (
    Tables,
    at,
    make_list_body,
    record,
    make_relationship,
    api_timestamp_at,
)
from tests.compare import assert_same_rows, to_dicts, to_sorted_tuples


def add_page_per_entity(tables: Tables, source: str = "north") -> None:
    now = api_timestamp_at(5)
    source_kwargs = {"source": source}
    tables.add_page(
        "company", json.dumps({"data": record(1, name="Acme")}), **source_kwargs
    )
    tables.add_page("job", [record(1, updated_at=now, feed="public")], **source_kwargs)
    tables.add_page(
        "job_application",
        [record(1, {"stage": make_relationship("s")}, updated_at=now)],
        **source_kwargs,
    )
    tables.add_reply("s", record(7, name="Inbox"), **source_kwargs)
    tables.add_page(
        "candidate",
        [record(1, {"activities": make_relationship("a")}, updated_at=now)],
        **source_kwargs,
    )
    activities = [
        record(9, code="stage"),
        record(10, code="stage"),
        record(11, code="note"),
    ]
    tables.add_page("activities", activities, url="a", **source_kwargs)


def get_log_types(warehouse: Warehouse) -> list[str]:
    return [
        log_type
        for _, log_type in to_sorted_tuples(
            warehouse.run_log.read(), "end_dtm", "log_type"
        )
    ]


@pytest.fixture
def sync(spark, tables, warehouse_dir) -> Sync:
    return Sync(*open_folders(spark, tables.path, warehouse_dir), DEFAULT_RUN_TIME)


def test_full_sync_stages_merges_rejects_logs_and_is_idempotent(sync, tables):
    for source in ("north", "north", "unlisted"):
        add_page_per_entity(tables, source)
    tables.add_page("job", "<html>made up for the test</html>")
    warehouse = sync.warehouse

    def snapshot_targets() -> dict:
        return {
            e.name: to_sorted_tuples(warehouse.target(e).read())
            for e in (COMPANY, *ENTITIES_BY_MODE["FACT"])
        }

    first_run = sync.run()
    first_snapshot = snapshot_targets()
    second_run = sync.run()

    assert first_run.message == "Number of rows inserted: 6 / Updated: 0"
    assert second_run.message == "Number of rows inserted: 0 / Updated: 6"
    assert snapshot_targets() == first_snapshot
    assert first_snapshot["activities"] == [
        ("10", "north", None, "1", None, "stage", "North", "2024-11-12 06:00:00.000")
    ]
    assert to_sorted_tuples(warehouse.staging.read(), "entity") == [
        (name,) for name in sorted(first_snapshot)
    ]
    assert all(
        "/source=north/" in file for file in warehouse.staging.read().inputFiles()
    )
    assert to_sorted_tuples(warehouse.rejects.read(), "landed_in", "reason") == [
        ("fact_pages", "malformed")
    ]
    assert get_log_types(warehouse) == ["SUCCESS", "SUCCESS"]
    assert warehouse.table("merge_log").read().count() == 12


@pytest.mark.parametrize(
    "mode, written, spared", [("DIM", COMPANY, JOB), ("FACT", JOB, COMPANY)]
)
def test_mode_writes_only_its_own_targets(sync, tables, mode, written, spared):
    add_page_per_entity(tables)
    sync.run(mode)
    warehouse = Warehouse(sync.warehouse.spark, sync.warehouse.root)
    assert warehouse.target(written).read().count() == 1
    assert not warehouse.target(spared).exists()


def test_unknown_mode_raises_value_error(sync):
    with pytest.raises(ValueError, match="Unknown mode 'full'"):
        sync.run("full")


def test_watermarks_are_timezone_aware_and_inclusive_with_default_for_new_source(
    sync, tables
):
    before_watermark = "2024-10-27T02:30:00.000+02:00"
    watermark = "2024-10-27T02:10:00.000+01:00"
    default_watermark = "2020-01-01T00:00:00.000Z"
    existing_rows = [
        {"id": "9", "updated_at": ts} for ts in (before_watermark, watermark, "nan")
    ]
    tables.add_stored("wh_candidates", *existing_rows)
    timestamps = [
        before_watermark,
        "2024-10-27T01:10:00.000Z",
        default_watermark,
        "2020-01-01T00:59:59.999+01:00",
        None,
    ]
    for source in ("north", "south"):
        records = [
            record(record_id, updated_at=ts)
            for record_id, ts in enumerate(timestamps, 1)
        ]
        tables.add_page("candidate", records, source=source)
    changes_df = sync.run_entities(CANDIDATE).merges[CANDIDATE].changes
    assert to_sorted_tuples(changes_df, "source", "id") == [
        ("north", "2"),
        *(("south", record_id) for record_id in "123"),
    ]


def test_lookback_loads_late_arriving_records_without_overwriting_newer_rows(
    sync, tables
):
    tables.add_stored(
        "wh_candidates",
        {"id": "1", "updated_at": api_timestamp_at(10), "email": "newest"},
    )
    day_by_id = {1: 9, 2: 9, 3: 7}
    late_records = [
        record(record_id, updated_at=api_timestamp_at(day), email="late")
        for record_id, day in day_by_id.items()
    ]
    tables.add_page("candidate", late_records)
    Sync(sync.data, sync.warehouse, look_back=timedelta(days=2)).run_entities(CANDIDATE)
    target_df = sync.warehouse.target(CANDIDATE).read()
    assert to_sorted_tuples(target_df, "id", "email") == [
        ("1", "newest"),
        ("2", "late"),
    ]


def test_populates_json_path_columns_and_preserves_other_target_columns(sync, tables):
    add_page_per_entity(tables)
    tables.add_stored("wh_applications", {"id": "2"})
    updated_application = record(
        2,
        {"job": make_relationship(id=3)},
        updated_at=api_timestamp_at(),
        custom={"weeks": 6},
    )
    tables.add_page("job_application", [updated_application])
    extra_columns = {
        APPLICATION: ["attributes.custom.weeks", "relationships.job.data", "note"],
        STAGE: ["attributes.name"],
        ACTIVITY: ["attributes.code"],
    }
    for entity, columns in extra_columns.items():
        table = sync.warehouse.target(entity)
        table.replace(table.read().withColumns(dict.fromkeys(columns, lit("kept"))))

    sync.run_entities(*extra_columns)

    def read_target_rows(entity) -> list[tuple]:
        return to_sorted_tuples(
            sync.warehouse.target(entity).read(),
            "id",
            *map(quoted, extra_columns[entity]),
        )

    assert read_target_rows(APPLICATION) == [
        ("1", None, None, None),
        ("2", "6", '{"type":"things","id":"3"}', "kept"),
    ]
    assert to_sorted_tuples(sync.warehouse.target(APPLICATION).read(), "job_id") == [
        (None,),
        ("3",),
    ]
    assert (read_target_rows(STAGE), read_target_rows(ACTIVITY)) == (
        [("7", "Inbox")],
        [("10", "stage")],
    )


def test_from_run_skips_earlier_batches(spark, sync, tables):
    for run_no in (1, 2):
        tables.add_page(
            "candidate", [record(run_no, updated_at=api_timestamp_at())], run_no=run_no
        )
    Sync(DataFolder(spark, tables.path, from_run=2), sync.warehouse).run_entities(
        CANDIDATE
    )
    assert to_sorted_tuples(sync.warehouse.target(CANDIDATE).read(), "id") == [("2",)]


def test_scheduled_sync_processes_only_new_and_deferred_batches(sync, tables):
    def add_batch(run_no: int, source: str, page_count: int = 1) -> None:
        body = make_list_body(
            [record(run_no, updated_at=api_timestamp_at())], page_count
        )
        tables.add_page("candidate", body, run_no=run_no, source=source)

    def sync_and_get_merged_keys() -> list[tuple]:
        scheduled_sync = Sync(
            sync.data, sync.warehouse, hold_back_incomplete=True, skip_merged=True
        )
        return to_sorted_tuples(
            scheduled_sync.run_entities(CANDIDATE).merges[CANDIDATE].changes,
            "source",
            "id",
        )

    add_batch(1, "north")
    add_batch(1, "south", page_count=2)
    assert sync_and_get_merged_keys() == [("north", "1")]
    add_batch(2, "north")
    add_batch(2, "south")
    assert sync_and_get_merged_keys() == [("north", "2")]
    tables.add_bound("candidate", DEFAULT_WATERMARK, source="south", run_no=2)
    assert sync_and_get_merged_keys() == [("south", "1"), ("south", "2")]
    assert sync_and_get_merged_keys() == []


def test_job_staging_failure_does_not_block_other_entities(sync, tables, monkeypatch):
    def fail_job_staging(records, entity, run_time):
        if entity == JOB:
            raise OSError("a failure made up for the test")
        return staging_rows(records, entity, run_time)

    add_page_per_entity(tables)
    monkeypatch.setattr("hireloom.plans.sync.staging_rows", fail_job_staging)
    with pytest.raises(OSError):
        sync.run("FACT")
    row_counts = {
        entity: sync.warehouse.target(entity).read().count()
        for entity in ENTITIES_BY_MODE["FACT"]
    }
    assert row_counts == {STAGE: 1, ACTIVITY: 1, JOB: 0, APPLICATION: 1, CANDIDATE: 1}
    ((log_type, message),) = to_sorted_tuples(
        sync.warehouse.run_log.read(), "log_type", "log_message"
    )
    assert (
        log_type == "ERROR" and "job failed with OSError: a failure made up" in message
    )


def test_sync_after_exception_merges_entities_independent_of_stages(spark, tables):
    add_page_per_entity(tables)
    for target in ("wh_jobs", "wh_applications"):
        tables.add_stored(target, {"id": "1", "updated_at": api_timestamp_at(1)})
    outcomes_df = loads.sync_after_exception(spark, tables.path).where(
        "source = 'north'"
    )
    assert to_sorted_tuples(outcomes_df.drop("source")) == [
        ("activities", "merged", 1, 0, 1, None),
        ("candidate", "merged", 1, 0, 1, at(5)),
        ("job", "merged", 0, 1, 1, at(5)),
        ("job_application", "held_back", 0, 0, 1, at(1)),
        ("stages", "failed", 0, 0, 0, None),
    ]


def test_sync_all_fields_fills_missing_fields_per_source(spark, tables):
    rejected_application = record(
        1, {"reject-reason": make_relationship(id=4)}, updated_at=api_timestamp_at()
    )
    tables.add_page(
        "job_application",
        [rejected_application, record(2, updated_at=api_timestamp_at())],
    )
    tables.add_page(
        "job_application", [record(1, updated_at=api_timestamp_at())], source="south"
    )
    fields_df = loads.sync_all_fields(spark, tables.path).where(
        "path LIKE 'relationships%'"
    )
    assert to_sorted_tuples(
        fields_df.selectExpr("source", "id", "substring_index(path, '.', -1)", "value")
    ) == [
        ("north", "1", "id", "4"),
        ("north", "1", "type", ""),
        ("north", "2", "type", ""),
        ("south", "1", "id", ""),
    ]


def test_cancelled_sync_merges_child_entities_but_not_parents(sync, tables):
    add_page_per_entity(tables)
    with pytest.raises(LoadCancelledError, match="wh_jobs"):
        Sync(
            sync.data, sync.warehouse, should_stop=lambda merges: len(merges) == 2
        ).run("FACT")
    row_counts = {
        entity: sync.warehouse.target(entity).read().count()
        for entity in ENTITIES_BY_MODE["FACT"]
    }
    assert row_counts == {STAGE: 1, ACTIVITY: 1, JOB: 0, APPLICATION: 0, CANDIDATE: 0}
    assert get_log_types(sync.warehouse) == ["ERROR"]


def test_sync_restart_logs_both_runs_without_duplicating_staging_rows(
    spark, tables, warehouse_dir
):
    add_page_per_entity(tables)
    result_df = loads.sync_restart(spark, tables.path, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert to_sorted_tuples(
        result_df, "candidate_rows", "activity_rows", "last_activity_id"
    ) == [(1, 1, 10)]
    assert get_log_types(warehouse) == ["ERROR", "SUCCESS"]
    assert to_sorted_tuples(warehouse.staging.read(), "entity") == [
        ("activities",),
        ("candidate",),
    ]


def test_missing_activity_page_defers_candidates_only_for_affected_source(
    spark, tables, warehouse_dir
):
    tables.add_sources("o'west")
    for source in ("north", "o'west"):
        add_page_per_entity(tables, source)
    tables.add_page("activities", make_list_body([], page_count=2), source="o'west")
    loads.partial_refresh(spark, tables.path, warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    assert to_sorted_tuples(warehouse.target(CANDIDATE).read(), "source") == [
        ("north",)
    ]
    assert to_sorted_tuples(warehouse.target(JOB).read(), "source") == [
        ("north",),
        ("o'west",),
    ]
    (log_entry,) = to_dicts(warehouse.run_log.read())
    assert log_entry["log_type"] == "ERROR"
    assert "held back: o'west/candidate." in log_entry["log_message"]


def test_lost_links_returns_urls_unresolved_in_latest_requesting_batch(spark, tables):
    attempts_by_url = {
        "answered on a retry": [{"status": 429}, {}],
        "answered later": [{"status": 500}, {"run_no": 2}],
        "refused": [{"status": 503}, {"status": 404}],
        "without a record": [{"body": '{"data": null}'}],
        "error": [{"body": '{"errors": []}'}],
        "unreachable": [{"status": None, "body": None}],
        # Intentionally truncated response body.
        "cut": [{"body": '{"data": {"id'}],
        "stale": [{}, {"run_no": 2, "status": 429}],
    }
    for url, attempts in attempts_by_url.items():
        for overrides in attempts:
            tables.add_reply(url, record(1), **overrides)
    tables.add_reply("cut", record(1), source="south")
    unresolved_df = lost_links(DataFolder(spark, tables.path).landed("link_responses"))
    assert to_sorted_tuples(unresolved_df) == [
        ("north", url) for url in ("cut", "error", "stale", "unreachable")
    ]


def test_merges_facts_when_dimensions_are_unreadable(spark, tmp_path, warehouse_dir):
    tables = Tables(tmp_path / "data", without=["dim_pages"])
    tables.add_sources("north")
    tables.add_page("job", [record(1, updated_at=api_timestamp_at(), feed="public")])
    sync = Sync(*open_folders(spark, tables.path, warehouse_dir))
    with pytest.raises(AnalysisException):
        sync.run_entities(COMPANY, JOB)
    assert sync.warehouse.target(JOB).read().count() == 1
    assert get_log_types(sync.warehouse) == ["ERROR"]


def test_run_with_invalid_input_path_does_not_shadow_exported_targets(
    spark, tables, warehouse_dir
):
    tables.add_stored("wh_jobs", {"id": "1"})
    with pytest.raises(AnalysisException):
        loads.sync_jobs(spark, f"{tables.path}/mistyped", warehouse_dir)
    assert to_sorted_tuples(
        loads.sync_jobs(spark, tables.path, warehouse_dir), "id"
    ) == [("1",)]


def test_corrupt_target_raises_instead_of_reading_as_empty(sync, tables):
    # Intentionally corrupt Parquet file.
    Path(tables.path, "wh_jobs.parquet", "part-00000.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError, match="CANNOT_READ_FILE_FOOTER"):
        sync.run_entities(JOB)
    assert get_log_types(sync.warehouse) == ["ERROR"]


def test_first_load_creates_targets_for_empty_input(spark, tables, warehouse_dir):
    assert loads.first_load(spark, tables.path, warehouse_dir).isEmpty()
    warehouse = Warehouse(spark, warehouse_dir)
    data_folder = DataFolder(spark, tables.path)
    for entity in (JOB, APPLICATION, CANDIDATE):
        exported_df = spark.read.parquet(data_folder.path(entity.target.name))
        assert warehouse.target(entity).read().dtypes == exported_df.dtypes
    assert get_log_types(warehouse) == ["SUCCESS"]


def test_backfill_matches_one_incremental_sync_per_batch(spark, sync, tables, tmp_path):
    tables.add_stored(
        "wh_applications", *[{"id": "1", "updated_at": api_timestamp_at(2)}] * 2
    )
    batches = {1: {1: 2, 2: 4, 3: 1}, 2: {1: 3, 2: 4, 4: 4}, 3: {}, 7: {3: 5, 4: 3}}
    merge_counts = {}
    for run_no, day_by_id in batches.items():
        records = [
            record(
                record_id,
                updated_at=api_timestamp_at(day_by_id[record_id]),
                referring_site=run_no,
            )
            for record_id in day_by_id
        ]
        tables.add_page("job_application", records, run_no=run_no)
        incremental_sync = Sync(
            DataFolder(spark, tables.path, run_no), sync.warehouse, DEFAULT_RUN_TIME
        )
        merge = incremental_sync.run_entities(APPLICATION).merges[APPLICATION]
        merge_counts[run_no] = (merge.inserted, merge.updated)

    backfill_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    result_df = sync_run_by_run(spark, tables.path, backfill_warehouse.root)
    assert to_sorted_tuples(result_df, "run_no", "inserted", "updated", "skipped") == [
        (run_no, *merge_counts[run_no], 1) for run_no in (1, 2, 7)
    ]
    assert_same_rows(
        backfill_warehouse.target(APPLICATION).read(),
        sync.warehouse.target(APPLICATION).read(),
    )
    assert get_log_types(backfill_warehouse) == ["SUCCESS"] * 4
