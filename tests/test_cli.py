import pytest

from hireloom import cli
from hireloom.entities import APPLICATION, JOB, STAGE
from hireloom.jobs import JOBS
from hireloom.storage.warehouse import Warehouse
from tests.builders import make_list_body, record, make_relationship, api_timestamp_at
from tests.compare import to_sorted_tuples


@pytest.fixture
def run(spark, tables, warehouse_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*args, "--data", tables.path, "--warehouse", warehouse_dir]
    )


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_sync_reports_incomplete_listings_and_exits_with_code_1(run, tables, capsys):
    tables.add_page("roles", [record(1)])
    tables.add_page("roles", make_list_body([record(1)], page_count=2), source="south")
    assert run("sync", "--mode", "DIM") == 1
    assert capsys.readouterr().out == (
        "Incomplete and held back: south/roles. Number of rows inserted: 1 / Updated: 0\n"
    )


def test_stage_logs_incomplete_listings_and_exits_with_code_1(
    spark, run, tables, warehouse_dir
):
    tables.add_page("roles", make_list_body([record(1)], page_count=2))
    assert run("stage", "--mode", "DIM") == 1
    assert to_sorted_tuples(
        Warehouse(spark, warehouse_dir).run_log.read(), "log_type"
    ) == [("ERROR",)]


def test_applications_are_held_back_until_transient_stage_failure_resolves(
    spark, run, tables, warehouse_dir, capsys
):
    application = record(
        1,
        {"stage": make_relationship("s"), "job": make_relationship("j")},
        updated_at=api_timestamp_at(),
    )
    for source, status in {"north": 503, "south": 404}.items():
        tables.add_page("job_application", [application], source=source)
        tables.add_reply("s", None, source=source, status=status)
        tables.add_reply("j", None, source=source, status=503)
    warehouse = Warehouse(spark, warehouse_dir)

    assert run("sync", "--mode", "FACT") == 1
    assert capsys.readouterr().out.startswith(
        "Incomplete and held back: north/job_application."
    )
    assert to_sorted_tuples(warehouse.target(APPLICATION).read(), "source") == [
        ("south",)
    ]

    tables.add_reply("s", record(7, name="Inbox"), run_no=2)
    assert run("sync", "--mode", "FACT") == 0
    assert to_sorted_tuples(warehouse.target(APPLICATION).read(), "source") == [
        ("north",),
        ("south",),
    ]
    assert to_sorted_tuples(warehouse.target(STAGE).read(), "source", "name") == [
        ("north", "Inbox")
    ]


def test_refresh_merges_staged_rows(spark, run, tables, warehouse_dir):
    tables.add_stored("staged_rows", {"id": "1", "entity": "job", "title": "Clerk"})
    assert run("refresh") == 0
    assert to_sorted_tuples(
        Warehouse(spark, warehouse_dir).target(JOB).read(), "title"
    ) == [("Clerk",)]


def test_refresh_merges_output_of_stage_command(spark, run, tables, warehouse_dir):
    tables.add_page(
        "job", [record(1, updated_at=api_timestamp_at(), feed="public", title="Clerk")]
    )
    assert run("stage", "--mode", "FACT") == 0
    assert not Warehouse(spark, warehouse_dir).target(JOB).exists()
    assert run("refresh", "--mode", "FACT") == 0
    assert to_sorted_tuples(
        Warehouse(spark, warehouse_dir).target(JOB).read(), "title"
    ) == [("Clerk",)]


def test_rerunning_report_overwrites_previous_output(spark, run, tables, warehouse_dir):
    application = record(
        1, {"candidate": make_relationship("c")}, created_at=api_timestamp_at()
    )
    tables.add_page("job_application", [application])
    run("run", "application_report")
    tables.add_reply("c", record(5, first_name="ana", last_name="o'lu"))
    run("run", "application_report")
    report_df = Warehouse(spark, warehouse_dir).table("application_report").read()
    assert to_sorted_tuples(report_df, "job_application_id", "candidate-name") == [
        ("1", "Ana O'Lu")
    ]


def test_reports_read_synced_data(spark, run, tables, tmp_path):
    tables.add_stored("wh_candidates", {"id": "1", "last_name": "old"})
    tables.add_page(
        "candidate", [record(1, updated_at=api_timestamp_at(), last_name="new")]
    )
    run("run", "sync_candidates")
    run("run", "candidate_names", "--output", str(tmp_path / "names"))
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "names"))) == [
        ("north", "1", "New")
    ]


@pytest.mark.parametrize(
    "words", ["sync --mode ALL", "sync --look-back=-1", "run nothing"]
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words.split())


def test_compaction_reports_bucket_count_per_target(
    spark, run, tables, warehouse_dir, capsys
):
    tables.add_stored("wh_dimensions", {"id": "1", "entity": "roles"})
    assert run("compact", "--mode", "DIM", "--buckets", "2") == 0
    assert capsys.readouterr().out == "Buckets after compaction: wh_dimensions 2\n"
    assert to_sorted_tuples(
        Warehouse(spark, warehouse_dir).run_log.read(), "log_type"
    ) == [("SUCCESS",)]
