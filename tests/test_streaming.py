"""Streams end in the same rows however their input is split, stopped and replayed."""

import shutil
from pathlib import Path
from random import Random
from urllib.parse import urlparse
from urllib.request import url2pathname

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom.plans.loads_sql import SYNCED_APPLICATIONS
from hireloom.storage.warehouse import Warehouse
from hireloom.streaming import logs, monitors, runner, streams_sql, upserts
from tests.builders import Tables, at, record, make_relationship, api_timestamp_at
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

LANDING_TABLES = ("fact_pages", "activity_pages", "link_responses")
STREAMS = {
    upserts.stream_sync: SYNCED_APPLICATIONS,
    upserts.stream_latest_activity: streams_sql.LATEST_ACTIVITIES,
    logs.stream_version_log: streams_sql.VERSION_LOG,
    logs.stream_stage_join: streams_sql.STAGE_PAIRS,
    monitors.stream_landing_monitor: streams_sql.HOURLY_LANDINGS,
    monitors.stream_failure_bursts: streams_sql.FAILURE_BURSTS,
}


def crash_after_first_batch(patch: pytest.MonkeyPatch) -> None:
    """Let a batch do all its writes, and fail before its progress is recorded."""
    catch_up = runner.catch_up

    def crashing(stream, warehouse, name, handle, *more):
        def handle_then_crash(batch, batch_id):
            handle(batch, batch_id)
            raise OSError("a crash made up for the test")

        catch_up(stream, warehouse, name, handle_then_crash, *more)

    for module in (runner, upserts, logs):
        patch.setattr(module, "catch_up", crashing)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_shuffled_batches_with_a_crash_and_a_restart(
    spark, messy_dir, tmp_path, warehouse_dir, stream
):
    tables = Tables(tmp_path / "data", without=["cfg_sources", "wh_applications"])
    for table in ("cfg_sources", "wh_applications"):
        shutil.copytree(
            Path(messy_dir, f"{table}.parquet"), Path(tables.path, f"{table}.parquet")
        )
    rows = {
        table: pq.read_table(f"{messy_dir}/{table}.parquet").to_pylist()
        for table in LANDING_TABLES
    }
    for shuffled in rows.values():
        Random(7).shuffle(shuffled)

    def land(part: int) -> None:
        for table in LANDING_TABLES:
            tables.add(table, rows[table][part::4])

    land(0)
    stream(spark, tables.path, warehouse_dir)
    land(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_first_batch(patch)
        stream(spark, tables.path, warehouse_dir)
    land(2)
    land(3)
    result = stream(spark, tables.path, warehouse_dir, files_per_batch=1)
    assert_same_rows(result, run_sql(STREAMS[stream], messy_dir))


def test_the_mark_stays_put_and_a_late_older_version_loses(
    spark, tables, warehouse_dir
):
    tables.add_page("job_application", [record(1, updated_at=api_timestamp_at(9))])
    upserts.stream_sync(spark, tables.path, warehouse_dir)
    tables.add_page(
        "job_application", [record(id, updated_at=api_timestamp_at(3)) for id in (1, 2)]
    )
    tables.add_page("job_application", "")
    target = upserts.stream_sync(spark, tables.path, warehouse_dir)
    assert to_sorted_tuples(target, "id", "updated_at") == [
        ("1", api_timestamp_at(9)),
        ("2", api_timestamp_at(3)),
    ]
    assert to_sorted_tuples(
        Warehouse(spark, warehouse_dir).rejects.read(), "reason"
    ) == [("empty",)]


@pytest.mark.parametrize(
    "stream", list(STREAMS)[:3], ids=lambda stream: stream.__name__
)
def test_only_news_leaves_the_state(spark, tables, warehouse_dir, monkeypatch, stream):
    batches, catch_up = [], runner.catch_up

    def watched(rows, warehouse, name, handle, *more):
        def count_then_handle(batch, batch_id):
            batches.append(to_sorted_tuples(batch, "source"))
            handle(batch, batch_id)

        catch_up(rows, warehouse, name, count_then_handle, *more)

    def land(source: str, *numbers: int) -> None:
        page = {"source": source, "fetched_at": at(-len(batches))}
        versions = [
            record(1, updated_at=api_timestamp_at(number)) for number in numbers
        ]
        tables.add_page("job_application", versions, **page)
        tables.add_page(
            "activities", [record(number, code="stage") for number in numbers], **page
        )

    for module in (upserts, logs):
        monkeypatch.setattr(module, "catch_up", watched)
    land("north", 3, 5)
    before = to_sorted_tuples(first := stream(spark, tables.path, warehouse_dir))
    land("north", 3, 5)
    land("south", 1)

    # What is stored so far is unreadable, on purpose, for as long as the second batch takes.
    paths = (Path(url2pathname(urlparse(uri).path)) for uri in first.inputFiles())
    stored = {file: file.read_bytes() for file in paths}
    for file, content in stored.items():
        file.write_bytes(bytes(len(content)))
    after = stream(spark, tables.path, warehouse_dir)
    for file, content in stored.items():
        file.write_bytes(content)

    assert batches[1] == [("south",)]
    assert (to_sorted_tuples(after.where("source = 'north'")), after.count()) == (
        before,
        len(before) + 1,
    )
    assert list(Path(warehouse_dir).glob("progress/*/state/0/*/2*.changelog"))


def test_both_ends_of_the_reply_window_are_included(spark, tables):
    asked = at(minutes=14)
    tables.add_page(
        "job_application",
        [record(1, {"stage": make_relationship("s")})],
        fetched_at=asked,
    )
    for stage, (minutes, micros) in enumerate([(14, -1), (14, 0), (29, 0), (29, 1)]):
        tables.add_reply(
            "s", record(stage), fetched_at=at(minutes=minutes, microseconds=micros)
        )
    assert to_sorted_tuples(logs.stream_stage_join(spark, tables.path), "stage_id") == [
        ("1",),
        ("2",),
    ]


def test_a_crowded_link_is_paired_across_midnight(
    spark, tables, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(logs, "_APPLICATIONS_PER_SALT", 4)
    crowd = [record(id, {"stage": make_relationship("s")}) for id in range(30)]
    tables.add_page("job_application", crowd, fetched_at=at(1, minutes=-5))
    tables.add_reply("s", record(1), fetched_at=at(-9))
    logs.stream_stage_join(spark, tables.path, warehouse_dir)
    for stage in (2, 3):
        tables.add_reply("s", record(stage), fetched_at=at(1, minutes=stage))
    pairs = logs.stream_stage_join(spark, tables.path, warehouse_dir)

    expected = sorted((str(id), stage) for id in range(30) for stage in "23")
    assert to_sorted_tuples(pairs, "job_application_id", "stage_id") == expected
    seen = Warehouse(spark, warehouse_dir).table("stage_join/seen")
    assert seen.read_like(seen.read().where("reply.id = '2'")).count() == 2


def test_a_late_failure_joins_two_spells_into_a_burst(spark, tables, warehouse_dir):
    for minute, status in [(0, 429), (4, None), (14, 503), (9, 404), (19.001, 500)]:
        tables.add_reply("s", None, status=status, fetched_at=at(minutes=minute))
    assert monitors.stream_failure_bursts(spark, tables.path, warehouse_dir).isEmpty()
    tables.add_reply("s", None, status=429, fetched_at=at(minutes=9))
    bursts = monitors.stream_failure_bursts(spark, tables.path, warehouse_dir)
    assert to_sorted_tuples(bursts) == [("north", at(0), at(minutes=14), 4, 2)]
