"""Tests for incremental load optimizations: the page index and Parquet footer watermarks."""

from datetime import timedelta
from pathlib import Path

import pytest

from hireloom.entities import CANDIDATE, ROLE
from hireloom.functions import leaves
from hireloom.operators.marks import latest_updates
from hireloom.plans import sync as sync_module
from hireloom.plans.page_index import PageIndex
from hireloom.plans.sync import Sync
from hireloom.storage.warehouse import Warehouse, open_folders
from tests.builders import at, record, api_timestamp_at
from tests.compare import df_from_columns, to_sorted_tuples


@pytest.fixture
def folders(spark, tables, warehouse_dir):
    """Set up a day 5 watermark and one scan: pages updated on days 2, 7, 3 and 9, and one empty."""
    tables.add_stored("wh_candidates", {"id": "99", "updated_at": api_timestamp_at(5)})
    for page, day in enumerate([2, 7, 3, 9], 1):
        records = [
            record(page, updated_at=api_timestamp_at(day), note=f"day {day}"),
            record(50),
        ]
        tables.add_page("candidate", records, scan_id=1, page=page)
    tables.add_page("candidate", "", scan_id=1, page=5)
    return open_folders(spark, tables.path, warehouse_dir)


def test_incremental_loads_parse_only_new_pages_and_pages_past_cutoff(
    folders, tables, monkeypatch
):
    parsed_pages = []
    scan_changes = sync_module.scan_changes

    def spy_scan_changes(data, pages, *args):
        parsed_pages.append(to_sorted_tuples(pages, "run_no", "page"))
        return scan_changes(data, pages, *args)

    monkeypatch.setattr(sync_module, "scan_changes", spy_scan_changes)
    Sync(*folders).run_entities(CANDIDATE)
    tables.add_page("candidate", [record(6, updated_at=api_timestamp_at(1))], run_no=2)
    Sync(*folders).run_entities(CANDIDATE)
    Sync(*folders, look_back=timedelta(days=3)).run_entities(CANDIDATE)

    assert parsed_pages == [
        [(1, page) for page in range(1, 6)],
        [(1, 4), (2, 1)],
        [(1, 2), (1, 4)],
    ]
    index_df = PageIndex(*folders, [CANDIDATE]).table.read()
    valid_entries = [(None, at(day)) for day in (1, 2, 3, 7, 9)]
    assert to_sorted_tuples(index_df, "reason", "latest_update") == [
        *valid_entries,
        ("empty", None),
    ]
    assert to_sorted_tuples(folders[1].target(CANDIDATE).read(), "id") == [
        ("2",),
        ("4",),
        ("99",),
    ]
    assert folders[1].rejects.read().count() == 1


def test_pages_below_watermark_skip_python_parsing(folders, monkeypatch):
    parse_records = leaves._records

    def fail_on_stale_page(body: str) -> list[dict]:
        if "day 2" in body or "day 3" in body:
            raise ValueError(body)
        return parse_records(body)

    monkeypatch.setattr(leaves, "_records", fail_on_stale_page)
    staged_df = Sync(*folders, all_fields=True).stage(CANDIDATE).staged
    assert to_sorted_tuples(staged_df.selectExpr("new_fields[0].value")) == [
        ("day 7",),
        ("day 9",),
    ]


def test_pages_are_not_indexed_until_rejects_are_written(folders, monkeypatch):
    def fail_reject(*_):
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(Warehouse, "reject", fail_reject)
    with pytest.raises(OSError):
        Sync(*folders).stage(CANDIDATE)
    assert PageIndex(*folders, [CANDIDATE]).table.read().isEmpty()


@pytest.mark.parametrize(("entity", "pages"), [(CANDIDATE, 5), (ROLE, 2)])
def test_page_metadata_read_prunes_record_partitions(
    spark, tables, monkeypatch, capsys, entity, pages
):
    page_counts, reject = [], Warehouse.reject

    def spy_reject(warehouse, parsed_df):
        parsed_df.explain("formatted")
        page_counts.append(parsed_df.count())
        reject(warehouse, parsed_df)

    records = [record(id, updated_at=api_timestamp_at()) for id in (1, 2, 2, 3)]
    # The last body is intentionally malformed.
    for body in (records, [{"id": None}, records[3]], [], None, '{"data": ['):
        tables.add_page(entity.name, body)
    monkeypatch.setattr(Warehouse, "reject", spy_reject)
    data, warehouse = open_folders(spark, tables.path, None)
    staged_df = Sync(data, warehouse).stage(entity).staged

    plan = capsys.readouterr().out.splitlines()
    assert any("PartitionFilters" in line and "noted" in line for line in plan)
    assert page_counts == [pages]
    assert to_sorted_tuples(staged_df, "id") == [("1",), ("2",), ("3",)]
    assert to_sorted_tuples(warehouse.rejects.read(), "reason") == [
        ("empty",),
        ("malformed",),
    ]


def test_watermarks_are_read_from_parquet_footers(spark, tables, warehouse_dir, capsys):
    tables.add_stored(
        "wh_candidates", {"id": "1", "updated_at": api_timestamp_at(4)}, {"id": "2"}
    )
    target = open_folders(spark, tables.path, warehouse_dir)[1].target(CANDIDATE)
    assert to_sorted_tuples(target.latest_updates()) == [("north", at(4), 1)]

    timestamps = [
        api_timestamp_at(3, offset_hours=9),
        api_timestamp_at(3, hours=1),
        "nan",
        None,
        api_timestamp_at(1),
    ]
    sources = ["north", "north", "north", "007", ""]
    target.replace(
        df_from_columns(
            spark, id=["1", "20000000", *"345"], source=sources, updated_at=timestamps
        )
    )
    expected = [("", at(1), 0), ("007", None, 1), ("north", at(3, hours=1), 1)]
    assert to_sorted_tuples(latest_updates(target.read())) == expected
    assert target.read().columns == ["id", "source", "updated_at"]

    # Intentionally zero out the data in each file so that only the footer is readable.
    for file in Path(warehouse_dir).rglob("part-*"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert to_sorted_tuples(target.latest_updates()) == expected
    target.footer_updates(target.version()).explain("formatted")
    assert "PushedAggregation: [MAX(_micros_or_never)" in capsys.readouterr().out
