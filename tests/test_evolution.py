"""Test schema evolution: target tables gain a column per new field without losing data."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from hireloom.entities import ALL_FIELDS_TYPE, APPLICATION, CANDIDATE, NEW_FIELDS
from hireloom.functions.text import quoted
from hireloom.operators import evolution
from hireloom.operators.evolution import get_added_columns
from hireloom.plans.loads import target_evolution
from hireloom.plans.refresh import prepare_entity_merge, refresh_from_staging
from hireloom.plans.sync import Sync
from hireloom.storage.warehouse import open_folders
from hireloom.streaming.upserts import stream_sync
from tests.builders import record, api_timestamp_at
from tests.compare import to_dicts, to_sorted_tuples


@pytest.fixture
def sync(spark, tables, warehouse_dir) -> Sync:
    return Sync(*open_folders(spark, tables.path, warehouse_dir))


def get_added_column_values(sync: Sync, entity) -> dict:
    table = sync.warehouse.target(entity)
    paths = get_added_columns(table.version().schema)
    return {
        row["id"]: {
            path: row[name] for name, path in paths.items() if row[name] is not None
        }
        for row in to_dicts(table.read())
    }


def test_added_columns_persist_and_are_all_overwritten_on_update(sync, tables):
    tables.add_stored("wh_candidates", {"id": "9", "email": "kept"})
    initial_records = [
        record(id, updated_at=api_timestamp_at(id), pay=1.50, home={"city": "Oslo"})
        for id in (1, 2)
    ]
    tables.add_page("candidate", initial_records)
    sync.run_entities(CANDIDATE)
    tables.add_page(
        "candidate",
        [record(2, updated_at=api_timestamp_at(3), pay={"low": [1]}, home=None)],
    )
    sync.stage(CANDIDATE)
    refresh_from_staging(sync.warehouse, "FACT")

    assert get_added_column_values(sync, CANDIDATE) == {
        "1": {"attributes.pay": "1.5", "attributes.home.city": "Oslo"},
        "2": {"attributes.pay.low": "[1]"},
        "9": {},
    }
    target_df = sync.warehouse.current(CANDIDATE)
    assert to_sorted_tuples(target_df, "email", quoted("attributes.pay.low"))[1:] == [
        (None, "[1]"),
        ("kept", None),
    ]


def test_merge_evaluates_new_fields_once_per_changed_row(spark, sync, tables):
    call_count = spark.sparkContext.accumulator(0)

    @udf(ALL_FIELDS_TYPE)
    def build_new_fields(id):
        call_count.add(1)
        return [("attributes.pay", id)]

    tables.add_stored("wh_candidates", {"id": "0"})
    keys_df = spark.range(2).selectExpr("string(id) AS id", "'north' AS source")
    changes_df = keys_df.withColumn(NEW_FIELDS, build_new_fields("id"))
    prepare_entity_merge(sync.warehouse, CANDIDATE, changes_df).commit()
    assert get_added_column_values(sync, CANDIDATE) == {
        id: {"attributes.pay": id} for id in "01"
    }
    assert call_count.value == 2


@pytest.mark.parametrize(("days", "late"), [(0, "b"), (1, None)])
def test_latest_record_per_key_adds_columns_even_if_not_merged(
    sync, tables, days, late
):
    existing_rows = [
        {"id": "1"},
        {"id": "1"},
        {"id": None},
        {"id": "2", "updated_at": api_timestamp_at(1)},
    ]
    tables.add_stored("wh_candidates", *existing_rows)
    latest_record = record(1, updated_at=api_timestamp_at(3), won="a", unset=None)
    other_records = record(1, updated_at=api_timestamp_at(2), lost="c"), record(
        2, updated_at=api_timestamp_at(1), late="b"
    )
    tables.add_page("candidate", [latest_record, latest_record, *other_records])
    Sync(sync.data, sync.warehouse, look_back=timedelta(days)).run_entities(CANDIDATE)

    target = sync.warehouse.target(CANDIDATE)
    added_columns = list(get_added_columns(target.version().schema))
    assert added_columns == ["attributes.late", "attributes.won"]
    assert to_sorted_tuples(target.read(), "id", *map(quoted, added_columns)) == [
        (None, None, None),
        *[("1", None, "a")] * 2,
        ("2", late, None),
    ]


def test_paths_with_name_collisions_get_distinct_columns(sync, tables):
    colliding_fields = {
        "source": "a",
        "_key": "b",
        "id_range": "c",
        "record": {"source": "d"},
    }
    candidate = record(
        1, updated_at=api_timestamp_at(), **{"Tag": "e", "tag": "f", "${a} `b`": "g"}
    )
    tables.add_page("candidate", [candidate | colliding_fields])
    sync.run_entities(CANDIDATE)
    paths = ["source", "_key", "id_range", "record.source"]
    paths += ["attributes.Tag", "attributes.tag", "attributes.${a} `b`"]
    assert get_added_column_values(sync, CANDIDATE) == {
        "1": dict(zip(paths, "abcdefg"))
    }
    assert to_sorted_tuples(sync.warehouse.target(CANDIDATE).read(), "source") == [
        ("north",)
    ]


def test_least_frequent_fields_overflow_to_array_past_column_limit(
    spark, sync, tables, monkeypatch
):
    monkeypatch.setattr(evolution, "MAX_ADDED_COLUMNS", 1)
    records = [
        record(id, updated_at=api_timestamp_at(), size="xl", **{f"q{id}": "y"})
        for id in (1, 2)
    ]
    tables.add_page("candidate", records)
    profile_df = target_evolution(spark, tables.path, sync.warehouse.root).where(
        "sync_no = 2"
    )
    assert to_sorted_tuples(
        profile_df, "path", "filled_rows", "distinct_values", "total_length"
    ) == [
        ("attributes.q1", 1, 1, 1),
        ("attributes.q2", 1, 1, 1),
        ("attributes.size", 2, 1, 4),
    ]
    assert sync.warehouse.target(CANDIDATE).read().columns[-2:] == [
        "attributes.size",
        NEW_FIELDS,
    ]


def test_profiles_all_targets_together_with_null_filter_pushdown(spark, tables, capsys):
    tables.add_stored(
        "wh_candidates", {"id": "1"}, {"id": "1"}, {"id": "8"}, {"id": None}
    )
    id_pay_pairs = enumerate(["high", "", None], 1)
    tables.add_page(
        "candidate",
        [
            record(id, updated_at=api_timestamp_at(), pay=pay)
            for id, pay in id_pay_pairs
        ],
    )
    empty_fields = {f"q{i}": "" for i in range(evolution.MAX_ADDED_COLUMNS)}
    tables.add_page(
        "candidate",
        [record(4, updated_at=api_timestamp_at(), zone="b", **empty_fields)],
        run_no=4,
    )
    profile_df = target_evolution(spark, tables.path)

    profile_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(`attributes.pay`)]" in plan
    assert plan.count("hashpartitioning") == 2
    assert to_sorted_tuples(profile_df.drop("entity", "source")) == [
        (1, "attributes.pay", 2, 1, 8),
        (2, "attributes.pay", 2, 1, 8),
        (2, "attributes.zone", 1, 1, 1),
    ]


def test_stream_adds_columns_to_evolved_target(spark, sync, tables):
    tables.add_page(
        "job_application", [record(1, updated_at=api_timestamp_at(1), a="old")]
    )
    sync.run_entities(APPLICATION)
    tables.add_page(
        "job_application", [record(1, updated_at=api_timestamp_at(2), b="new")]
    )
    stream_sync(spark, tables.path, sync.warehouse.root)
    assert get_added_column_values(sync, APPLICATION) == {"1": {"attributes.b": "new"}}


def test_stream_resumes_after_batch_sync_evolves_target_schema(
    spark, sync, tables, warehouse_dir
):
    def land_application(id: int, day: int, **attributes) -> None:
        tables.add_page(
            "job_application",
            [record(id, updated_at=api_timestamp_at(day), **attributes)],
        )

    land_application(1, 5)
    stream_sync(spark, tables.path, warehouse_dir)
    land_application(2, 6, pay="1.50")
    sync.run_entities(APPLICATION)
    land_application(1, 4, pay="outdated")
    land_application(3, 7, pay="", note='"é🌿"\n')
    stream_sync(spark, tables.path, warehouse_dir)
    assert get_added_column_values(sync, APPLICATION) == {
        "1": {},
        "2": {"attributes.pay": "1.50"},
        "3": {"attributes.pay": "", "attributes.note": '"é🌿"\n'},
    }
