import json

import pytest
from pyspark.sql.functions import inline

from hireloom.entities import ALL_FIELDS, APPLICATION, JOB
from hireloom.operators.conform import map_columns_by_sorted_position
from hireloom.plans import loads, staging
from hireloom.plans.refresh import refresh_from_staging
from hireloom.storage.warehouse import Warehouse, open_warehouse
from tests.builders import at, record, make_relationship, api_timestamp_at
from tests.compare import assert_same_rows, df_from_columns, to_sorted_tuples


def test_staging_captures_any_number_of_unknown_fields(spark, tables, warehouse_dir):
    relationships = {"reject-reason": make_relationship(id=4)}
    extra_fields = {f"f{n}": n for n in range(1005)}
    custom = {"travel": {"share": 0.25}, "none": {}, "A": 1, "a": 2}
    wide_record = record(
        1, relationships, updated_at=api_timestamp_at(), custom=custom, **extra_fields
    )
    tables.add_page(
        "job_application",
        [wide_record, wide_record, record(2, updated_at=api_timestamp_at())],
    )
    tables.add_page(
        "job_application", [record(3, updated_at="nan", unseen=1)], source="south"
    )
    result_df = staging.stage_applications(spark, tables.path, warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = warehouse.staging.read()
    assert dict(
        to_sorted_tuples(staged_df.where("id = '1'").select(inline(ALL_FIELDS)))
    ) == {
        "id": "1",
        "attributes.updated-at": api_timestamp_at(),
        "attributes.custom.travel.share": "0.25",
        "attributes.custom.A": "1",
        "attributes.custom.a": "2",
        **{f"attributes.{name}": str(n) for name, n in extra_fields.items()},
        "relationships.reject-reason.links.related": None,
        "relationships.reject-reason.data.id": "4",
        "relationships.reject-reason.data.type": "",
    }
    assert to_sorted_tuples(staged_df, "id") == [("1",), ("2",)]
    assert all("/source=north/" in file for file in staged_df.inputFiles())
    assert to_sorted_tuples(result_df, "reject_reason_id", "reject_reason_type") == [
        (None, ""),
        ("4", ""),
    ]
    assert not warehouse.target(APPLICATION).exists()


def test_staging_then_refresh_matches_sync(spark, messy_dir, warehouse_dir):
    staging.stage_applications(spark, messy_dir, warehouse_dir)
    warehouse = open_warehouse(spark, messy_dir, warehouse_dir)
    for _ in range(2):
        refresh_from_staging(warehouse, "FACT")
    synced_df = loads.sync_applications(spark, messy_dir)
    assert_same_rows(warehouse.target(APPLICATION).read(), synced_df)


def test_later_load_overwrites_staged_activities_and_appends_other_entities(
    spark, tables
):
    staged_activity = {"id": "5", "entity": "activities"}
    newer_candidate = {
        "id": "1",
        "entity": "candidate",
        "updated_at": api_timestamp_at(9),
    }
    tables.add_stored(
        "staged_rows",
        staged_activity,
        staged_activity | {"source": "south"},
        newer_candidate,
    )
    tables.add_stored("wh_candidates", {"id": "1"}, {"id": "1"})
    tables.add_page(
        "candidate",
        [
            record(
                1, {"activities": make_relationship("a")}, updated_at=api_timestamp_at()
            )
        ],
    )
    tables.add_page("activities", [record(6, code="stage")], url="a")
    assert to_sorted_tuples(staging.stage_then_refresh(spark, tables.path)) == [
        ("activities", "north", "6", "insert", 1, None),
        ("activities", "south", "5", "insert", 1, None),
        ("candidate", "north", "1", "update", 2, at(9)),
    ]


def test_defaulted_paths_handle_null_missing_and_object_values(spark, tables):
    expected = {
        "null": None,
        None: "",
        '{"id":"1"}': "",
        "1.50": "1.50",
        '["🌿"]': '["🌿"]',
    }
    cases = [(path, literal) for path in JOB.defaulted for literal in expected]
    for page_id, (path, literal) in enumerate(cases):
        *parents, name = path.split(".")
        fields = {name: "VALUE"} if literal else {}
        for parent in reversed(parents):
            fields = {parent: fields}
        body = json.dumps({"data": [{"id": "1", **fields}]}).replace(
            '"VALUE"', literal or ""
        )
        tables.add_page("job", body, page_id=page_id)
    defaulted_df = staging.default_columns(spark, tables.path)
    values = {
        (n, path): value
        for n, path, value in to_sorted_tuples(defaulted_df, "page_id", "path", "value")
    }
    assert [values[n, path] for n, (path, _) in enumerate(cases)] == [
        expected[raw] for _, raw in cases
    ]


def test_defaults_depend_on_the_whole_batch(spark, tables):
    rejected = record(1, {"reject-reason": make_relationship(id=4)})
    tables.add_page("job_application", [record(1)], page_id=1, scan_id=1)
    tables.add_page("job_application", [record(2)], page_id=2, scan_id=2)
    tables.add_page("job_application", [rejected], page_id=3, scan_id=2, page=2)
    actual = to_sorted_tuples(
        staging.default_columns(spark, tables.path), "page_id", "path", "value"
    )
    assert [value for *_, value in actual] == ["", None, None, "", "4", ""]


def test_staging_reset_removes_rows_and_preserves_columns(spark, tables, warehouse_dir):
    tables.add_stored("staged_rows", *[{"id": "1", "entity": "job"}] * 2)
    summary_df = staging.staging_reset(spark, tables.path, warehouse_dir)
    assert to_sorted_tuples(summary_df) == [("job", "north", 2, 0)]
    table = Warehouse(spark, warehouse_dir).staging
    assert (
        table.read().columns
        == spark.read.parquet(f"{tables.path}/staged_rows.parquet").columns
    )
    assert staging.staging_reset(spark, tables.path, warehouse_dir).isEmpty()


def test_per_source_staging_drops_all_null_columns(spark, warehouse_dir):
    df = df_from_columns(
        spark, source=list("aabc"), x=["", None, None, None], y=[None, None, "1", "2"]
    )
    assert_same_rows(
        staging.write_staging_per_source(df, Warehouse(spark, warehouse_dir), JOB), df
    )
    warehouse = Warehouse(spark, warehouse_dir)
    staged_dfs = [warehouse.staging_of(JOB, source).read() for source in "abc"]
    assert [
        (staged_df.columns, to_sorted_tuples(staged_df)) for staged_df in staged_dfs
    ] == [
        (["source", "x"], [("a", None), ("a", "")]),
        (["source", "y"], [("b", "1")]),
        (["source", "y"], [("c", "2")]),
    ]
    warehouse.reset_staging()
    assert all(warehouse.staging_of(JOB, source).read().isEmpty() for source in "abc")


def test_mapping_by_sorted_position_requires_equal_column_counts():
    assert map_columns_by_sorted_position(["id", "a"], ["b", "id"]) == {
        "b": "a",
        "id": "id",
    }
    with pytest.raises(ValueError, match="2 view columns with 3"):
        map_columns_by_sorted_position(["id", "a"], ["a", "b", "id"])
