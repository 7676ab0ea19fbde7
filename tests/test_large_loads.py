"""Test the optimizations that limit per-task memory, I/O and compute as page volume grows."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hireloom.entities import (
    ALL_FIELDS,
    APPLICATION,
    CANDIDATE,
    ALL_LEAVES_COLUMN,
    NEW_FIELDS,
)
from hireloom.functions.leaves import leaf_values
from hireloom.operators import key_filter
from hireloom.operators.marks import DEFAULT_WATERMARK, build_listings
from hireloom.operators.merge import prepare_merge
from hireloom.plans.changes import scan_changes, staging_rows
from hireloom.plans.sync import Sync
from hireloom.session import changed_settings
from hireloom.sources.folder import DataFolder
from hireloom.sources.pages import read_leaves, read_records
from hireloom.storage.table import Table
from hireloom.storage.warehouse import open_folders
from tests.builders import make_list_body, record, api_timestamp_at
from tests.compare import df_from_columns, to_sorted_tuples


def test_flattening_large_batch_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    body = make_list_body(
        record(n, **{f"field_{k}": f"value {k}" for k in range(20)}) for n in range(30)
    )

    def measure_peak_bytes(page_count: int) -> int:
        batches = iter([pa.array([body] * page_count)])
        tracemalloc.start()
        try:
            assert (
                sum(len(chunk.flatten()) for chunk in leaf_values(batches))
                == 30 * page_count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(600) < 1.5 * measure_peak_bytes(100)


@pytest.mark.parametrize(
    ("read", "leaves"),
    [(read_leaves, leaf_values), (read_records, {"leaves": ALL_LEAVES_COLUMN})],
)
def test_page_readers_limit_arrow_batch_size(spark, tables, read, leaves):
    session = spark.newSession()
    read(DataFolder(session, tables.path).pages(APPLICATION), leaves)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "4m"


def test_staging_prunes_parsed_page_partitions_by_entity(
    spark, tables, monkeypatch, capsys
):
    def explain_and_stage(records, entity, run_time):
        if entity == CANDIDATE:
            records.select("id").explain("formatted")
        return staging_rows(records, entity, run_time)

    tables.add_page("candidate", [record(1, updated_at=api_timestamp_at())])
    tables.add_page("job_application", [record(2, updated_at=api_timestamp_at())])
    monkeypatch.setattr("hireloom.plans.sync.staging_rows", explain_and_stage)
    sync = Sync(*open_folders(spark, tables.path, None), all_fields=True)
    staged_df = sync.stage(CANDIDATE, APPLICATION).staged

    plan = capsys.readouterr().out
    assert (
        "InMemoryRelation" not in plan
        and "ReadSchema: struct<id:string,due:boolean>" in plan
    )
    assert any(
        "PartitionFilters" in line and "= candidate" in line
        for line in plan.splitlines()
    )
    assert to_sorted_tuples(staged_df, "entity", "id") == [
        ("candidate", "1"),
        ("job_application", "2"),
    ]


def test_scan_lists_declared_fields_only_for_entities_storing_all_fields(spark, tables):
    for entity in ("candidate", "job_application"):
        tables.add_page(
            entity, [record(1, updated_at=api_timestamp_at(), zone="b", age="a")]
        )
    data = DataFolder(spark, tables.path)
    entities = [CANDIDATE.stored_as([NEW_FIELDS]), APPLICATION.stored_as([ALL_FIELDS])]
    listings_df = build_listings(data.active_sources(), entities).withColumn(
        "read_from", lit(DEFAULT_WATERMARK)
    )
    changes_df = scan_changes(data, data.pages(*entities), entities, listings_df)
    assert {
        row.entity: [leaf.path for leaf in row[ALL_FIELDS]]
        for row in changes_df.collect()
    } == {
        "candidate": ["attributes.age", "attributes.zone"],
        "job_application": [
            "attributes.age",
            "attributes.updated-at",
            "attributes.zone",
            "id",
        ],
    }


@pytest.mark.parametrize(
    ("most", "join"), [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_full_row_upsert_uses_anti_join_on_keys(
    spark, warehouse_dir, monkeypatch, capsys, most, join
):
    def explain_and_write(df):
        df.explain("formatted")
        return Table.write(table, df)

    table = Table(spark, warehouse_dir)
    table.replace(
        df_from_columns(spark, id=["1", "1", "2", "3", None], value=[*"abcde"])
    )
    changes_df = df_from_columns(
        spark, id=["1", "2", "4", None], value=["x", None, "y", "z"]
    )
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", most)
    monkeypatch.setattr(table, "write", explain_and_write)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prepare_merge(table, changes_df, ["id"]).commit()

    plan = capsys.readouterr().out
    assert f"{join} LeftAnti" in plan and "Sort" not in plan
    assert to_sorted_tuples(table.read()) == [
        *[(None, "e"), (None, "z")],
        *[("1", "x"), ("1", "x"), ("2", None), ("3", "d"), ("4", "y")],
    ]
