"""Tests for the refresh that discovers staging views and target tables in the Spark catalog."""

import pytest

from hireloom.entities import JOB
from hireloom.plans.refresh import try_refresh_catalog, refresh_all, refresh_catalog
from hireloom.storage.catalog import Catalog, CatalogMismatchError, entity_named
from hireloom.storage.warehouse import Warehouse
from tests.builders import api_timestamp_at
from tests.compare import df_from_columns, to_sorted_tuples


@pytest.fixture
def catalog(spark, warehouse_dir):
    with Catalog(Warehouse(spark, warehouse_dir), "hr_") as hr_catalog:
        yield hr_catalog


def offers(spark, **amounts):
    ids = [name.removeprefix("id") for name in amounts]
    return df_from_columns(
        spark, id=ids, source=["north"] * len(ids), amount=list(amounts.values())
    )


def test_merges_any_table_matching_staging_naming_convention(spark, catalog):
    catalog.add_target("offers", offers(spark, id1=10, id2=20))
    offers(spark, id1=0).createOrReplaceTempView("hr_other_offers")
    offers(spark, id2=21, id3=30).write.saveAsTable("hr_staged_offers")
    try:
        (merge_result,) = refresh_catalog(catalog).values()
    finally:
        spark.sql("DROP TABLE hr_staged_offers")
    assert (merge_result.inserted, merge_result.updated) == (1, 1)
    assert to_sorted_tuples(spark.sql("SELECT amount FROM hr_target_offers")) == [
        (10,),
        (21,),
        (30,),
    ]


def test_mismatch_is_logged_and_leaves_targets_unchanged(spark, catalog):
    def assert_refresh_raises(error_type, message_pattern: str) -> None:
        with pytest.raises(error_type, match=message_pattern):
            refresh_catalog(catalog)

    assert_refresh_raises(CatalogMismatchError, "there is no staging view")
    catalog.add_view("offers", offers(spark, id1=11))
    catalog.add_target("offers", offers(spark, id1=10))
    catalog.add_view("bonuses", offers(spark, id1=1))
    catalog.add_target("raises", offers(spark, id1=1))
    assert_refresh_raises(
        CatalogMismatchError, "raises has no staging view, wh_bonuses is missing"
    )
    catalog.add_view("raises", offers(spark, id1=2))
    catalog.add_target("bonuses", offers(spark, id1=1).drop("amount"))
    assert_refresh_raises(ValueError, "no column amount")

    warehouse = catalog.warehouse
    assert to_sorted_tuples(
        warehouse.target(entity_named("offers")).read(), "amount"
    ) == [(10,)]
    assert to_sorted_tuples(warehouse.run_log.read(), "log_type") == [("ERROR",)] * 3


def test_try_refresh_reports_target_state_after_each_attempt(spark, catalog):
    catalog.add_view("offers", offers(spark, id1=11, id2=None))
    failure_report_df = try_refresh_catalog(catalog)
    catalog.add_target("offers", offers(spark, id1=10))
    assert to_sorted_tuples(try_refresh_catalog(catalog)) == [
        ("offers", "north", "merged", 1, 1, 2, 5)
    ]
    assert to_sorted_tuples(failure_report_df) == [
        ("offers", "north", "refused", 0, 0, 0, 0)
    ]


def test_staged_rows_for_unknown_entity_are_not_silently_skipped(
    spark, tables, warehouse_dir
):
    staged_rows = [
        {"id": "1", "entity": entity, "title": "new"} for entity in ("job", "offers")
    ]
    tables.add_stored("staged_rows", *staged_rows)
    warehouse = Warehouse(spark, warehouse_dir)
    tables_before = spark.catalog.listTables()
    with pytest.raises(CatalogMismatchError, match="wh_offers"):
        refresh_all(spark, tables.path, warehouse_dir)
    assert not warehouse.target(JOB).exists()

    export_df = df_from_columns(
        spark, id=["1"], source=["north"], title=["old"], note=["kept"]
    )
    export_df.write.parquet(f"{tables.path}/wh_offers.parquet")
    counts_df = refresh_all(spark, tables.path, warehouse_dir).where(
        "inserted + updated > 0"
    )
    assert to_sorted_tuples(counts_df, "entity", "updated") == [
        ("job", 0),
        ("offers", 1),
        ("total", 1),
    ]
    target_df = warehouse.target(entity_named("offers")).read()
    assert to_sorted_tuples(target_df, "title", "note") == [("new", "kept")]
    assert spark.catalog.listTables() == tables_before


def test_rejects_entity_name_with_path_traversal():
    with pytest.raises(ValueError, match="not a name"):
        entity_named("/../jobs")
