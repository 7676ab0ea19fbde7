from hireloom.entities import ACTIVITY, APPLICATION, CANDIDATE
from hireloom.plans.retention import candidate_retention
from hireloom.plans.sync import Sync
from hireloom.storage.warehouse import Warehouse, open_folders
from tests.builders import at, record, make_relationship, api_timestamp_at
from tests.compare import to_dicts, to_sorted_tuples

SOUTH_SOURCE = {"source": "south"}


def test_retention_purges_only_candidates_inactive_since_cutoff(
    spark, tables, warehouse_dir
):
    expired = {"created_at": api_timestamp_at(-1)}
    at_cutoff = {"updated_at": api_timestamp_at(0, offset_hours=-5)}
    candidates = [{"id": id} | expired for id in "112"]
    tables.add_stored(
        "wh_candidates",
        *candidates,
        {"id": "3"},
        {"id": "1"} | at_cutoff | SOUTH_SOURCE,
    )
    child_rows = [{"id": id, "candidate_id": id} | expired for id in "124"]
    tables.add_stored(
        "wh_applications", child_rows[0], child_rows[1] | at_cutoff, child_rows[2]
    )
    tables.add_stored("wh_activities", *child_rows)

    def run_retention() -> list[tuple]:
        return to_sorted_tuples(
            candidate_retention(spark, tables.path, warehouse_dir, at(0))
        )

    assert [run_retention(), run_retention()] == [[("north", "1", at(-1), 2, 1, 1)], []]
    read = Warehouse(spark, warehouse_dir).read
    retained_keys = [("north", "2"), ("north", "3"), ("south", "1")]
    assert to_sorted_tuples(read(CANDIDATE.target), "source", "id") == retained_keys
    assert to_sorted_tuples(read(ACTIVITY.target), "id") == [("2",), ("4",)]
    assert to_sorted_tuples(read(APPLICATION.target), "candidate_id") == [
        (None,),
        ("2",),
        ("4",),
    ]


def test_retention_removes_candidate_data_from_all_target_and_staging_columns(
    spark, tables, warehouse_dir
):
    # Synthetic candidate data.
    for id, day, name in [(7001, -1, "erased"), (7002, 1, "stays")]:
        timestamps = {"updated_at": api_timestamp_at(day)}
        relationships = {"activities": make_relationship(f"{name}/history")}
        tables.add_page(
            "candidate",
            [record(id, relationships, email=f"{name}@example.com", **timestamps)],
        )
        tables.add_page(
            "activities", [record(id, code="stage", note=name)], url=f"{name}/history"
        )
        application = record(
            day + 2,
            {"candidate": make_relationship(f"{name}/self", id)},
            pay=5,
            **timestamps,
        )
        tables.add_page("job_application", [application])
    data, warehouse = open_folders(spark, tables.path, warehouse_dir)
    Sync(data, warehouse, all_fields=True).run_entities(
        APPLICATION, CANDIDATE, ACTIVITY
    )

    purged_df = candidate_retention(spark, tables.path, warehouse_dir, at(0))
    assert to_sorted_tuples(purged_df, "id") == [("7001",)]
    for table in (
        warehouse.staging,
        *map(warehouse.target, (APPLICATION, CANDIDATE, ACTIVITY)),
    ):
        contents = str(to_dicts(table.read().drop("fetch_order")))
        assert "erased" not in contents and "7001" not in contents
        assert "stays" in contents and "7002" in contents
    assert (
        to_sorted_tuples(warehouse.target(APPLICATION).read(), "`attributes.pay`")
        == [("5",)] * 2
    )
