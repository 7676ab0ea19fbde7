"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from hireloom.audits.freshness import missed_updates, vanished_dimensions
from hireloom.models.identity import candidate_identity_clusters
from hireloom.reports.applications import application_history, falsy_to_blank
from hireloom.reports.recruiting import (
    recruiter_backlog,
    stage_transitions,
    time_to_hire,
)
from hireloom.reports.sourcing import frequent_referring_sites
from tests.builders import (
    at,
    make_list_body,
    record,
    make_relationship,
    api_timestamp_at,
)
from tests.compare import to_sorted_tuples


def test_only_falsy_json_values_become_blank(spark, tables):
    truthy_strings = ["0", "false", " ", "[]", "0.0"]
    values = [*truthy_strings, True, [0], None, False, 0, -0.0, "", [], {}]
    tables.add_page(
        "job_application", [record(1, referring_site=value) for value in values]
    )
    actual = to_sorted_tuples(
        falsy_to_blank(spark, tables.path), "position", "referring_site", "created_at"
    )
    assert [row[1:] for row in actual] == [
        (text, "") for text in [*truthy_strings, "true", "[0]", *[""] * 7]
    ]


def test_history_orders_late_arriving_versions_by_update_time(spark, tables):
    for day, stage in [(1, 7), (4, 7), (5, None), (6, None), (3, 9), (3, 8), (2, 7)]:
        version = record(
            1, {"stage": make_relationship(id=stage)}, updated_at=api_timestamp_at(day)
        )
        tables.add_page("job_application", [version])
    history_df = application_history(spark, tables.path)
    assert to_sorted_tuples(history_df, "valid_from", "valid_to", "stage_id") == [
        (at(1), at(3), "7"),
        (at(3), at(4), "8"),
        (at(4), at(5), "7"),
        (at(5), None, None),
    ]


def test_stage_transitions_order_by_numeric_id_and_ignore_negative_durations(
    spark, tables
):
    stage_changes = [
        (9, "inbox", 1),
        (10, "offer", 2.5),
        (11, "inbox", 0),
        (100, "offer", 0.5),
    ]
    activities = [
        record(
            id,
            code="stage",
            job_id="1",
            stage_type=stage,
            created_at=api_timestamp_at(day),
        )
        for id, stage, day in stage_changes
    ]
    tables.add_page("activities", activities)
    assert to_sorted_tuples(stage_transitions(spark, tables.path).drop("source")) == [
        ("inbox", "offer", 2, 2, 1.0),
        ("offer", "inbox", 1, 0, None),
    ]


def test_median_time_to_hire_handles_odd_and_even_counts(spark, tables):
    for source, durations in {
        "north": [1, 1, 10],
        "unlisted": [0, 2, 3, 11, -1],
    }.items():
        tables.add_stored(
            "wh_stages", {"id": "1", "source": source, "stage_type": "hired"}
        )
        hire = {
            "source": source,
            "stage_id": "1",
            "changed_stage_at": api_timestamp_at(0, offset_hours=-8),
        }
        hires = [
            hire | {"id": str(n), "created_at": api_timestamp_at(-d)}
            for n, d in enumerate(durations)
        ]
        tables.add_stored("wh_applications", *hires)
    assert to_sorted_tuples(time_to_hire(spark, tables.path)) == [
        (None, date(2024, 10, 1), 4, 4.0, 2.5),
        ("North", date(2024, 10, 1), 3, 4.0, 1.0),
    ]


def test_application_is_overdue_only_after_more_than_thirty_days(spark, tables):
    tables.add_stored(
        "wh_jobs", {"id": "1", "human_status": "published", "user_id": "nan"}
    )
    timestamps = [api_timestamp_at(), api_timestamp_at(milliseconds=-1), None]
    rows = [
        {"id": str(n), "job_id": "1", "created_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    tables.add_stored("wh_applications", *rows)
    assert to_sorted_tuples(recruiter_backlog(spark, tables.path, as_of=at(30))) == [
        ("north", None, None, 3, 1, 1, at() - timedelta(milliseconds=1))
    ]


def test_referring_site_frequency_threshold_is_inclusive(spark, tables):
    sites = ["big"] * 197 + ["Edge ", "edge", "rare", "nan", None]
    rows = [{"id": str(n), "referring_site": site} for n, site in enumerate(sites)]
    tables.add_stored("wh_applications", *rows)
    assert to_sorted_tuples(frequent_referring_sites(spark, tables.path)) == [
        ("big", 197),
        ("edge", 2),
    ]


def test_identity_clusters_are_transitive_and_never_match_email_to_phone(spark, tables):
    # Synthetic contact data.
    people = [
        ("south", "1", " A@x.example", None),
        ("north", "9", "a@x.example", "+1 (2)"),
        ("north", "10", "b@x.example", "12"),
        ("south", "2", "nan", "1-2"),
        ("south", "3", "12", "n/a"),
        ("south", "4", "nan", "n/a"),
    ]
    rows = [dict(zip(("source", "id", "email", "phone"), person)) for person in people]
    tables.add_stored("wh_candidates", *rows)
    assert to_sorted_tuples(candidate_identity_clusters(spark, tables.path)) == [
        *((*person[:2], "north", "10", 4) for person in sorted(people[:4])),
        ("south", "3", "south", "3", 1),
        ("south", "4", "south", "4", 1),
    ]


def test_backdated_records_are_reported_as_missed_unless_stored(spark, tables):
    updated_at_by_id = {
        "1": api_timestamp_at(9),
        "2": api_timestamp_at(1),
        "3": api_timestamp_at(5),
        "4": "nan",
    }
    tables.add_stored(
        "wh_candidates",
        *({"id": id, "updated_at": ts} for id, ts in updated_at_by_id.items())
    )
    for source in ("north", "south"):
        records = [record(id, updated_at=api_timestamp_at(5)) for id in "12345"]
        tables.add_page("candidate", records, source=source)
    assert to_sorted_tuples(
        missed_updates(spark, tables.path), "source", "id", "problem"
    ) == [
        ("north", "2", "stale"),
        ("north", "4", "stale"),
        ("north", "5", "absent"),
    ]


def test_vanished_dimensions_ignores_incomplete_scans(spark, tables):
    tables.add_stored("wh_dimensions", *({"id": id, "entity": "roles"} for id in "123"))
    tables.add_page("roles", [record(1), record(2)], run_no=1)
    tables.add_page("roles", [record(1)], run_no=2)
    tables.add_page("roles", make_list_body([], page_count=2), run_no=3)
    missing_df = vanished_dimensions(spark, tables.path)
    assert to_sorted_tuples(missing_df, "id", "last_seen_run") == [
        ("2", 1),
        ("3", None),
    ]
