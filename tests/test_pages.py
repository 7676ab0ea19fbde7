import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hireloom.entities import attributes, related_id_fields
from hireloom.plans.loads import sync_candidates
from hireloom.plans.records import (
    link_fetch,
    page_limit,
    relationship_keys,
    tolerant_scan,
)
from hireloom.plans.staging import stage_applications
from hireloom.reports.applications import falsy_to_blank
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import get_latest_link_records
from hireloom.sources.pages import parse_replies, read_records
from hireloom.storage.warehouse import Warehouse
from hireloom.streaming.upserts import stream_sync
from tests.builders import (
    at,
    make_list_body,
    record,
    make_relationship,
    api_timestamp_at,
)
from tests.compare import df_from_columns, to_sorted_tuples

# Synthetic response bodies, most of them intentionally invalid.
REJECT_REASON_BY_BODY = {
    '{"data":[]}': None,
    ' {"meta":"odd","data":{"id":"1"}}\n': None,
    '{"data":[{"id":"1","attributes":[]}],"errors":{"a":1}}': None,
    '{"data":[{"id":"1"},7]}': None,
    None: "empty",
    "": "empty",
    " ": "malformed",
    "null": "malformed",
    '[{"data":[]}]': "malformed",
    "<html></html>": "malformed",
    '{"data":[{"id":"1"},{"id":"2"}],"meta":{"page-': "malformed",
    '{"data":[{"id":"1"}]': "malformed",
    '{"data":[]} trailing': "malformed",
    '{"data":[]}}': "malformed",
    '{"data":[]}{"data":[]}': "malformed",
    '{"data":[]},"more":1': "malformed",
    '{"data":[]},{"data":[]}': "malformed",
    '{"data":[{"id":"1"}x]}': "malformed",
    '{"data":[{"id":"\\x"}]}': "malformed",
    '{"data":[],}': "malformed",
    '{"data":[],"n":NaN}': "malformed",
    "{'data':[]}": "malformed",
    "{}": "no_data",
    '{"data":null}': "no_data",
    '{"data":"[]"}': "no_data",
    '{"data":""}': "no_data",
    '{"data":3,"included":[{"id":"1"}]}': "no_data",
    '{"Data":[]}': "no_data",
}


@pytest.mark.parametrize("expect_lists", [True, False])
def test_only_well_formed_objects_with_data_are_valid(spark, expect_lists):
    responses_df = df_from_columns(spark, body=list(REJECT_REASON_BY_BODY))
    parsed_df = parse_replies(
        responses_df, attributes("name"), expect_lists=expect_lists
    )
    assert dict(to_sorted_tuples(parsed_df, "body", "reason")) == REJECT_REASON_BY_BODY
    assert parsed_df.where("reason IS NOT NULL AND records IS NOT NULL").isEmpty()


def reference_reject_reason(body: str) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    return None if isinstance(document.get("data"), list | dict) else "no_data"


@pytest.mark.parametrize("expect_lists", [True, False])
def test_reject_reasons_match_python_json_for_single_character_edits(
    spark, expect_lists
):
    # Generate every variant of a synthetic page with one character deleted, replaced or inserted.
    first = record(
        1,
        {"job": make_relationship("u", 2)},
        name='a"é',
        tags=[1.5, None],
        other={"k": True},
    )
    bodies = set()
    for data in ([first, record(2)], first):
        valid_body = json.dumps(
            {"data": data, "meta": {"page-count": 1}}, separators=",:"
        )
        for pos in range(len(valid_body) + 1):
            for char in ["", *'{}[]",:\\x0\n']:
                bodies |= {
                    valid_body[:pos] + char + valid_body[pos + skip :]
                    for skip in (0, 1)
                }

    fields = attributes("name", "tags") | related_id_fields("job")
    parsed_df = parse_replies(
        df_from_columns(spark, body=sorted(bodies)), fields, expect_lists=expect_lists
    )
    actual = to_sorted_tuples(parsed_df, "body", "reason")
    assert [
        (body, reason)
        for body, reason in actual
        if reason != reference_reject_reason(body)
    ] == []


def test_field_type_mismatch_does_not_affect_other_fields_or_records(spark):
    records = [
        {
            "id": "1",
            "attributes": "text",
            "relationships": {"job": {"data": {"id": 7}}},
        },
        {
            "id": "2",
            "relationships": {"job": {"data": [{"id": "8"}]}},
            "attributes": {"tags": 0},
        },
        {
            "id": 3,
            "attributes": {"tags": ["🌿", 'é"']},
            "relationships": {"job": False},
        },
    ]
    pages_df = df_from_columns(spark, body=[json.dumps({"data": records}, indent=2)])
    records_df = read_records(pages_df, attributes("tags") | related_id_fields("job"))
    assert to_sorted_tuples(records_df, "position", "id", "tags", "job_id") == [
        (1, "1", None, "7"),
        (2, "2", "0", None),
        (3, "3", '["🌿","é\\""]', None),
    ]


def test_column_named_by_json_path_preserves_number_formatting(spark):
    literals = ["12345678.50", "-0.0", "1e3", "7", r'"say \"pay\": 1.50"']
    bodies = [
        f'{{"data": {{"id": "1", "attributes": {{"pay" : {value}}}}}}}'
        for value in literals
    ]
    # Add bodies with intentionally malformed numbers.
    bodies += [
        bodies[2].replace("1e3", malformed) for malformed in ("01.5", "1.", "1e")
    ]
    records_df = read_records(
        df_from_columns(spark, body=bodies), {"attributes.pay": "attributes.pay"}
    )
    values = [value for (value,) in to_sorted_tuples(records_df, "`attributes.pay`")]
    assert values == sorted([*literals[:4], 'say "pay": 1.50'])


# Raw JSON values mapped to the expected strings after parsing.
EXPECTED_TEXT_BY_JSON = {
    **{
        literal: literal
        for literal in ("1.50", "1e3", "33612345678.0", '["🌿"]', "-0", "1e999", "0")
    },
    r'{"b": [-0, 2.50, true], "a": "\ud83c\udf3f 1.50"}': '{"b":[-0,2.50,true],"a":"🌿 1.50"}',
    r'["\\uD83C", "\"\\", 0.10]': r'["\\uD83C","\"\\",0.10]',
    r'"[\"\\uD83C\\uDF3F\", 1.50]"': r'["\uD83C\uDF3F", 1.50]',
}


@pytest.mark.parametrize("shape", ["[{}]", "{}", "[7, {}, null]"])
def test_fields_preserve_raw_json_values(spark, shape):
    records = [
        '{"id":"%d","attributes":{"phone":%s}}' % pair
        for pair in enumerate(EXPECTED_TEXT_BY_JSON)
    ]
    pages_df = df_from_columns(
        spark,
        body=['{"data":%s}' % shape.format(record_json) for record_json in records],
    )
    records_df = read_records(pages_df, attributes("phone")).where("id IS NOT NULL")
    assert to_sorted_tuples(records_df.selectExpr("int(id)", "phone")) == list(
        enumerate(EXPECTED_TEXT_BY_JSON.values())
    )


def assert_strings_preserved_with_float(spark, texts: list[str]) -> None:
    records = [
        record(n, name=text, tags=[text, 1.5], pay=2.5) for n, text in enumerate(texts)
    ]
    bodies = [
        json.dumps({"data": r}, ensure_ascii=escape)
        for r in records
        for escape in (0, 1)
    ]
    records_df = read_records(
        df_from_columns(spark, body=bodies), attributes("name", "tags", "pay")
    ).distinct()
    assert to_sorted_tuples(
        records_df.selectExpr("int(id)", "name", "tags", "pay")
    ) == [
        (n, text, f"[{json.dumps(text, ensure_ascii=False)},1.5]", "2.5")
        for n, text in enumerate(texts)
    ]


def test_unicode_round_trips_in_records_with_floats(spark):
    characters = "".join(map(chr, [*range(0x20, 0xD800), *range(0xE000, 0x110000)]))
    texts = [
        characters[start : start + 5000] for start in range(0, len(characters), 5000)
    ]
    assert_strings_preserved_with_float(spark, texts)


_ESCAPE_EDGE_CASES = st.sampled_from(
    [*'\ufdd0\ufdd1nbl"\\\n🌿', "\ufdd0n", "ufdd0", "\\u005c", "1.50", "$1"]
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_ESCAPE_EDGE_CASES, min_size=1).map("".join), min_size=80, max_size=80
    )
)
def test_parser_sentinel_characters_round_trip(spark, texts):
    assert_strings_preserved_with_float(
        spark, ["a\ufdd1b\ufdd0", "\ufdd0n1.50\ufdd0n", *texts]
    )


@pytest.mark.parametrize(
    "job, column",
    [
        (falsy_to_blank, "referring_site"),
        (stage_applications, "referring_site"),
        (stream_sync, "referring_site"),
        (sync_candidates, "phone"),
    ],
)
def test_jobs_preserve_raw_json_values(spark, tables, job, column):
    literals = ["1.50", "1e3", '["🌿"]', "33612345678.0", "0.0"]
    for id, value in enumerate(literals):
        body = make_list_body(
            [
                record(
                    id,
                    updated_at=api_timestamp_at(),
                    referring_site="VALUE",
                    phone="VALUE",
                )
            ]
        )
        for entity in ("job_application", "candidate"):
            tables.add_page(entity, body.replace('"VALUE"', value))
    expected = [*literals[:-1], "" if job is falsy_to_blank else "0.0"]
    assert [
        value for _, value in to_sorted_tuples(job(spark, tables.path), "id", column)
    ] == expected


def test_tolerant_scan_stores_records_and_rejects_idempotently(
    spark, tables, warehouse_dir
):
    # The first page is intentionally truncated.
    tables.add_page("job", '{"data":[{"id":"1"}', scan_id=1)
    tables.add_page("job", [record(1, title="Clerk")], scan_id=1)
    tables.add_page("users", None, scan_id=1)

    tolerant_scan(spark, tables.path, warehouse_dir)
    rejects_df = tolerant_scan(spark, tables.path, warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    assert to_sorted_tuples(rejects_df, "reason", "recovered") == [
        ("empty", False),
        ("malformed", True),
    ]
    assert to_sorted_tuples(warehouse.rejects.read(), "body") == [
        (None,),
        ('{"data":[{"id":"1"}',),
    ]
    assert to_sorted_tuples(warehouse.table("records").read(), "id", "attributes") == [
        ("1", '{"title":"Clerk"}')
    ]


def test_rejected_pages_count_toward_page_limit(spark, tables):
    for page in range(1, 13):
        body = {3: "", 5: "{}"}.get(page, make_list_body([record(page)], 12))
        tables.add_page("job_application", body, scan_id=1, page=page)
    tables.add_page("job_application", [record(20)], scan_id=1, page=2)
    ids = [
        id for _, id in to_sorted_tuples(page_limit(spark, tables.path), "page", "id")
    ]
    assert ids == ["1", "20", "4", "6", "7", "8", "9"]


def test_latest_link_records_ignore_later_failed_requests(spark, tables):
    tables.add_reply("a", record(2))
    tables.add_reply("a", record(1), fetched_at=at(1))
    tables.add_reply("a", None)
    tables.add_reply("a", record(3), status=500)
    tables.add_reply("a", record(4), source="south")
    latest_df = get_latest_link_records(
        DataFolder(spark, tables.path).landed("link_responses"), {}
    )
    assert to_sorted_tuples(latest_df, "source", "id") == [
        ("north", "2"),
        ("south", "4"),
    ]


def test_recorded_attempts_stop_at_first_terminal_response(
    spark, tables, warehouse_dir
):
    statuses_by_url = {
        "a": [429, None, 200, 404],
        "b": [401, 200],
        "c": [503] * 5 + [200],
        "d": [599],
    }
    for url, statuses in statuses_by_url.items():
        for status in statuses:
            tables.add_reply(url, None, status=status)
    link_fetch(spark, tables.path, warehouse_dir)
    outcomes_df = Warehouse(spark, warehouse_dir).table("link_outcomes").read()
    assert to_sorted_tuples(outcomes_df, "url", "outcome", "attempts", "status") == [
        ("a", "ok", 3, 200),
        ("b", "refused", 1, 401),
        ("c", "gave_up", 5, 503),
        ("d", "gave_up", 1, 599),
    ]
