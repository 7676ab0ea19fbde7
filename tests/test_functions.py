import json
import unicodedata
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from hireloom.functions.json_values import parse_string_array
from hireloom.functions.leaves import extract_leaf_types, leaf_values
from hireloom.functions.text import (
    clean_name,
    normalize_text,
    full_name,
    number,
    present,
    title_case,
)
from hireloom.functions.times import (
    format_api_timestamp,
    format_audit_timestamp,
    format_audit_datetime,
    parse_timestamp,
    millis_between,
    period_start,
    utc_date,
)
from tests.compare import to_dicts, df_from_columns, to_sorted_tuples


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate(spark, expression, values) -> dict:
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = df_from_columns(spark, value=list(values)).select(
        "value", expression.alias("result")
    )
    return {row["value"]: row["result"] for row in to_dicts(df)}


def test_parse_timestamp_accepts_only_valid_timestamps_in_exact_format(spark):
    expected = {
        "2024-10-27T02:30:00.000+02:00": utc(2024, 10, 27, 0, 30),
        "2024-10-27T02:10:00.001-09:30": utc(2024, 10, 27, 11, 40, 0, 1000),
        "2024-02-29T23:59:59.999Z": utc(2024, 2, 29, 23, 59, 59, 999000),
        "2023-02-29T00:00:00.000Z": None,
        "0000-00-00T00:00:00.000+00:00": None,
        "2024-10-27T24:00:00.000Z": None,
        "2024-10-27T02:30:60.000Z": None,
        "2024-10-27T02:30:00Z": None,
        "2024-10-27T02:30:00.000": None,
        "2024-10-27T02:30:00.000Z\n": None,
        " 2024-10-27T02:30:00.000Z": None,
        "nan": None,
        None: None,
    }
    assert evaluate(spark, parse_timestamp("value"), expected) == expected


def test_audit_timestamps_observe_dst_and_truncate_to_milliseconds(spark):
    expected = {
        utc(2024, 7, 1, 10, 0, 0, 123999): "2024-07-01 12:00:00.123",
        utc(2024, 10, 27, 0, 30): "2024-10-27 02:30:00.000",
        utc(2024, 10, 27, 1, 30): "2024-10-27 02:30:00.000",
        utc(2024, 3, 10, 1, 30): "2024-03-10 02:30:00.000",
    }
    assert evaluate(
        spark, format_audit_timestamp("value"), [*expected, None]
    ) == expected | {None: None}
    assert {
        timestamp: format_audit_datetime(timestamp) for timestamp in expected
    } == expected
    with pytest.raises(ValueError, match="no time zone"):
        format_audit_datetime(datetime(2024, 1, 1))


def test_datetime_functions_use_utc(spark):
    early_in_quarter = utc(2024, 7, 1, 0, 10)
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 999999)
    parts = struct(
        utc_date("value").alias("day"),
        utc_date("value", "quarter").alias("quarter"),
        period_start("value", timedelta(hours=1)).alias("hour"),
        format_api_timestamp("value").alias("text"),
        millis_between(lit(utc(1970, 1, 1)), "value").alias("millis"),
    )
    rows = evaluate(spark, parts, [early_in_quarter, pre_epoch])
    actual = {timestamp: tuple(row.values()) for timestamp, row in rows.items()}
    assert actual[early_in_quarter][:3] == (
        date(2024, 7, 1),
        date(2024, 7, 1),
        utc(2024, 7, 1),
    )
    assert actual[pre_epoch][:3] == (
        date(1969, 12, 31),
        date(1969, 10, 1),
        utc(1969, 12, 31, 23),
    )
    assert actual[pre_epoch][3:] == ("1969-12-31T23:59:59.999+00:00", -1)


def test_null_sentinels_require_exact_match(spark):
    valid_values = ["none", "NaN", " ", "0"]
    actual = evaluate(spark, present("value"), [*valid_values, "", "None", "nan", None])
    assert [value for value in actual.values() if value is not None] == valid_values
    assert evaluate(spark, normalize_text("value"), [" É\t ", "None"]) == {
        " É\t ": "é\t",
        "None": None,
    }


def test_number_parses_only_ascii_digits_within_bigint_range(spark):
    expected = {"007": 7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [str(2**63), "-1", "+1", " 1", "1\n", "3.0", "١", "", None]
    )
    assert evaluate(spark, number("value"), expected) == expected


def test_display_names(spark):
    cases = [
        ("", "", ""),
        ("ana", None, ""),
        ("ana ", "lu", "Ana Lu"),
        ("ana  ", "lu", "Ana  Lu"),
        ("jean-luc", "o'neil", "Jean-Luc O'Neil"),
        ("é-LI", "d'ov3n\t", "É-Li D'Ov3N\t"),
        (None, " mcDONALD", " Mcdonald"),
    ]
    first, last, _ = zip(*cases)
    name = clean_name(full_name(col("first"), col("last")))
    assert set(
        to_sorted_tuples(
            df_from_columns(spark, first=first, last=last).withColumn("name", name)
        )
    ) == set(cases)


def test_title_case_matches_python_for_unicode_3_2_letters(spark):
    legacy_ucd = unicodedata.ucd_3_2_0
    chars = [
        chr(code_point)
        for code_point in range(0x20, 0x10500)
        if legacy_ucd.category(chr(code_point))[0] != "C"
    ]
    cased_chars = [char for char in chars if char.swapcase() != char or char.istitle()]
    words = [f"{char}{char}a {char}A" for char in [*cased_chars, *chars[:400]]]
    words += ["ΟΔΟΣ ΟΔΟΣ", "ßß", "ǆǆ", "ﬁn", "ée", "a🌿b"]
    actual = evaluate(spark, title_case(col("value")), words)
    mismatches = [title for word, title in actual.items() if title != word.title()]
    # Spark may use a newer Unicode version, with uppercase letters that are unassigned in Python's.
    assert all(
        "Cn" in map(unicodedata.category, title) for title in mismatches
    ), mismatches


def test_parse_string_array_requires_entire_value_to_be_json_array(spark):
    expected = {"[]": [], ' ["a", "a",null] ': ["a", "a", None], '["\\u00e9"]': ["é"]}
    expected |= dict.fromkeys(
        ['["a"] x', '["a"],["b"]', '["a"]]', "['a']", '"a"', "{}", "", None]
    )
    assert evaluate(spark, parse_string_array("value"), expected) == expected


def test_flattening_preserves_number_and_array_literals(spark):
    body = r"""{"data": {"a": {"b": 1.50, "c": {"d": 12345678.9e0}, "e": {}, "f": null},
                "l": [ {"z": -0, "a": "é🌿\n"} ], "s": "{\"k\": 1}", "t": true,
                "half": "\ud83c"}}"""
    (values,) = evaluate(spark, leaf_values(col("value")), [body])[body]
    (types,) = evaluate(spark, extract_leaf_types(col("value")), [body])[body]
    assert {path: (value, dict(types)[path]) for path, value in values} == {
        "a.b": ("1.50", "number"),
        "a.c.d": ("12345678.9e0", "number"),
        "a.f": (None, "null"),
        "l": ('[{"z":-0,"a":"é🌿\\n"}]', "list"),
        "s": ('{"k": 1}', "string"),
        "t": ("true", "boolean"),
        "half": ("?", "string"),
    }


def extract_json_leaves(spark, body: str) -> list[dict]:
    """Return a ``{path: (value, type)}`` mapping for each record in a response body."""
    values_and_types = array(
        leaf_values(col("value")), extract_leaf_types(col("value"))
    )
    values, types = evaluate(spark, values_and_types, [body])[body]
    return [
        {path: (value, dict(record_types)[path]) for path, value in record_values}
        for record_values, record_types in zip(values, types, strict=True)
    ]


def test_flattening_preserves_strings_resembling_json_or_type_markers(spark):
    texts = [
        '{"a": 1}',
        "{}",
        "[1.50]",
        "true",
        "false",
        "null",
        "-0",
        "12",
        'a"{',
        'a:"1',
        "",
    ]
    texts += ["\\", "\\uD83C", "🌿", "\ufdd0", "\ufdd0n1\ufdd0n", "\ufdd0b", "\ufdd0l"]
    records = [{"s": text, text: {"n": 1.5, "l": [text, 2.5]}} for text in texts]
    expected = [
        {
            "s": (text, "string"),
            f"{text}.n": ("1.5", "number"),
            f"{text}.l": (f"[{json.dumps(text, ensure_ascii=False)},2.5]", "list"),
        }
        for text in texts
    ]
    for ensure_ascii in (True, False):
        body = json.dumps({"data": records}, ensure_ascii=ensure_ascii)
        assert extract_json_leaves(spark, body) == expected
    escaped_body = r'{"data": {"a": "\u007b}", "b": "\u0074rue", "c": "\u0031"}}'
    assert extract_json_leaves(spark, escaped_body) == [
        {"a": ("{}", "string"), "b": ("true", "string"), "c": ("1", "string")}
    ]


def test_flattening_handles_deep_nesting_duplicate_keys_and_non_objects(spark):
    nested_json = '{"k":' * 300 + "1e3" + "}" * 300
    duplicate_keys_json = (
        '{"a": {"b": 1}, "a": 2, "c": 3, "c": {"d": 4}, "e.f": 5, "e": {"f": 6}}'
    )
    body = f'{{"data": [{nested_json}, {duplicate_keys_json}, null, 7, "{{}}", [{{"a": 1}}], {{}}]}}'
    assert extract_json_leaves(spark, body) == [
        {".".join("k" * 300): ("1e3", "number")},
        {"a": ("2", "number"), "c.d": ("4", "number"), "e.f": ("6", "number")},
        *[{}] * 5,
    ]


_NAMES = st.text("ab-é ", min_size=1, max_size=2)
_SCALARS = st.none() | st.booleans() | st.integers() | st.text(max_size=5)
_JSON_TREES = st.recursive(
    _SCALARS | st.lists(_SCALARS, max_size=3),
    lambda children: st.dictionaries(_NAMES, children, min_size=1, max_size=3),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(_NAMES, _JSON_TREES, max_size=4), max_size=8))
def test_flattened_records_round_trip(spark, records):
    body = json.dumps({"data": records})
    values_and_types = array(
        leaf_values(col("value")), extract_leaf_types(col("value"))
    )
    rebuilt = []
    for values, types in zip(*evaluate(spark, values_and_types, [body])[body]):
        rebuilt.append({})
        for (path, text), (_, json_type) in zip(values, types):
            *parents, name = path.split(".")
            node = rebuilt[-1]
            for parent in parents:
                node = node.setdefault(parent, {})
            node[name] = text if json_type in ("string", "null") else json.loads(text)
    assert rebuilt == records
