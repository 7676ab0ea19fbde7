"""Parse raw API responses into one row per record.

A response is *valid* if its entire body is a single JSON object whose ``data`` is an array of
records or a single record. Any other response yields no records, even if it starts with complete
ones.

Callers pass the ``fields`` they need as a mapping from column name to dotted path. Only those
fields are parsed, all as strings, so a field whose type varies between responses is still
readable. Numbers, arrays and objects keep their original formatting, except for whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, zip_with

from hireloom.entities import ALL_LEAVES_COLUMN
from hireloom.functions.json_values import (
    STRICT_JSON_OPTIONS,
    get_json_text_sql,
    protect_json_sql,
    restore_value_sql,
)
from hireloom.functions.leaves import extract_leaf_lists
from hireloom.functions.text import quoted
from hireloom.functions.times import parse_timestamp_sql
from hireloom.session import use_small_arrow_batches

SCAN_KEY = ("source", "entity", "scan_id")
PAGE_ORDER = ("fetched_at", "page_id")
FETCH_ORDER = (*PAGE_ORDER, "position")

# Values that Spark may have reformatted: floats, and arrays or objects containing a float or emoji.
_FLOAT_PATTERN = r'(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")'
_REFORMATTED_PATTERN = rf"\A(?:{_FLOAT_PATTERN}\z|[\[{{](?s:.*?)(?:(?<=[\[:,]){_FLOAT_PATTERN}[,\]}}]|\\uD))"
_ZERO_PATTERN = r"\A(?:0\z|[\[{](?s:.*?)(?<=[\[:,])0[,\]}])"
_NEGATIVE_ZERO_PATTERN = r"-0[\s,\]}]"


def parse_replies(
    responses: DataFrame,
    fields: Mapping[str, str] | None = None,
    column_types: Mapping[str, str] | None = None,
    *,
    expect_lists: bool = True,
) -> DataFrame:
    """Parse each response body, adding ``reason``, ``page_count`` and ``records`` columns.

    ``reason`` is null for a valid response, otherwise ``empty``, ``malformed`` or ``no_data``.
    Responses in the expected format are parsed once. Only the others are reparsed, to distinguish
    malformed JSON from a single record where an array was expected (or vice versa), and to recover
    the few values that Spark reformats.

    Args:
        column_types: SQL types, by column name, for fields that should not be read as strings.
        expect_lists: Whether most responses contain an array. Affects performance only.
    """
    column_types = column_types or {}
    path_types = {
        path: column_types.get(column, "string")
        for column, path in (fields or {}).items()
    }
    with_leaves = path_types.pop(ALL_LEAVES_COLUMN, None)
    record_schema = _build_struct_type({"id": "string", **path_types})
    parse_exprs = {
        "_as_list": _parse("body", f"array<{record_schema}>"),
        "_as_single": _parse("body", record_schema),
    }
    primary, fallback = parse_exprs if expect_lists else reversed(parse_exprs)
    parsed_df = responses.selectExpr(
        "*", f"{parse_exprs[primary]} AS {primary}"
    ).selectExpr(
        "*",
        f"if({_reply_sql(primary)}.data IS NULL, {parse_exprs[fallback]}, NULL) AS {fallback}",
        f"if({_matches_schema_sql(primary)}, NULL, {_parse('body')}) AS _as_anything",
    )

    is_well_formed = (
        f"({_matches_schema_sql(primary)} OR {_matches_schema_sql('_as_anything')})"
    )
    list_data = f"{_reply_sql('_as_list')}.data"
    single_data = f"{_reply_sql('_as_single')}.data"
    # The generator blocks predicate pushdown, so downstream filters do not trigger a second parse.
    first_pass_df = parsed_df.selectExpr(
        "* EXCEPT (_as_list, _as_single, _as_anything)",
        f"""inline(array(struct(
            {is_well_formed} AS _whole, {single_data} IS NOT NULL AS _single,
            if({is_well_formed}, coalesce({list_data}, nvl2({single_data}, array({single_data}), NULL)), NULL) AS _found,
            try_cast({_reply_sql(primary)}.meta.`page-count` AS int) AS _pages)))""",
    )
    string_paths = [
        path for path, data_type in path_types.items() if data_type == "string"
    ]
    needs_reparse = (
        f"_whole AND (_found IS NULL OR {_is_reformatted_sql('_found', string_paths)})"
    )
    result_struct = """struct(
        CASE WHEN _records IS NOT NULL THEN NULL WHEN _whole THEN 'no_data'
             WHEN body <> '' THEN 'malformed' ELSE 'empty' END AS reason,
        nvl2(_records, _pages, NULL) AS page_count, _records AS records)"""
    records = f"array(if({needs_reparse}, {_parse_exact_sql(record_schema, bool(string_paths))}, _found))"
    result_df = first_pass_df.selectExpr(
        "* EXCEPT (_whole, _single, _found, _pages)",
        f"inline(transform({records}, _records -> {result_struct}))",
    )
    return add_leaf_fields(result_df) if with_leaves else result_df


def latest_update() -> Column:
    """Return the latest ``updated-at`` of a response's records. That field must have been parsed."""
    timestamps = f"transform(records.attributes.`updated-at`, text -> {parse_timestamp_sql('text')})"
    return expr(f"array_max({timestamps})")


def add_leaf_fields(
    parsed_df: DataFrame, excluded_paths: Mapping[str, Collection[str]] | None = None
) -> DataFrame:
    """Add a list of leaf fields to each record. Only bodies with ``records`` are sent to Python.

    ``excluded_paths`` maps a page's ``entity`` name to the paths to skip. Applies
    :func:`use_small_arrow_batches` to the session, since response bodies make rows large.
    """
    use_small_arrow_batches(parsed_df.sparkSession)
    body = expr("""nvl2(records, body, '{"data":[]}')""")
    leaf_lists = extract_leaf_lists(
        body, col("entity") if excluded_paths else lit(""), excluded_paths or {}
    )
    records = zip_with(
        "records",
        leaf_lists,
        lambda record, leaves: record.withField(ALL_LEAVES_COLUMN, leaves),
    )
    return parsed_df.withColumn("records", records)


def explode_records(
    parsed_df: DataFrame,
    fields: Mapping[str, str] | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode parsed responses into one row per record, with ``position``, ``id`` and ``fields``.

    With ``keep_empty``, a response without records yields one row in which these are all null.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (records)", f"{explode_fn}(records) AS (_index, _item)"
    )
    return _select_fields(exploded_df, "_item", fields)


def read_records(
    pages: DataFrame, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per record in the valid pages, with the page columns. Duplicates are kept."""
    return explode_records(parse_replies(pages, fields).drop("body", "reason"), fields)


def read_relationships(pages: DataFrame) -> DataFrame:
    """Like :func:`read_records`, with a ``members`` map from relationship name to variant value."""
    fields = {"members": "relationships"}
    parsed_df = parse_replies(pages, fields, {"members": "map<string, variant>"})
    return explode_records(parsed_df.drop("body", "reason"), fields)


def read_records_with_rejects(pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Like :func:`read_records`, plus one row with ``reason`` and ``body`` per invalid page."""
    invalid_body = expr("if(reason IS NULL, NULL, body)")
    parsed_df = parse_replies(pages, fields).withColumn("body", invalid_body)
    exploded_df = explode_records(parsed_df, fields, keep_empty=True)
    return exploded_df.where("id IS NOT NULL OR reason IS NOT NULL")


def read_leaves(
    pages: DataFrame,
    leaves: Callable[[Column], Column],
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`read_records`, with a ``leaves`` map of every field in the record.

    ``leaves`` is one of the functions in :mod:`hireloom.functions.leaves`. Applies
    :func:`use_small_arrow_batches` to the session.
    """
    use_small_arrow_batches(pages.sparkSession)
    valid_df = parse_replies(pages, fields).where("reason IS NULL")
    exploded_df = valid_df.withColumn("leaves", leaves(col("body"))).selectExpr(
        "* EXCEPT (body, reason, records, leaves)",
        "posexplode(arrays_zip(records, leaves)) AS (_index, _item)",
    )
    return _select_fields(exploded_df, "_item.records", fields, "_item.leaves")


def _select_fields(
    df: DataFrame, record: str, fields: Mapping[str, str] | None, *extra_exprs: str
) -> DataFrame:
    fields = {"id": "id", **(fields or {})}
    paths = set(fields.values())
    return df.selectExpr(
        "* EXCEPT (_index, _item)",
        "_index + 1 AS position",
        *(
            f"{_field_sql(record, path, paths)} AS {quoted(name)}"
            for name, path in fields.items()
        ),
        *extra_exprs,
    )


def _is_reformatted_sql(records: str, paths: Collection[str]) -> str:
    """Build a SQL predicate for whether a string at any of these paths may differ from ``body``."""
    outermost_paths = [
        path for path in paths if not any(path.startswith(f"{p}.") for p in paths)
    ]
    if not outermost_paths:
        return "false"
    values = f"concat({', '.join(_field_sql(records, path, outermost_paths) for path in outermost_paths)})"
    has_reformatted, has_zero, has_either = (
        f"exists({values}, text -> text RLIKE r'{pattern}')"
        for pattern in (
            _REFORMATTED_PATTERN,
            _ZERO_PATTERN,
            f"^(?:{_REFORMATTED_PATTERN}|{_ZERO_PATTERN})",
        )
    )
    # Most responses match neither pattern, so the combined check rules them out in a single pass.
    return f"({has_either} IS TRUE AND ({has_reformatted} OR {has_zero} AND body RLIKE r'{_NEGATIVE_ZERO_PATTERN}'))"


def _parse_exact_sql(record_schema: str, has_string_fields: bool) -> str:
    """Build SQL that parses each record in ``body`` separately, so a bad one affects no others."""
    body, item = "body", f"from_json(item, '{record_schema}')"
    if has_string_fields:
        body, item = protect_json_sql(body), restore_value_sql(item, record_schema)
    as_single, as_list = (
        _reply_sql(_parse(body, data_type)) for data_type in ("string", "array<string>")
    )
    return f"transform(if(_single, array({as_single}.data), {as_list}.data), item -> {item})"


def _build_struct_type(path_types: Mapping[str, str]) -> str:
    """Build a nested struct type from a mapping of dotted paths to SQL types."""
    children: dict[str, dict[str, str]] = {}
    for path, data_type in path_types.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = data_type
    field_defs = (
        f"{quoted(name)}: {child_types[''] if '' in child_types else _build_struct_type(child_types)}"
        for name, child_types in children.items()
    )
    return f"struct<{', '.join(field_defs)}>"


def _field_sql(record: str, path: str, declared_paths: Collection[str]) -> str:
    """Build SQL for a record field. If an ancestor path is declared, read from its JSON string."""
    segments = path.split(".")
    depth = next(
        n
        for n in range(1, len(segments) + 1)
        if ".".join(segments[:n]) in declared_paths
    )
    value = ".".join([record, *map(quoted, segments[:depth])])
    subpath = "".join(f"['{segment}']" for segment in segments[depth:])
    return get_json_text_sql(value, f'"${subpath}"') if subpath else value


def _parse(body: str, data_type: str | None = None) -> str:
    """Build SQL to parse ``body`` as an envelope with ``data`` of the given type, or as any object.

    from_json ignores anything after the first JSON value. The body is therefore wrapped in an array
    and followed by a sentinel, which parses as the second element only if the body is well formed.
    """
    envelope_fields = (
        f"data: {data_type}, meta: struct<`page-count`: string>, " if data_type else ""
    )
    envelope_schema = f"struct<{envelope_fields}_end: string>"
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    wrapped_body = f"""concat('{{"pair":[', {body}, ',{{"_end":""}}]}}')"""
    return f"from_json({wrapped_body}, 'pair array<{envelope_schema}>, misfit string', map({options_sql}))"


def _reply_sql(parsed: str) -> str:
    return f"get({parsed}.pair, 0)"


def _matches_schema_sql(parsed: str) -> str:
    """Build a SQL predicate for whether the body is a single JSON object matching the schema."""
    has_sentinel = f"get({parsed}.pair, 1)._end = ''"
    return f"({parsed}.misfit IS NULL AND {_reply_sql(parsed)} IS NOT NULL AND {has_sentinel})"
