"""Column and SQL expressions for JSON values read as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark re-serializes any value that it reads as a string: 1.50 becomes 1.5, and an emoji in an
# array becomes an escaped surrogate pair. To preserve the original text, such numbers are quoted
# first, and a marker separates escaped backslashes from what follows them. Each marker is a Unicode
# noncharacter plus a letter. _LITERAL_MARK escapes the noncharacter itself.
_SENTINEL = "\ufdd0"
_NUMBER_MARK, _BACKSLASH_MARK, _LITERAL_MARK = (_SENTINEL + letter for letter in "nbl")
_UP_TO_LOSSY_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)([-+.\deE]++)'
)

_FALSY_PATTERN = r"\A(?:false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|\[\]|\{\})\z"


def protect_json_sql(json_expr: str) -> str:
    """Build SQL that adds markers to valid JSON so that Spark reads every value losslessly."""
    number_replacement = f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    sentinels_escaped = f"replace({json_expr}, '{_SENTINEL}', '{_LITERAL_MARK}')"
    numbers_quoted = f"regexp_replace({sentinels_escaped}, r'{_UP_TO_LOSSY_NUMBER_PATTERN}', '{number_replacement}')"
    backslashes_marked = (
        rf"regexp_replace({numbers_quoted}, r'\\\\|\\u005[cC]', '$0{_BACKSLASH_MARK}')"
    )
    return rf"regexp_replace({backslashes_marked}, r'\\u(?i:{ord(_SENTINEL):x})', '{_LITERAL_MARK}')"


def restore_value_sql(value_expr: str, data_type: str) -> str:
    """Build SQL that strips the :func:`protect_json_sql` markers from a ``data_type`` value."""
    emoji_restored = rf"replace(to_json(array({value_expr})), r'\\uD', r'\uD')"
    marked_number_pattern = rf'(?:\\")?{_NUMBER_MARK}(.*?){_NUMBER_MARK}(?:\\")?'
    markers_removed = f"regexp_replace({emoji_restored}, r'{marked_number_pattern}|{_BACKSLASH_MARK}', '$1')"
    return f"from_json(replace({markers_removed}, '{_LITERAL_MARK}', '{_SENTINEL}'), 'array<{data_type}>')[0]"


def get_json_text_sql(json_expr: str, path: str) -> str:
    """Build SQL for a ``get_json_object`` call that preserves the value's original text."""
    return restore_value_sql(
        f"get_json_object({protect_json_sql(json_expr)}, {path})", "string"
    )


def parse_string_array(column: str) -> Column:
    """Parse a JSON array into strings, returning null unless the input is exactly one array."""
    # from_json stops after the first value, so append a sentinel array to detect trailing content.
    wrapped_json = concat(lit("["), column, lit(",[]]"))
    parsed_arrays = from_json(wrapped_json, "array<array<string>>", STRICT_JSON_OPTIONS)
    return when(array_size(parsed_arrays) == 2, get(parsed_arrays, 0))


def blank_if_falsy(text: Column, json_object: Column | str, field_name: str) -> Column:
    """Return ``text``, or ``''`` if it is null, false, zero or an empty string, array or object.

    ``text`` is the value of ``field_name`` in ``json_object``. The object is used only to
    distinguish strings such as ``"0"``, which are kept, from the falsy values they resemble.
    """
    variant_value = try_variant_get(
        try_parse_json(json_object), f"$['{field_name}']", "variant"
    )
    is_falsy = text.rlike(_FALSY_PATTERN) & (
        schema_of_variant(variant_value) != "STRING"
    )
    return when(text.isNull() | is_falsy, "").otherwise(text)
