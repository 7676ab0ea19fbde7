"""Helpers for missing values, numbers and person names in the all-string warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

# Placeholder strings that loads have written instead of null.
MISSING_VALUE_MARKERS = ("", "None", "nan")

_WORD_OR_CHAR_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+|[\s\S]"


def quoted(column: str) -> str:
    """Backtick-quote a column name so Spark does not treat its dots as nested field access."""
    return "`" + column.replace("`", "``") + "`"


def present(column: str) -> Column:
    """Return the column with missing-value markers replaced by null."""
    quoted_name = quoted(column)
    return expr(
        f"CASE WHEN string({quoted_name}) NOT IN {MISSING_VALUE_MARKERS} THEN {quoted_name} END"
    )


def normalize_text(column: str) -> Column:
    """Trim and lowercase a free-text column. Missing values become null."""
    return lower(trim(present(column)))


def number(column: str) -> Column:
    """Cast a string of digits to bigint. Return null for any other input or on overflow."""
    quoted_name = quoted(column)
    return expr(
        rf"CASE WHEN {quoted_name} RLIKE r'\A[0-9]+\z' THEN try_cast({quoted_name} AS bigint) END"
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name, falling back to the last name alone.

    A first name alone does not identify a person, so it returns ``''``.
    """
    has_both = (first_name != "") & (last_name != "")
    return when(has_both, concat_ws(" ", first_name, last_name)).otherwise(
        coalesce(last_name, lit(""))
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``jean-luc o'neil`` gives ``Jean-Luc O'Neil``.

    ``initcap`` alone starts a word only after a space.
    """
    tokens = regexp_extract_all(text, lit(_WORD_OR_CHAR_PATTERN), 0)
    return array_join(transform(tokens, initcap), "")


def clean_name(name: Column) -> Column:
    """Replace each pair of spaces with a single space and apply title case, without trimming."""
    return title_case(replace(name, lit("  "), lit(" ")))
