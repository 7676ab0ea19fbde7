"""Flatten schemaless JSON records into leaf values keyed by dotted path.

Declared fields are parsed in the JVM by :mod:`hireloom.sources.pages`. These Arrow UDFs cover
what the built-in JSON functions cannot do together: flatten objects to any depth, keep each leaf's
JSON type, and preserve the original number formatting and member order inside lists.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers are decoded as bytes to preserve their formatting and distinguish them from strings.
_JSON_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    list: "list",
    type(None): "null",
}

# Parsed leaves take about ten times the memory of their JSON text, so parse in bounded chunks.
_CHUNK_CHARS = 1 << 19

_LEAF_SCHEMA = StructType().add("path", StringType()).add("value", StringType())


def leaf_values(body: Column) -> Column:
    """Return a map of leaf path to string value for each record in a valid response body."""
    return _extract_leaf_maps(body, _to_text)


def extract_leaf_types(body: Column) -> Column:
    """Return a map of leaf path to JSON type for each record in a valid response body."""
    return _extract_leaf_maps(body, lambda value: _JSON_TYPES[type(value)])


def extract_leaf_lists(
    body: Column, kind: Column, excluded_paths: Mapping[str, Collection[str]]
) -> Column:
    """Return :func:`leaf_values` as lists of ``path`` and ``value`` structs, sorted by path.

    Paths listed in ``excluded_paths`` for the body's ``kind`` are dropped.
    """

    @arrow_udf(ArrayType(ArrayType(_LEAF_SCHEMA)))
    def leaf_lists(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, kinds in batches:
            exclusions = (excluded_paths.get(name, ()) for name in kinds.to_pylist())
            for chunk in _chunk_bodies(bodies):
                pages = (_iter_sorted_leaves(text, next(exclusions)) for text in chunk)
                yield _packed(pages, _to_text, _build_leaf_list_array)

    return leaf_lists(body, kind)


def _extract_leaf_maps(
    body: Column, format_leaf: Callable[[Any], str | None]
) -> Column:
    @arrow_udf(ArrayType(MapType(StringType(), StringType())))
    def leaf_maps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for chunk in _chunk_bodies(bodies):
                pages = (map(_leaves, _records(text)) for text in chunk)
                yield _packed(pages, format_leaf, pa.MapArray.from_arrays)

    return leaf_maps(body)


def _chunk_bodies(bodies: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of about ``_CHUNK_CHARS`` characters without splitting a body."""
    chunk, size = [], 0
    for body in bodies:
        chunk.append(body.as_py())
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _packed(
    pages: Iterator[Iterator[dict]],
    format_leaf: Callable[[Any], str | None],
    build_records: Callable,
) -> pa.Array:
    """Build an Arrow array with one list of records per page.

    ``build_records`` creates the record array from the record offsets, paths and values.
    """
    paths = []
    values = []
    record_offsets = [0]
    page_offsets = [0]
    for page in pages:
        for leaves in page:
            paths.extend(leaves)
            values.extend(map(format_leaf, leaves.values()))
            record_offsets.append(len(paths))
        page_offsets.append(len(record_offsets) - 1)
    records = build_records(
        record_offsets, _to_string_array(paths), _to_string_array(values)
    )
    return pa.ListArray.from_arrays(page_offsets, records)


def _build_leaf_list_array(
    ends: list[int], paths: pa.Array, values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        ends, pa.StructArray.from_arrays([paths, values], _LEAF_SCHEMA.names)
    )


def _iter_sorted_leaves(
    body: str, excluded_paths: Collection[str]
) -> Iterator[dict[str, Any]]:
    for leaves in map(_leaves, _records(body)):
        yield {
            path: leaves[path] for path in sorted(leaves) if path not in excluded_paths
        }


def _records(body: str) -> list[dict]:
    data = json.loads(body, parse_int=str.encode, parse_float=str.encode)["data"]
    records = data if isinstance(data, list) else [data]
    return [record if isinstance(record, dict) else {} for record in records]


def _leaves(record: dict) -> dict[str, Any]:
    leaves, stack = {}, [("", record)]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
            else:
                leaves[prefix + name] = value
    return leaves


def _to_text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _to_json(value)


def _to_json(value: Any) -> str:
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    return json.dumps(value)


def _to_string_array(texts: list[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        # JSON allows unpaired surrogates but UTF-8 does not. Replace them with "?", as the JVM does.
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )
