"""Document fingerprints that identify which paragraphs differ between two versions.

A sketch is an invertible Bloom lookup table (IBLT) of a text's paragraph digests; see Eppstein,
Goodrich, Uyeda and Varghese, "What's the difference? Efficient set reconciliation without prior
context" (2011). Each digest is added to one cell in each of three rows. Subtracting two tables
cancels any number of shared paragraphs, and the rest are recovered by peeling pure cells (cells
that hold a single digest).

All operations are row-level Spark SQL expressions: no Python runs on the executors and there is no
shuffle. A table is stored as a sparse array of its non-empty cells, sorted by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hireloom.llm.corpus import let, with_struct_fields

SKETCH_ROWS = 3
DEFAULT_WIDTH = 16

# Each retry quadruples the table width.
_GROWTH_BITS = 2
_MAX_ATTEMPTS = 24

_SIGNED_DIGESTS_TYPE = "array<struct<count: long, sum: long>>"


def add_fingerprints(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add or replace ``fingerprint``, the :func:`sketch` of each ``text`` as a string."""
    return docs.withColumn("fingerprint", to_fingerprint(sketch("text", width)))


def compare_versions(
    pairs: DataFrame, old: str, new: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns, adding or replacing the fields from :func:`diff_sketches`."""
    return with_struct_fields(
        pairs, diff_sketches(sketch(old, width), sketch(new, width))
    )


def sketch(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Build a text's sketch: a ``SKETCH_ROWS`` by ``width`` table of ``cells``, plus ``digests``.

    A paragraph is a non-empty line, and its digest is its Spark ``xxhash64``. Paragraph order and
    duplicates are ignored. A null text is treated as empty.
    """
    if width < 1:
        raise ValueError("width must be positive")
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    hashes = array_distinct(
        transform(paragraphs, lambda paragraph: xxhash64(paragraph))
    )
    width_col = lit(width).cast("long")
    return let(
        hashes,
        lambda digests: _make_sketch(
            width_col, _build_table(digests, width_col), digests
        ),
    )


def to_fingerprint(sketch_col: Column) -> Column:
    """Serialize a sketch's table to a string whose length is bounded by the width, not the text."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":", *(F.hex(cell[name]) for name in ("index", "count", "sum", "check"))
        )

    return let(
        sketch_col,
        lambda s: concat_ws(" ", s["width"], transform(s["cells"], serialize_cell)),
    )


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Parse a stored fingerprint into a sketch. It has no digests, so it cannot be rebuilt."""

    def parse_cell(hex_fields: Column) -> Column:
        return _make_cell(
            *(conv(hex_fields[i], 16, -10).cast("long") for i in range(4))
        )

    def parse_sketch(parts: Column) -> Column:
        serialized_cells = F.slice(parts, 2, size(parts))
        cells = transform(
            serialized_cells, lambda cell: let(split(cell, ":"), parse_cell)
        )
        return _make_sketch(parts[0].cast("long"), cells, lit(None).cast("array<long>"))

    return let(split(fingerprint, " "), parse_sketch)


def diff_sketches(old: Column, new: Column) -> Column:
    """Return a struct describing the changes from ``old`` to ``new``.

    - ``removed`` and ``added``: the sorted digests of paragraphs found in only one sketch;
    - ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty;
    - ``attempts``: the number of table sizes tried.

    If peeling fails, both tables are rebuilt wider until it succeeds. This requires the digests;
    without them both arrays are null, and ``likeness`` is estimated if the widths match.
    """
    return let(
        struct(old.alias("old"), new.alias("new")),
        lambda p: _diff_with_retries(p["old"], p["new"]),
    )


def _diff_with_retries(old: Column, new: Column) -> Column:
    can_rebuild = old["digests"].isNotNull() & new["digests"].isNotNull()

    def resize_table(sketch_col: Column, width: Column) -> Column:
        rebuilt = _build_table(sketch_col["digests"], width)
        return when(sketch_col["width"] == width, sketch_col["cells"]).otherwise(
            rebuilt
        )

    def subtract_tables(width: Column) -> Column:
        negated = transform(
            resize_table(new, width), lambda c: c.withField("count", -c["count"])
        )
        return _merge_cells(concat(resize_table(old, width), negated))

    def decode(width: Column) -> Column:
        return _peel_table(subtract_tables(width), width)

    def try_decode(state: Column, attempt: Column) -> Column:
        width = old["width"] * F.pow(1 << _GROWTH_BITS, attempt - 1).cast("long")
        next_state = struct(
            let(width, decode).alias("found"), attempt.alias("attempts")
        )
        should_attempt = state["found"].isNull() & ((attempt == 1) | can_rebuild)
        return when(should_attempt, next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        def filter_digests(count: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda d: d["count"] == count)["sum"]
            )

        removed = filter_digests(1)
        added = filter_digests(-1)
        old_size, new_size = (
            _average_over_rows(s["cells"]["count"]) for s in (old, new)
        )
        estimate = _estimate_size(
            subtract_tables(old["width"]), old["width"], old_size - new_size
        )
        diff_size = coalesce(
            array_size(state["found"]), least(estimate, old_size + new_size)
        )
        diff_size = when(
            state["found"].isNotNull() | (old["width"] == new["width"]), diff_size
        )
        intersection_size = (old_size + new_size - diff_size) / 2
        union_size = (old_size + new_size + diff_size) / 2
        return struct(
            removed.alias("removed"),
            added.alias("added"),
            when(union_size == 0, 1.0)
            .otherwise(intersection_size / union_size)
            .alias("likeness"),
            state["attempts"].alias("attempts"),
        )

    initial_state = struct(
        lit(None).cast(_SIGNED_DIGESTS_TYPE).alias("found"), lit(0).alias("attempts")
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_ATTEMPTS)), initial_state, try_decode, build_result
    )


def _estimate_size(cells: Column, width: Column, net_count: Column) -> Column:
    """Estimate a table's digest count from its cell count variance and signed ``net_count``."""
    sum_squares = _average_over_rows(
        transform(cells["count"], lambda count: count * count)
    )
    estimate = try_divide(sum_squares * width - net_count * net_count, width - 1)
    return greatest(estimate, F.abs(net_count), lit(1))


def _average_over_rows(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / SKETCH_ROWS


def _peel_table(cells: Column, width: Column) -> Column:
    """Decode a table into digests (``sum``) with a ``count`` of 1 or -1; null if peeling fails."""

    def remove_digests(state: Column, pure_digests: Column) -> Column:
        negated = transform(
            pure_digests, lambda d: _entries(d["sum"], -d["count"], width)
        )
        remaining = _merge_cells(concat(state["cells"], flatten(negated)))
        next_state = struct(
            remaining.alias("cells"),
            concat(state["found"], pure_digests).alias("found"),
        )
        return when(size(pure_digests) > 0, next_state)

    def peel_once(state: Column, _: Column) -> Column:
        pure_digests = concat(
            _find_pure_cells(state["cells"], 1), _find_pure_cells(state["cells"], -1)
        )
        next_state = let(pure_digests, lambda digests: remove_digests(state, digests))
        return when(array_size(state["cells"]) > 0, next_state).otherwise(state)

    # Even a no-op step copies the state, so run steps in doubling batches that can be skipped.
    def peel_batch(state: Column, exponent: Column) -> Column:
        next_state = aggregate(
            array_repeat(exponent, F.pow(2, exponent).cast("int")), state, peel_once
        )
        return when(array_size(state["cells"]) > 0, next_state).otherwise(state)

    # Every step empties a cell, so the cell count bounds the number of steps.
    def peel_all(table: Column) -> Column:
        initial_state = struct(
            table.alias("cells"), array().cast(_SIGNED_DIGESTS_TYPE).alias("found")
        )
        exponents = sequence(lit(0), log2(array_size(table) + 1).cast("int"))
        return aggregate(
            exponents,
            initial_state,
            peel_batch,
            lambda state: when(array_size(state["cells"]) == 0, state["found"]),
        )

    return let(cells, peel_all)


def _find_pure_cells(cells: Column, count: int) -> Column:
    """Return the distinct digests in pure cells with the given ``count``."""
    pure_cells = F.filter(
        cells,
        lambda c: (c["count"] == count) & (c["check"] == _digest_checksum(c["sum"])),
    )
    sign = lit(count).cast("long").alias("count")
    # Deduplicate before building structs: Spark hashes numbers but compares structs pairwise.
    return transform(
        array_distinct(pure_cells["sum"]), lambda d: struct(sign, d.alias("sum"))
    )


def _build_table(digests: Column, width: Column) -> Column:
    one = lit(1).cast("long")
    return _merge_cells(
        flatten(transform(digests, lambda digest: _entries(digest, one, width)))
    )


def _entries(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's cell entry for each table row. The hash functions vary with the width."""

    def make_entry(row: Column) -> Column:
        index = row * width + pmod(xxhash64(digest, row, width), width)
        return _make_cell(index, count, digest, _digest_checksum(digest))

    return transform(sequence(lit(0), lit(SKETCH_ROWS - 1)), make_entry)


def _merge_cells(cells: Column) -> Column:
    """Merge cells with the same index, dropping those that cancel out."""

    def add_cells(a: Column, b: Column) -> Column:
        xor_sums = (a[name].bitwiseXOR(b[name]) for name in ("sum", "check"))
        return _make_cell(a["index"], a["count"] + b["count"], *xor_sums)

    def sum_by_index(sorted_cells: Column) -> Column:
        def mark_run_end(cell: Column, position: Column) -> Column:
            next_index = get(sorted_cells, position + 1)["index"]
            return when(~next_index.eqNullSafe(cell["index"]), position + 1)

        def sum_runs(run_ends: Column) -> Column:
            def sum_run(end: Column, run_index: Column) -> Column:
                start = coalesce(get(run_ends, run_index - 1), lit(0))
                tail = F.slice(sorted_cells, start + 2, end - start - 1)
                return aggregate(tail, sorted_cells[start], add_cells)

            return transform(run_ends, sum_run)

        return let(
            F.filter(
                transform(sorted_cells, mark_run_end), lambda end: end.isNotNull()
            ),
            sum_runs,
        )

    merged = let(sort_array(cells), sum_by_index)
    return F.filter(
        merged, lambda c: (c["count"] != 0) | (c["sum"] != 0) | (c["check"] != 0)
    )


def _digest_checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 24)


def _make_cell(
    index: Column, count: Column, digest_sum: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("index"),
        count.alias("count"),
        digest_sum.alias("sum"),
        checksum.alias("check"),
    )


def _make_sketch(width: Column, cells: Column, digests: Column) -> Column:
    return struct(width.alias("width"), cells.alias("cells"), digests.alias("digests"))
