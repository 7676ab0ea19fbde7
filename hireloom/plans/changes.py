"""The read phase of a load: select the landed records to load, along with their child records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    first,
    isnotnull,
    lit,
    sort_array,
    xxhash64,
)

from hireloom.entities import (
    ACTIVITY,
    ALL_FIELDS,
    ALL_LEAVES_COLUMN,
    IS_STAGE_CHANGE,
    LEAF_LIST_COLUMNS,
    Entity,
    merge_entity_fields,
    related_link_fields,
)
from hireloom.functions.text import quoted
from hireloom.functions.times import parse_timestamp
from hireloom.operators.conform import patch_all_fields, target_rows
from hireloom.operators.joins import lookup
from hireloom.operators.marks import (
    is_in_load_window,
    build_listings,
    filter_to_listings,
)
from hireloom.operators.versions import deduplicate_by_order
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import LINK_KEY, get_latest_link_records
from hireloom.sources.pages import (
    FETCH_ORDER,
    add_leaf_fields,
    explode_records,
    latest_update,
    parse_replies,
)

# Default timestamp that jobs write to rows. It is fixed so that reruns produce identical output.
DEFAULT_RUN_TIME = datetime(2024, 11, 12, 5, tzinfo=timezone.utc)


def read_active_pages(data: DataFolder, entity: Entity) -> DataFrame:
    """Read an entity's landed pages for the active sources, adding each source's ``country``."""
    sources_df = data.active_sources()
    return filter_to_listings(
        data.pages(entity), build_listings(sources_df, [entity]), sources_df
    )


def scan_changes(
    data: DataFolder,
    pages: DataFrame,
    entities: Sequence[Entity],
    wanted: DataFrame,
    links: Sequence[str] = (),
) -> DataFrame:
    """Parse pages in one pass into records to load (``due``) and one row per page (``head``).

    A row can have both flags. A head row has the page's ``latest_update`` for incremental entities,
    and its ``reason`` and ``body`` if the page is invalid. Pages entirely below the watermark are
    not exploded or flattened.

    Args:
        entities: The entities of the pages. Either all or none must be incremental.
        wanted: One row per source and entity to read, with its ``country`` and, for incremental
            entities, ``read_from``. Pages from other sources are not parsed.
        links: Relationships whose links to extract in addition to the target fields.
    """
    fields = merge_entity_fields(entities) | related_link_fields(*links)
    declared_fields = {
        column: path for column, path in fields.items() if path != ALL_LEAVES_COLUMN
    }
    parsed_df = parse_replies(
        filter_to_listings(pages, wanted, data.active_sources()), declared_fields
    )
    should_load = isnotnull("id")
    if entities[0].incremental:
        records_expr = expr("if(latest_update >= read_from, records, NULL)")
        parsed_df = parsed_df.withColumn("latest_update", latest_update()).withColumn(
            "records", records_expr
        )
        should_load &= is_in_load_window(entities)
    if declared_fields != fields:
        new_fields_only_entities = [
            entity for entity in entities if ALL_FIELDS not in entity.target.fields
        ]
        parsed_df = add_leaf_fields(
            parsed_df,
            {
                e.name: {"id", *e.target.fields.values()}
                for e in new_fields_only_entities
            },
        )
    parsed_df = parsed_df.withColumn("body", expr("nvl2(reason, body, NULL)"))
    flags = {"due": should_load, "head": expr("ifnull(position, 1) = 1")}
    return (
        explode_records(parsed_df, fields, keep_empty=True)
        .withColumns(flags)
        .where("head OR due")
    )


def get_linked_records(
    parents_df: DataFrame, responses_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest ``entity`` records from the responses to the parent records' links."""
    links = parents_df.selectExpr(
        "source", f"{entity.relationship}_link AS url", "country"
    ).distinct()
    records_df = get_latest_link_records(
        lookup(responses_df, links, LINK_KEY, "inner"), entity.target.fields
    )
    return records_df.withColumn("page_id", col("response_id"))


def get_latest_stage_changes(
    candidates_df: DataFrame,
    activities_df: DataFrame,
    fields: Iterable[str] = ACTIVITY.target.fields,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each candidate's latest stage change from its linked activity records.

    The latest is the one with the highest numeric id, regardless of dates.

    Args:
        fields: The columns of ``activities_df`` to keep.
        within: Additional join keys between candidates and activities, such as ``run_no``.
    """
    join_keys = [*within, *LINK_KEY]
    order_by = [expr("try_cast(id AS bigint)"), *FETCH_ORDER]
    columns = [quoted(column) for column in fields if column != "candidate_id"]
    changes_df = activities_df.where(IS_STAGE_CHANGE).selectExpr(
        *join_keys, "id", *FETCH_ORDER, *columns
    )
    candidate_links_df = candidates_df.selectExpr(
        *within, "source", "activities_link AS url", "id AS candidate_id", "country"
    )
    joined_df = lookup(
        candidate_links_df.distinct(),
        deduplicate_by_order(changes_df, join_keys, order_by),
        join_keys,
        "inner",
    )
    if ALL_FIELDS in joined_df.columns:
        candidate_id_leaf = expr(
            "array(struct('candidate_id' AS path, candidate_id AS value))"
        )
        other_leaves = F.filter(ALL_FIELDS, lambda leaf: leaf["path"] != "candidate_id")
        joined_df = joined_df.withColumn(
            ALL_FIELDS, sort_array(concat(other_leaves, candidate_id_leaf))
        )
    return deduplicate_by_order(
        joined_df, [*within, "source", "candidate_id"], order_by
    )


def version_order() -> list[Column | str]:
    """Return the sort order for record versions: update timestamp, then fetch order."""
    return [parse_timestamp("updated_at"), *FETCH_ORDER]


def staging_rows(
    records_df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Convert records to flat, deduplicated string rows, keeping every distinct version of a record.

    ``fetch_order`` is a sortable string that encodes the row's latest fetch. The merge uses it as
    a tiebreaker between versions with the same update timestamp.
    """
    if ALL_FIELDS in entity.target.fields:
        records_df = patch_all_fields(records_df, entity)
    entity_columns = [] if entity.target.shared else [lit(entity.name).alias("entity")]
    fetch_struct = expr(
        "struct(unix_micros(fetched_at) AS micros, page_id, position) AS fetch"
    )
    rows_df = target_rows(records_df, entity, run_time, *entity_columns, fetch_struct)
    # Flip the sign bit so that the hex string sorts in the same order as the signed number.
    fetch_order_expr = " || ".join(
        f"lpad(hex(max(fetch).{field} ^ shiftleft(1L, 63)), 16, '0')"
        for field in ("micros", "page_id", "position")
    )
    # Leaf field arrays are large, so sort and deduplicate on their hashes instead.
    columns = rows_df.columns[:-1]
    dedup_keys = [
        xxhash64(name) if name in LEAF_LIST_COLUMNS else quoted(name)
        for name in columns
    ]
    leaf_list_aggs = [
        first(name).alias(name) for name in columns if name in LEAF_LIST_COLUMNS
    ]
    deduped_df = rows_df.groupBy(dedup_keys).agg(
        expr(f"{fetch_order_expr} AS fetch_order"), *leaf_list_aggs
    )
    return deduped_df.select(*map(quoted, columns), "fetch_order")
