"""Extract data from the live API for every active source and land the responses for the sync."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from hireloom.entities import (
    ACTIVITY,
    STAGE,
    Entity,
    get_entities_for_mode,
    group_entities,
    get_entity_names,
)
from hireloom.functions.times import format_api_timestamp, parse_timestamp, utc_now
from hireloom.operators.joins import union_by_name
from hireloom.operators.marks import LISTING_KEY, compute_watermarks
from hireloom.sources.client import OK, ApiClient
from hireloom.sources.folder import PAGE_TABLES, DataFolder
from hireloom.sources.links import extract_links
from hireloom.sources.pages import parse_replies
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import Warehouse

# Records per requested page.
PAGE_SIZE = 30

_UPDATED_FROM_PARAM = "filter[updated-at][from]"
_MAX_PAGES_PER_BATCH = 50_000
_ERROR_BODY = (
    "to_json(struct(array(struct(string(status) AS status, body AS detail)) AS errors))"
)


@dataclass(frozen=True)
class Delivery:
    """Summary of an extraction run. A request is *lost* if no attempt returned a usable response.

    Attributes:
        counts: ``requests``, ``retries``, ``lost`` and ``bytes`` per table, source and entity.
        lost_stages: Number of ``lost_links`` that are stage links, which the sync requires.
            Other links are only used for reporting.
    """

    run_no: int
    counts: DataFrame
    requests: int
    lost_pages: int
    lost_links: int
    lost_stages: int

    @property
    def is_whole(self) -> bool:
        """Whether all pages and stage links required by the sync have landed."""
        return not (self.lost_pages or self.lost_stages)

    @property
    def message(self) -> str:
        lost_summary = f"{self.lost_pages} pages and {self.lost_links} links lost"
        return f"Delivery {self.run_no}: {self.requests} requests, {lost_summary}"


@dataclass(frozen=True)
class Extract:
    """Extracts all listings of all active sources, and their linked resources, as one delivery.

    All sources are fetched together in three steps: the first page of each listing, which gives
    the page count; the remaining pages; then the distinct links. Each step's responses are
    materialized before use, so no request is repeated when Spark recomputes a plan. The steps run
    sequentially, which keeps the load on the API within the client's connection limit.

    Attributes:
        sources: The sources to extract.
        landing: Landing zone that responses are appended to. Supports one extraction at a time.
        warehouse: Provides the watermarks for incremental fact requests and stores the run log.
    """

    sources: DataFrame
    landing: DataFolder
    warehouse: Warehouse
    client: ApiClient
    look_back: timedelta = timedelta()
    page_size: int = PAGE_SIZE

    def run(self, mode: str = "FULL") -> Delivery:
        """Run the extraction and log it, as an ``ERROR`` if a page or a stage link was lost."""
        entities = get_entities_for_mode(mode)
        start_time = utc_now()
        with self.warehouse.failures_logged(start_time):
            delivery = self._deliver(entities)
        log_type = "SUCCESS" if delivery.is_whole else "ERROR"
        self.warehouse.log_run(log_type, delivery.message, start_time)
        return delivery

    def _deliver(self, entities: Sequence[Entity]) -> Delivery:
        max_ids = self._last_numbers()
        endpoint_entities = [entity for entity in entities if entity.endpoint]
        listings = materialize(union_by_name(map(self._listing, endpoint_entities)))
        pages = self._read_pages(listings, max_ids.scan_id)

        # Land child entities first, so a sync never sees a parent without its children.
        responses = (
            self._read_children(pages, max_ids.scan_id) if ACTIVITY in entities else {}
        )
        for group in group_entities(endpoint_entities, lambda entity: entity.landed_in):
            responses[group[0].landed_in] = pages.where(
                col("entity").isin(get_entity_names(group))
            )
        landed_dfs = [self._land(table, df, max_ids) for table, df in responses.items()]
        self._land_bounds(listings, max_ids.run_no + 1)
        return _summarize_delivery(max_ids.run_no + 1, union_by_name(landed_dfs))

    def _listing(self, entity: Entity) -> DataFrame:
        """Build one listing request per source for an entity."""
        sources = self.sources
        params = dict(entity.params)
        if entity.feeds:
            params["filter[feed]"] = ",".join(entity.feeds)
        if entity.incremental:
            latest_updates = self.warehouse.target_or_empty(entity).latest_updates()
            sources = compute_watermarks(
                sources, {entity: latest_updates}, self.look_back
            )
            params |= {
                "sort": "updated-at",
                _UPDATED_FROM_PARAM: format_api_timestamp("read_from"),
            }
        return _build_requests(
            sources, entity, lit(self.client.url_of(entity.endpoint)), params
        )

    def _read_children(
        self, pages: DataFrame, max_scan_id: int
    ) -> dict[str, DataFrame]:
        links = materialize(extract_links(pages.where("usable")))
        is_activity = col("entity") == ACTIVITY.name
        activity_requests = _build_requests(
            links.where(is_activity), ACTIVITY, col("url"), ACTIVITY.params
        )
        return {
            "link_responses": materialize(self.client.fetch(links.where(~is_activity))),
            "activity_pages": self._read_pages(activity_requests, max_scan_id),
        }

    def _read_pages(self, listings: DataFrame, max_scan_id: int) -> DataFrame:
        """Fetch all pages of the given listings and return one row per request attempt."""
        listings = materialize(
            listings.withColumn("scan_id", _generate_ids_after(max_scan_id))
        )
        first_pages = self._fetch_pages(listings.withColumn("page", lit(1)))
        page_counts = parse_replies(first_pages.where("usable")).where("page_count > 1")
        multi_page_listings = listings.where("paged").join(
            page_counts.select("scan_id", "page_count"), "scan_id"
        )
        # Explode in two steps to bound the array size, however large the reported page count is.
        batch_end = f"int(least(start + {_MAX_PAGES_PER_BATCH - 1}L, page_count))"
        remaining_requests = multi_page_listings.selectExpr(
            "*", f"explode(sequence(2, page_count, {_MAX_PAGES_PER_BATCH})) AS start"
        ).selectExpr(
            "* EXCEPT (start)", f"explode(sequence(start, {batch_end})) AS page"
        )
        return first_pages.unionByName(self._fetch_pages(remaining_requests))

    def _fetch_pages(self, requests: DataFrame) -> DataFrame:
        page_params = (
            f"map('page[size]', '{self.page_size}', 'page[number]', string(page))"
        )
        params = expr(f"if(paged, map_concat(params, {page_params}), params)")
        return materialize(self.client.fetch(requests.withColumn("params", params)))

    def _land(self, table: str, responses: DataFrame, max_ids: Row) -> DataFrame:
        responses = responses.withColumns(
            {"run_no": lit(max_ids.run_no + 1), "landed_in": lit(table)}
        )
        columns = self.landing.columns(table)
        output_df = responses.withColumn(
            columns[0], _generate_ids_after(max_ids.row_id)
        )
        if "status" not in columns:
            # Page tables have no status column, so store failures as a JSON error body.
            output_df = output_df.withColumn(
                "body", expr(f"if(status <> {OK}, {_ERROR_BODY}, body)")
            )
        self.landing.land(table, output_df)
        return responses

    def _land_bounds(self, listings: DataFrame, run_no: int) -> None:
        """Record each listing's lower time bound, so the sync can tell which gaps it backfilled."""
        bounded_listings = listings.withColumn(
            "bound", col("params")[_UPDATED_FROM_PARAM]
        ).dropna(subset="bound")
        bounds = bounded_listings.withColumns(
            {"run_no": lit(run_no), "asked_from": parse_timestamp("bound")}
        )
        self.landing.land("scan_bounds", bounds.coalesce(1))

    def _last_numbers(self) -> Row:
        """Return the maximum ``row_id``, ``run_no`` and ``scan_id`` across the landing tables."""
        id_columns = ("row_id", "run_no", "scan_id")
        id_dfs = [
            self.landing.spark.range(1).selectExpr(
                *(f"0 AS {name}" for name in id_columns)
            )
        ]
        for table in filter(self.landing.has, (*PAGE_TABLES, "link_responses")):
            df = self.landing.read(table)
            id_dfs.append(df.withColumnRenamed(df.columns[0], "row_id"))
        return (
            union_by_name(id_dfs)
            .agg(*(F.max(name).alias(name) for name in id_columns))
            .first()
        )


def _summarize_delivery(run_no: int, attempts: DataFrame) -> Delivery:
    counts = materialize(
        attempts.groupBy("run_no", "landed_in", *LISTING_KEY).agg(
            expr("count_if(attempt = 1) AS requests"),
            expr("count_if(attempt > 1) AS retries"),
            expr("count_if(attempt = 1) - count_if(usable) AS lost"),
            zeroifnull(F.sum(octet_length("body"))).alias("bytes"),
        )
    )
    is_page = col("landed_in").isin(*PAGE_TABLES)
    conditions = (is_page, ~is_page, col("entity") == STAGE.name)
    totals = counts.agg(
        F.sum("requests"), *(F.sum(when(cond, col("lost"))) for cond in conditions)
    )
    return Delivery(run_no, counts, *(total or 0 for total in totals.first()))


def _build_requests(
    df: DataFrame, entity: Entity, url: Column, params: Mapping[str, Column | str]
) -> DataFrame:
    map_args = [lit(item) for pair in params.items() for item in pair]
    return df.select(
        "source",
        lit(entity.name).alias("entity"),
        url.alias("url"),
        create_map(*map_args).cast("map<string, string>").alias("params"),
        lit(entity.paged).alias("paged"),
    )


def _generate_ids_after(max_id: int) -> Column:
    return monotonically_increasing_id() + (max_id + 1)
