"""Process responses to single-link requests, such as the request for an application's stage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_variant_null,
    isnull,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    APPLICATION_LINKS,
    related_link_fields,
)
from hireloom.operators.joins import lookup
from hireloom.operators.versions import deduplicate_by_order
from hireloom.sources.client import MAX_ATTEMPTS, OK, SERVER_ERRORS, THROTTLED
from hireloom.sources.pages import explode_records, parse_replies, read_records

LINK_KEY = ("source", "url")
REPLY_ORDER = ("fetched_at", "response_id")


def is_server_error(status: Column) -> Column:
    return status.between(SERVER_ERRORS[0], SERVER_ERRORS[-1])


def is_transient(status: Column) -> Column:
    """Check for a transient failure: no response, throttling or a server error."""
    return status.isNull() | (status == THROTTLED) | is_server_error(status)


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract distinct links and their target ``entity`` from application and candidate pages."""
    relationships = [(APPLICATION, *link) for link in APPLICATION_LINKS.items()]
    relationships.append((ACTIVITY.parent, ACTIVITY.relationship, ACTIVITY))
    stack_args = ", ".join(
        f"'{target_entity.name}', if(entity = '{parent_entity.name}', {name}_link, NULL)"
        for parent_entity, name, target_entity in relationships
    )
    parent_pages = pages.where(
        col("entity").isin(APPLICATION.name, ACTIVITY.parent.name)
    )
    records = read_records(
        parent_pages, related_link_fields(*(name for _, name, _ in relationships))
    )
    links = records.selectExpr(
        "source", f"stack({len(relationships)}, {stack_args}) AS (entity, url)"
    )
    return links.dropna().distinct()


def parse_valid_replies(responses: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Explode valid HTTP 200 responses into one row per record, keeping one row for empty ones."""
    parsed_df = parse_replies(
        responses.where(col("status") == OK), fields, expect_lists=False
    )
    valid_df = parsed_df.where("reason IS NULL").drop(
        "run_no", "status", "body", "reason", "page_count"
    )
    return explode_records(valid_df, fields, keep_empty=True).drop("landed_in")


def get_latest_link_records(
    responses: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Return the last record of each link's latest valid response, if it has one."""
    latest_df = deduplicate_by_order(
        parse_valid_replies(responses, fields), LINK_KEY, [*REPLY_ORDER, "position"]
    )
    return latest_df.where("id IS NOT NULL")


def lost_links(responses: DataFrame) -> DataFrame:
    """Return links whose latest run got neither a usable response nor a non-retryable error.

    Retrying these links may still return a record. A retry would not help after a non-retryable
    error or a response with null ``data``, which means the record does not exist.
    """
    status = col("status")
    data = try_variant_get(try_parse_json("body"), "$.data", "variant")
    is_usable = isnull("reason") | is_variant_null(data)
    is_terminal = when(status == OK, is_usable).otherwise(~is_transient(status))
    latest_outcome = F.max(struct("run_no", is_terminal.alias("settled"))).alias(
        "latest"
    )
    outcomes = (
        parse_replies(responses, {}, expect_lists=False)
        .groupBy(*LINK_KEY)
        .agg(latest_outcome)
    )
    return outcomes.where("NOT latest.settled").select(*LINK_KEY)


def join_link_records(
    df: DataFrame, link_column: str, responses: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Left join ``fields`` from the latest record for ``link_column``; unmatched rows get nulls."""
    link_records = get_latest_link_records(responses, fields).selectExpr(
        "source", f"url AS {link_column}", *fields
    )
    return lookup(df, link_records, ["source", link_column])


def replay_attempts(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each link's outcome under the retry policy, treating responses as successive attempts.

    ``outcome`` is ``ok``, ``refused`` or, if every attempt failed transiently, ``gave_up``.
    Spark applies the rank limit before the shuffle, so a link with many responses shuffles few rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*LINK_KEY).orderBy(*REPLY_ORDER)
    )
    attempts = col("attempts")
    is_retryable = is_transient(col("status"))
    attempts_df = responses.select(
        *LINK_KEY, row_number.alias("attempts"), "status", "body"
    )
    final_attempt_order = [
        ~is_retryable,
        when(is_retryable, attempts).otherwise(-attempts),
    ]
    final_attempts = deduplicate_by_order(
        attempts_df.where(attempts <= max_attempts), LINK_KEY, final_attempt_order
    )
    outcome = (
        when(col("status") == OK, "ok")
        .when(is_retryable, "gave_up")
        .otherwise("refused")
    )
    return final_attempts.select(
        *LINK_KEY, outcome.alias("outcome"), "attempts", "status", "body"
    )
