"""Append-only streams that write each result exactly once, even with late-arriving data."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit

from hireloom.concurrency import run_concurrently
from hireloom.entities import APPLICATION, attributes, related_link_fields
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import lookup, union_by_name
from hireloom.sources.links import LINK_KEY, parse_valid_replies
from hireloom.sources.pages import read_records
from hireloom.storage.warehouse import open_folders
from hireloom.streaming.runner import FILES_PER_BATCH, catch_up, get_keyed_state_conf

MAX_RESPONSE_DELAY = timedelta(minutes=15)

_MAX_RESPONSE_DELAY_MICROS = MAX_RESPONSE_DELAY // timedelta(microseconds=1)
_DAY_MICROS = timedelta(days=1) // timedelta(microseconds=1)
_APPLICATIONS_PER_SALT = 1000


def stream_version_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Log each version of each fact record once, deduplicating across overlapping polls.

    Previously seen versions are tracked in streaming state, so a micro-batch never reads the log.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    versions = (
        read_records(
            data.stream("fact_pages", files_per_batch), attributes("updated_at")
        )
        .select(
            "source", "entity", "id", parse_timestamp("updated_at").alias("updated_at")
        )
        .dropna()
        .distinct()
    )
    log_table = warehouse.table("version_log").or_empty(versions.schema)
    catch_up(
        versions,
        warehouse,
        "version_log",
        log_table.append,
        "append",
        get_keyed_state_conf(spark),
    )
    return log_table.read()


def stream_stage_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join application records to the stage responses fetched shortly after them.

    Either side can arrive arbitrarily late, so both are buffered in a state table. A match is
    written by the micro-batch that completes it, which reads only the day partitions around its
    own timestamps.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    join_inputs = _union_join_inputs(
        data.stream("fact_pages", files_per_batch),
        data.stream("link_responses", files_per_batch),
    )
    state_table = warehouse.table(
        "stage_join/seen", {"day": f"micros div {_DAY_MICROS}"}
    )
    state_table = state_table.or_empty(join_inputs.withColumn("batch", lit(0)).schema)
    pairs_table = warehouse.table("stage_join/pairs").or_empty(
        _join_within_interval(state_table.read(), state_table.read()).schema
    )

    def write_pairs(batch_df: DataFrame, batch_id: int) -> None:
        bounds_expr = f"explode(array(micros - {_MAX_RESPONSE_DELAY_MICROS}, micros + {_MAX_RESPONSE_DELAY_MICROS})) AS micros"
        state_df = (
            state_table.read_like(batch_df.selectExpr(bounds_expr))
            .where(col("batch") < batch_id)
            .drop("batch")
        )
        pairs_table.append(
            _join_within_interval(batch_df, batch_df.unionByName(state_df)).union(
                _join_within_interval(state_df, batch_df)
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_state = partial(
            state_table.append, batch_df.withColumn("batch", lit(batch_id)), batch_id
        )
        run_concurrently(
            spark, [partial(write_pairs, batch_df, batch_id), append_state]
        )

    catch_up(join_inputs, warehouse, "stage_join", process_batch)
    return pairs_table.read()


def _union_join_inputs(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Union both streams into rows of link key, timestamp and ``application`` or ``reply``."""
    micros_expr = "unix_micros(fetched_at) AS micros"
    records = read_records(
        pages.where(col("entity") == APPLICATION.name), related_link_fields("stage")
    )
    applications = records.where("stage_link IS NOT NULL").selectExpr(
        "source",
        "stage_link AS url",
        micros_expr,
        "struct(page_id, position, id) AS application",
    )
    parsed_responses = parse_valid_replies(responses, attributes("name", "stage_type"))
    stage_responses = parsed_responses.where("id IS NOT NULL").selectExpr(
        *LINK_KEY, micros_expr, "struct(response_id, id, name, stage_type) AS reply"
    )
    return union_by_name([applications, stage_responses])


def _join_within_interval(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join ``left`` applications to ``right`` responses up to :data:`MAX_RESPONSE_DELAY` later.

    The join key includes a time bucket of that length, so a frequently fetched link is compared
    with two buckets of responses rather than its full history. Skewed (link, bucket) keys are
    salted on the application side, and their responses are replicated across all salts.
    """
    bucket_expr = f"floor(micros / {_MAX_RESPONSE_DELAY_MICROS})"
    applications = left.where("application IS NOT NULL").selectExpr(
        *LINK_KEY,
        "application",
        "micros AS asked",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot",
    )
    responses = right.where("reply IS NOT NULL").selectExpr(
        *LINK_KEY, "reply", "micros AS answered", f"{bucket_expr} AS slot"
    )
    join_keys = [*LINK_KEY, "slot"]
    num_salts = ceil(count("*") / _APPLICATIONS_PER_SALT).alias("salts")
    skewed_keys = applications.groupBy(join_keys).agg(num_salts).where("salts > 1")
    applications = lookup(applications, skewed_keys, join_keys).selectExpr(
        "* EXCEPT (salts)", "pmod(xxhash64(application), ifnull(salts, 1)) AS salt"
    )
    responses = lookup(responses, skewed_keys, join_keys).selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, ifnull(salts, 1) - 1)) AS salt"
    )
    return (
        applications.join(responses, [*join_keys, "salt"])
        .where(f"answered - asked BETWEEN 0 AND {_MAX_RESPONSE_DELAY_MICROS}")
        .selectExpr(
            "application.page_id",
            "application.position",
            "reply.response_id",
            "source",
            "application.id AS job_application_id",
            "reply.id AS stage_id",
            "reply.name AS stage_name",
            "reply.stage_type",
        )
    )
