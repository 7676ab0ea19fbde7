"""Recruiting reports: funnel, stage transitions, rejections, backlog and time to hire."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    equal_null,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    rank,
    when,
    zeroifnull,
)

from hireloom.entities import APPLICATION, IS_STAGE_CHANGE, MERGE_KEY, attributes
from hireloom.functions.text import number, present
from hireloom.functions.times import (
    MILLIS_PER_DAY,
    parse_timestamp,
    millis_between,
    utc_date,
)
from hireloom.operators.joins import lookup
from hireloom.operators.ordering import add_row_numbers, sort_within_groups
from hireloom.operators.versions import deduplicate_by_order
from hireloom.reports.lookups import HIRED, enrich, is_rejected
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import LINK_KEY
from hireloom.sources.pages import FETCH_ORDER, read_records
from hireloom.storage.warehouse import open_folders, open_warehouse

BACKLOG_AS_OF = datetime(2024, 9, 30, tzinfo=timezone.utc)
OVERDUE_AFTER = timedelta(days=30)
TOP_REASONS = 3

_DATE_COLUMNS = ("created_at", "rejected_at", "changed_stage_at")


def recruiting_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications and rejections by department and stage type, with each stage's share."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    counts = (
        warehouse.current(APPLICATION, "job_id", "stage_id", "rejected_at")
        .groupBy("source", "job_id", "stage_id")
        .agg(
            count("*").alias("applications"), count_if(is_rejected()).alias("rejected")
        )
    )
    counts = enrich(counts, warehouse, "job_id", "department_id")
    counts = enrich(counts, warehouse, "stage_id", "stage_type")
    department_key = ["source", "department_id"]
    funnel = counts.groupBy(*department_key, "stage_type").agg(
        F.sum("applications").alias("applications"), F.sum("rejected").alias("rejected")
    )
    share = col("applications") / F.sum("applications").over(
        Window.partitionBy(department_key)
    )
    funnel = funnel.withColumn("share", share)
    return enrich(funnel, warehouse, "department_id", department_name="name").select(
        *department_key,
        "stage_type",
        "department_name",
        "applications",
        "rejected",
        "share",
    )


def open_applications_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count end-of-day open applications per source, with daily opened, rejected and hired counts.

    An application opens on its UTC creation date. It closes on its UTC rejection date or, if there
    is none, the UTC date it moved to a ``hired`` stage. The close date is never before the open date.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    date_exprs = (
        utc_date(parse_timestamp(column)).alias(column) for column in _DATE_COLUMNS
    )
    dates_df = warehouse.current(APPLICATION, *_DATE_COLUMNS, "stage_id").select(
        "source", "stage_id", *date_exprs
    )
    hire_date_sql = f"if(stage_type = '{HIRED}', changed_stage_at, NULL)"
    events = enrich(dates_df, warehouse, "stage_id", "stage_type").selectExpr(
        "source",
        "created_at",
        f"""stack(2, 'opened', created_at, nvl2(rejected_at, 'rejected', 'hired'),
                  coalesce(rejected_at, {hire_date_sql})) AS (event, day)""",
    )
    event_types = ("opened", "rejected", "hired")
    daily_counts = (
        events.dropna(subset=["created_at", "day"])
        .groupBy("source", greatest("created_at", "day").alias("busy_day"))
        .agg(
            *(
                count_if(col("event") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
    # There is at most one row per source and day, so the date range bounds the window size.
    source_window = Window.partitionBy("source").orderBy("busy_day")
    running_totals = daily_counts.withColumns(
        {
            "open_applications": F.sum(expr("opened - rejected - hired")).over(
                source_window
            ),
            "quiet_days": zeroifnull(
                datediff(lead("busy_day").over(source_window), "busy_day") - 1
            ),
        }
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS later"
    ).selectExpr(
        "source",
        "date_add(busy_day, later) AS day",
        *(
            f"if(later = 0, {event_type}, 0) AS {event_type}"
            for event_type in event_types
        ),
        "open_applications",
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate transitions between stage types within a job, with their mean duration.

    A duration is computed only when both timestamps are present and in chronological order.
    """
    fields = attributes("code", "created_at", "job_id", "stage_type")
    records = read_records(DataFolder(spark, data_dir).landed("activity_pages"), fields)
    activity_key = [*LINK_KEY, "id"]
    history_key = [*LINK_KEY, "job_id"]
    stage_changes = (
        deduplicate_by_order(
            records.select(*activity_key, *fields, *FETCH_ORDER),
            activity_key,
            FETCH_ORDER,
        )
        .where(f"{IS_STAGE_CHANGE} AND job_id IS NOT NULL AND stage_type IS NOT NULL")
        .select(
            *history_key,
            number("id").alias("id"),
            "stage_type",
            parse_timestamp("created_at").alias("at"),
        )
    )
    lagged_df = (
        sort_within_groups(stage_changes, history_key, ["id"])
        .with_previous("before", "stage_type", "at")
        .rows
    )
    duration_ms = when(expr("at >= before.at"), millis_between("before.at", "at"))
    transitions = lagged_df.where("before IS NOT NULL").select(
        "source",
        col("before.stage_type").alias("from_stage"),
        col("stage_type").alias("to_stage"),
        duration_ms.alias("took"),
    )
    return transitions.groupBy("source", "from_stage", "to_stage").agg(
        count("*").alias("moves"),
        count("took").alias("timed_moves"),
        (avg("took") / MILLIS_PER_DAY).alias("mean_days"),
    )


def top_reject_reasons(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    top: int = TOP_REASONS,
) -> DataFrame:
    """Return the most frequent reject reasons per job, including ties."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    has_job_and_reason = isnotnull(present("job_id")) & isnotnull(
        present("reject_reason_id")
    )
    counts = (
        warehouse.current(APPLICATION, "rejected_at", "job_id", "reject_reason_id")
        .where(has_job_and_reason & is_rejected())
        .groupBy("source", "job_id", "reject_reason_id")
        .agg(count("*").alias("rejections"))
    )
    job_window = Window.partitionBy("source", "job_id")
    ranked_df = counts.withColumns(
        {
            "reason_rank": rank().over(job_window.orderBy(desc("rejections"))),
            "share": col("rejections") / F.sum("rejections").over(job_window),
        }
    ).where(col("reason_rank") <= top)
    return enrich(ranked_df, warehouse, "reject_reason_id", reason="name").select(
        "source",
        "job_id",
        "reject_reason_id",
        "reason",
        "rejections",
        "reason_rank",
        "share",
    )


def recruiter_backlog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = BACKLOG_AS_OF,
) -> DataFrame:
    """Count each recruiter's open and overdue applications to published jobs."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    counts = (
        warehouse.current(APPLICATION, *_DATE_COLUMNS, "job_id", "stage_id")
        .where(~is_rejected())
        .withColumn(
            "since",
            coalesce(
                parse_timestamp("changed_stage_at"), parse_timestamp("created_at")
            ),
        )
        .groupBy("source", "job_id", "stage_id")
        .agg(
            count("*").alias("open"),
            count_if(col("since") < as_of - OVERDUE_AFTER).alias("overdue"),
            F.min("since").alias("since"),
        )
    )
    enriched_df = enrich(counts, warehouse, "job_id", "human_status", "user_id")
    enriched_df = enrich(
        enriched_df.where("human_status = 'published'"),
        warehouse,
        "stage_id",
        "stage_type",
    )
    backlog = (
        enriched_df.where(~equal_null("stage_type", lit(HIRED)))
        .groupBy("source", "user_id")
        .agg(
            F.sum("open").alias("open_applications"),
            count_distinct("job_id").alias("jobs"),
            F.sum("overdue").alias("overdue"),
            F.min("since").alias("waiting_since"),
        )
    )
    return enrich(backlog, warehouse, "user_id", user_name="name").select(
        "source",
        "user_id",
        "user_name",
        "open_applications",
        "jobs",
        "overdue",
        "waiting_since",
    )


def time_to_hire(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mean and exact median days from application to hire, per country and quarter."""
    data_folder, warehouse = open_folders(spark, data_dir, warehouse_dir)
    non_rejected_df = warehouse.current(APPLICATION, *_DATE_COLUMNS, "stage_id").where(
        ~is_rejected()
    )
    enriched_df = enrich(non_rejected_df, warehouse, "stage_id", "stage_type")
    hired_df = enriched_df.where(col("stage_type") == HIRED)
    hired_at = parse_timestamp("changed_stage_at")
    group_columns = ["country", "quarter_start"]
    hire_durations = lookup(
        hired_df, data_folder.read("cfg_sources"), ["source"]
    ).select(
        *MERGE_KEY,
        "country",
        utc_date(hired_at, "quarter").alias("quarter_start"),
        millis_between(parse_timestamp("created_at"), hired_at).alias("took"),
    )
    ranked_df = add_row_numbers(
        hire_durations.where("took >= 0"), group_columns, ["took", *MERGE_KEY]
    )
    middle_durations = expr(
        "if(2 * row_number BETWEEN group_rows AND group_rows + 2, took, NULL)"
    )
    return ranked_df.groupBy(group_columns).agg(
        count("*").alias("hires"),
        (avg("took") / MILLIS_PER_DAY).alias("mean_days"),
        (avg(middle_durations) / MILLIS_PER_DAY).alias("median_days"),
    )
