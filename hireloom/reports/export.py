"""Export each candidate's warehouse data as a single document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from hireloom.entities import ACTIVITY, APPLICATION, CANDIDATE, MERGE_KEY
from hireloom.functions.json_values import parse_string_array
from hireloom.functions.text import number
from hireloom.operators.joins import lookup
from hireloom.reports.lookups import read_lookup, enrich
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse, open_warehouse

_APPLICATION_COLUMNS = (
    "created_at",
    "updated_at",
    "rejected_at",
    "changed_stage_at",
    "referring_site",
)
_ACTIVITY_COLUMNS = ("created_at", "code")


def candidate_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one JSON document per candidate, including applications and activities.

    Intended for data subject access requests and tenant exports. The output is JSON Lines,
    partitioned by source. Each export overwrites the previous one.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return get_candidate_export_table(warehouse).replace(
        build_candidate_documents(warehouse)
    )


def get_candidate_export_table(warehouse: Warehouse) -> Table:
    """Return the latest export table. ``version().paths`` lists its per-source directories."""
    path = f"{warehouse.root}/candidate_export"
    return Table(warehouse.spark, path, {"tenant": "source"}, file_format="json")


def build_candidate_documents(warehouse: Warehouse) -> DataFrame:
    """Return current candidates with ``applications`` and ``activities`` arrays sorted by id.

    Foreign keys are resolved to names and titles. Missing or unmatched values are null.
    """
    applications = read_lookup(warehouse, APPLICATION, *APPLICATION.target.fields)
    applications = enrich(applications, warehouse, "job_id", job_title="title")
    applications = enrich(applications, warehouse, "stage_id", stage_name="name")
    applications = enrich(
        applications, warehouse, "reject_reason_id", reject_reason="name"
    )
    activities = read_lookup(warehouse, ACTIVITY, *ACTIVITY.target.fields)
    activities = enrich(activities, warehouse, "user_id", user_name="name")
    array_specs = {
        "applications": (
            applications,
            *_APPLICATION_COLUMNS,
            "job_title",
            "stage_name",
            "reject_reason",
        ),
        "activities": (activities, *_ACTIVITY_COLUMNS, "user_name"),
    }

    documents = read_lookup(warehouse, CANDIDATE, *CANDIDATE.target.fields)
    documents = documents.withColumn("tags", parse_string_array("tags"))
    candidate_keys = warehouse.read(CANDIDATE.target).selectExpr(
        "source", "id AS candidate_id"
    )
    for name, (child_df, *columns) in array_specs.items():
        documents = documents.join(
            _entries(child_df, candidate_keys, *columns), list(MERGE_KEY), "left"
        ).selectExpr("* EXCEPT (entries)", f"coalesce(entries, array()) AS {name}")
    return documents


def _entries(
    child_df: DataFrame, candidate_keys: DataFrame, *columns: str
) -> DataFrame:
    """Collect child rows into a sorted ``entries`` array per candidate key.

    Orphan rows are dropped first because a placeholder id may have too many rows for one array.
    """
    sortable_entry = struct(number("id"), struct("id", *columns).alias("entry"))
    grouped = lookup(
        child_df, candidate_keys, candidate_keys.columns, "left_semi"
    ).groupBy(candidate_keys.columns)
    entries_df = grouped.agg(
        sort_array(collect_list(sortable_entry))["entry"].alias("entries")
    )
    return entries_df.withColumnRenamed("candidate_id", "id")
