"""Identity resolution: cluster candidate records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nullif, regexp_replace, struct

from hireloom.entities import CANDIDATE, MERGE_KEY
from hireloom.functions.text import normalize_text
from hireloom.operators.components import connected_components
from hireloom.operators.joins import lookup
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import open_warehouse


def cluster_candidates(candidates: DataFrame) -> DataFrame:
    """Cluster candidates that are transitively linked by shared emails or phone numbers.

    Graph nodes are emails rather than candidates: each email is linked to the smallest email seen
    with the same phone number. Most people have one email and add no edge, and a value shared by
    millions of candidates is still a single node.
    """
    empty_string = lit("")
    contacts = materialize(
        candidates.select(
            *MERGE_KEY,
            nullif(normalize_text("email"), empty_string).alias("email"),
            nullif(regexp_replace("phone", "[^0-9]", ""), empty_string).alias("phone"),
        )
    )
    min_email_by_phone = contacts.groupBy("phone").agg(
        F.min("email").alias("first_email")
    )
    # Normalized emails never start with a space, so a phone-only node cannot collide with one.
    node = expr("coalesce(email, first_email, ' ' || phone) AS node")
    candidate_nodes = materialize(
        lookup(contacts, min_email_by_phone, ["phone"]).select(
            *MERGE_KEY, node, "first_email"
        )
    )

    roots = connected_components(candidate_nodes.select("node", "first_email"))
    members = lookup(candidate_nodes, roots, ["node"]).selectExpr(
        *MERGE_KEY, "coalesce(root, node) AS person"
    )
    clusters = members.groupBy("person").agg(
        F.min(struct(*MERGE_KEY)).alias("least"), count("*").alias("size")
    )
    return lookup(members, clusters, ["person"]).selectExpr(
        *MERGE_KEY,
        "coalesce(least.source, source) AS cluster_source",
        "coalesce(least.id, id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def candidate_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each candidate with the smallest key and the size of its cross-source cluster."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return cluster_candidates(warehouse.current(CANDIDATE, "email", "phone"))
