"""Tests for operators designed for large datasets, using heavily skewed inputs."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lag, lead, row_number, struct

from hireloom.entities import APPLICATION, FACTS, attributes
from hireloom.operators import key_filter
from hireloom.operators.components import connected_components
from hireloom.operators.joins import lookup
from hireloom.operators.ordering import add_row_numbers, sort_within_groups
from hireloom.operators.sizing import broadcast_if_small, repartition_if_few_splits
from hireloom.operators.versions import deduplicate_by_order
from hireloom.plans import refresh, refresh_sql
from hireloom.session import changed_settings
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import replay_attempts
from hireloom.sources.pages import read_records
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import open_warehouse
from tests.compare import assert_same_rows, df_from_columns, run_sql, to_sorted_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_lookup_against_deduplicated_table_uses_skew_join(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    lookup_df = deduplicate_by_order(
        spark.range(2000).selectExpr("id % 999 AS key", "id AS n"), ["key"], []
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, MANY_PARTITIONS_CONF | skew_conf):
        joined_df = lookup(skewed_df, lookup_df, ["key"])
        assert len(joined_df.toArrow()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_small_staged_key_set_filters_targets_with_broadcast_semi_join(
    spark, sample_dir, plan_of
):
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        plan = plan_of(refresh.key_match(spark, sample_dir))
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan


def test_large_staged_key_set_filters_targets_with_bloom_filter(
    spark, sample_dir, capsys
):
    join_keys = ["entity", "source", "id"]
    keys_df = materialize(
        DataFolder(spark, sample_dir).read("staged_rows").select(join_keys)
    )
    targets_df = open_warehouse(spark, sample_dir, None).stacked(*FACTS)
    original_conf = spark.conf.getAll
    key_filter.bloom_semi_join(targets_df, keys_df, keys_df.count()).select(
        join_keys
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Filter might_contain") == len(FACTS)
    assert plan.index("Exchange hashpartitioning") < plan.index("Filter might_contain")
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_bits", [64, 1 << 20])
def test_bloom_filter_size_does_not_affect_results(
    spark, messy_dir, monkeypatch, max_bits
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_filter, "_MAX_BITS", max_bits)
    matched_df, merged_df = (
        job(spark, messy_dir) for job in (refresh.key_match, refresh.merge_upsert)
    )
    assert_same_rows(matched_df, run_sql(refresh_sql.KEY_MATCHES, messy_dir))
    assert_same_rows(merged_df, run_sql(refresh_sql.MERGED_APPLICATIONS, messy_dir))


def test_sorted_groups_match_window_functions_and_split_skewed_groups(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 5 WHEN id % 7 > 0 THEN id % 40 END AS team",
        "-id AS at",
    )
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy("at")
    expected_numbered_df = df.withColumns(
        {
            "row_number": row_number().over(ordered_window),
            "group_rows": count("*").over(team_window),
        }
    )
    expected_lag_lead_df = (
        df.withColumn("before", lag(struct("id")).over(ordered_window))
        .where("id % 500 < 9")
        .withColumn("after", lead(struct("id")).over(ordered_window))
    )
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(add_row_numbers(df, ["team"], ["at"]), expected_numbered_df)
        groups = sort_within_groups(df, ["team"], ["at"])
        actual = (
            groups.with_previous("before", "id")
            .where("id % 500 < 9")
            .with_next("after", "id")
        )
        id_exprs = ("id", "before.id AS before", "after.id AS after")
        assert_same_rows(
            actual.rows.selectExpr(*id_exprs),
            expected_lag_lead_df.selectExpr(*id_exprs),
        )
        assert (
            max(n for _, n in to_sorted_tuples(groups.sliced.groupBy("_slice").count()))
            < 600
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 2000))]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in sorted(components.items())
        if node > min(members)
    ]

    a, b = zip(*edges, (1, None))
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert (
            to_sorted_tuples(connected_components(df_from_columns(spark, a=a, b=b)))
            == expected
        )


def test_broadcasts_only_when_row_count_is_within_limit(spark, plan_of):
    large_df = spark.range(100)
    small_df = spark.range(10)
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        assert "Broadcast" in plan_of(
            large_df.join(broadcast_if_small(small_df, max_rows=10), "id")
        )
        assert "Broadcast" not in plan_of(
            large_df.join(broadcast_if_small(small_df, max_rows=9), "id")
        )


def test_scan_with_enough_splits_is_not_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    parallel_df, single_split_df = (
        materialize(spark.range(99, numPartitions=n)) for n in (parallelism, 1)
    )
    assert repartition_if_few_splits(parallel_df, "id") is parallel_df
    assert (
        repartition_if_few_splits(single_split_df, "id").rdd.getNumPartitions()
        == parallelism
    )


def test_filters_are_pushed_down_without_repeating_json_parsing(
    spark, sample_dir, plan_of
):
    pages_df = DataFolder(spark, sample_dir, from_run=3).pages(APPLICATION)
    records_df = read_records(pages_df, attributes("updated_at"))
    plan = plan_of(
        records_df.where("updated_at > '2024' AND page_count > 0").select("id")
    )
    assert "EqualTo(entity,job_application)" in plan
    assert "GreaterThanOrEqual(run_no,3)" in plan
    assert plan.count("from_json") == plan_of(records_df).count("from_json")
    assert plan.count("AS _as_list") == 1
    assert "Python" not in plan


def test_current_rows_use_partial_aggregation_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        open_warehouse(spark, sample_dir, None).current(APPLICATION, "created_at")
    )
    assert "partial_max" in plan
    assert "struct<id:string,source:string,created_at:string,updated_at:string>" in plan


def test_link_responses_are_limited_to_max_attempts_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        replay_attempts(DataFolder(spark, sample_dir).read("link_responses"))
    )
    assert "row_number(), 5, Partial" in plan
