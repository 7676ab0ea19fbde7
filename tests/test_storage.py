from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from hireloom.storage.scratch import materialize, get_checkpoint_dir, spooled
from hireloom.storage.table import MissingTableError, Table
from tests.compare import df_from_columns, to_sorted_tuples


def test_reading_missing_table_raises(spark, warehouse_dir):
    table = Table(spark, warehouse_dir, base=f"{warehouse_dir}/nothing.parquet")
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_reads_have_snapshot_isolation(spark, warehouse_dir):
    table = Table(spark, warehouse_dir)
    snapshot_df = table.replace(df_from_columns(spark, n=[1]))
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert (
        to_sorted_tuples(snapshot_df),
        to_sorted_tuples(Table(spark, warehouse_dir).read()),
    ) == ([(1,)], [(2,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse_dir):
    table = Table(spark, warehouse_dir)
    table.replace(df_from_columns(spark, id=[1]))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(8).where(assert_true(col("id") < 7).isNull()))
    assert to_sorted_tuples(table.read()) == [(1,)]


def test_appends_may_add_columns_but_not_change_types(spark, warehouse_dir):
    table = Table(spark, warehouse_dir)
    table.append(df_from_columns(spark, a=["x"]))
    table.append(df_from_columns(spark, **{"b.c": [1], "a": ["y"]}))
    assert to_sorted_tuples(table.read()) == [("x", None), ("y", 1)]
    with pytest.raises(TypeError):
        table.append(df_from_columns(spark, a=[1]))


def test_append_is_idempotent_per_batch_id(spark, warehouse_dir):
    for batch_id in (0, 1, 1):
        Table(spark, warehouse_dir).append(
            df_from_columns(spark, n=[batch_id]), batch_id
        )
    assert to_sorted_tuples(Table(spark, warehouse_dir).read()) == [(0,), (1,)]


def test_only_partitions_with_new_rows_are_replaced(spark, warehouse_dir):
    sources = ["", "007", "a/b %20=[é]*", "kept {x}"]
    table = Table(spark, warehouse_dir, {"source": "source"})
    table.replace(df_from_columns(spark, source=sources, n=[1, 1, 1, 1]))
    table.replace_partitions(df_from_columns(spark, source=sources[:2], n=[2, 2]))
    table.replace_partitions(df_from_columns(spark, source=sources[1:3], n=[3, 3]))
    table.replace_partitions(table.read().limit(0))
    assert to_sorted_tuples(Table(spark, warehouse_dir).read()) == list(
        zip(sources, [2, 3, 3, 1])
    )


def test_base_dataset_is_never_modified(spark, tmp_path, warehouse_dir):
    base = tmp_path / "base"
    df_from_columns(spark, n=[1], source=["north"]).write.parquet(
        str(base), partitionBy="source"
    )
    files = sorted(base.rglob("*"))
    table = Table(spark, warehouse_dir, base=str(base))
    table.append(df_from_columns(spark, n=[2], source=["south"]))
    assert to_sorted_tuples(table.read()) == [(1, "north"), (2, "south")]
    table.truncate()
    assert (table.read().columns, table.read().count()) == (["n", "source"], 0)
    assert sorted(base.rglob("*")) == files


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(3)).inputFiles()
    )
    with spooled(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
