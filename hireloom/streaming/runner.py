"""Run streaming queries over all available data, with checkpoints stored in the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_micros

from hireloom.operators.merge import prepare_merge
from hireloom.operators.versions import deduplicate_by_order
from hireloom.session import changed_settings
from hireloom.storage.scratch import spooled
from hireloom.storage.warehouse import Warehouse

# Each micro-batch reads the partitions it writes to, so large batches clear a backlog faster.
FILES_PER_BATCH = 10_000

_NUM_STATE_STORES = 4
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_keyed_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark configuration for a stream whose state grows with the number of keys.

    RocksDB keeps state on disk with a bounded cache, and each micro-batch uploads only a changelog.
    The number of state stores is fixed at one per cluster core when the stream first starts.
    """
    return {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def get_latest_updates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """In update mode, emit the rows that become the latest for their key by ``order_by``.

    The state holds one row per key, which Spark emits whenever a micro-batch contains that key.
    To filter out unchanged rows, each is tagged with the timestamp of its original micro-batch,
    which is stable across retries.
    """
    negated_batch_time = -unix_micros(current_timestamp())
    latest_df = deduplicate_by_order(
        df.withColumn("_earliness", negated_batch_time), keys, order_by
    )
    return latest_df.where(col("_earliness") == negated_batch_time).drop("_earliness")


def catch_up(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``handle`` on each micro-batch available since the last checkpoint, then stop.

    An interrupted micro-batch is replayed, so ``handle`` must be idempotent. Each batch is
    materialized first, so ``handle`` can read it repeatedly without reparsing any pages.

    Args:
        settings: Session configuration overrides for this stream only.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(batch_df, warehouse.spark) as materialized_df:
            handle(materialized_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    checkpoint_dir = f"{warehouse.root}/progress/{name}"
    # A streaming query copies the session configuration when it starts.
    with changed_settings(warehouse.spark, settings or {}):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation by source and period into a table.

    The state is small, so it uses a few state stores instead of one per default shuffle partition.
    """
    table = warehouse.table(name).or_empty(aggregates.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        prepare_merge(table, batch_df, keys).commit()

    state_conf = {"spark.sql.shuffle.partitions": str(_NUM_STATE_STORES)}
    catch_up(aggregates, warehouse, name, upsert_batch, "update", state_conf)
    return table.read()
