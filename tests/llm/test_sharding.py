import random
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from hireloom.llm.histogram_sort import find_splitters
from hireloom.llm.reports import shard_report
from hireloom.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    table,
)


def shard_sizes(rows, n_shards: int) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]


def test_splitters_meet_tolerance_on_clustered_keys(spark):
    rng = random.Random(0)
    rows = [(rng.choice([5, 1 << 61]) + n, rng.randint(1, 9)) for n in range(3000)]
    total_weight = sum(weight for _, weight in rows)
    targets = [(total_weight * i / 7, 5) for i in range(8)]

    splitters = find_splitters(
        spark.createDataFrame(rows, "key long, weight long").cache(), targets
    )
    for splitter, (target_weight, tolerance) in zip(splitters, targets):
        weights_below = [weight for key, weight in rows if key < splitter.key]
        assert (splitter.weight, splitter.rows) == (
            sum(weights_below),
            len(weights_below),
        )
        assert abs(splitter.weight - target_weight) <= tolerance


def test_shards_and_slots_follow_text_hash_order(spark):
    docs = corpus(spark, [generate_text(5 + n % 40, n) for n in range(800)])
    text_hash = xxhash64(lit(0), col("text").cast("binary"))
    rows = shard_by_bytes(
        docs.withColumn("lot", text_hash), 5, task_bytes=9000
    ).collect()
    assignments = [
        (row.shard, row.slot) for row in sorted(rows, key=lambda row: row.lot % 2**64)
    ]
    row_counts = Counter(row.shard for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(5) for slot in range(row_counts[shard])
    ]


def test_large_duplicate_group_is_split_across_partitions(spark):
    docs = corpus(
        spark,
        [generate_text(20, 0)] * 1500 + [generate_text(n % 40, n) for n in range(3000)],
    )
    sharded_df = shard_by_bytes(docs, 4, task_bytes=20_000).withColumn(
        "task", spark_partition_id()
    )
    rows = sharded_df.collect()

    sizes = shard_sizes(rows, 4)
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.004)
    bytes_per_task = Counter()
    for row in rows:
        bytes_per_task[row.task] += row.size
    assert max(bytes_per_task.values()) <= 30_000
    repartitioned_rows = collect_by_doc_id(
        shard_by_bytes(docs.repartition(3), 4, task_bytes=20_000)
    )
    assert all(
        (row.shard, row.slot) == repartitioned_rows[row.doc_id][-2:] for row in rows
    )


def test_handles_edge_case_rows_and_text_larger_than_a_shard(spark):
    rows = shard_by_bytes(
        table(spark, [*EDGE_CASE_ROWS, (9, "é" * 2_000_000)]), 16
    ).collect()
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert max(shard_sizes(rows, 16)) == 4_000_001


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs = corpus(spark, [generate_text(10, n) for n in range(300)])
    write_shards(shard_by_bytes(docs, 2), str(tmp_path / "shards"))
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(2)
    ]
    slots_by_shard = [
        [n for f in files for n in pq.read_table(f)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 300
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_shard_report_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(shard_report(spark, sample_dir))
    assert all(
        rows[d["doc_id"]].text_crc32 == crc32(d["text"].encode()) for d in sample_docs
    )
    sizes = shard_sizes(list(rows.values()), 8)
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in rows.values())
    )
