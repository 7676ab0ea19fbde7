"""DataFrames in which each row packs many fixed-size records for one bucket.

Suffix sorting shuffles dozens of tiny records per kilobyte of text. Spark's overhead is per row, so
each task serializes its records for a bucket into one binary *block*, which NumPy then processes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.arrays import run_start_mask
from hireloom.operators.joins import union_by_name

# (buckets, records), with either one bucket ID per record or a single ID for all of them.
RoutedRecords = tuple[np.ndarray | int, np.ndarray]

_BLOCK_SCHEMA = pa.schema([("bucket", pa.int32()), ("records", pa.binary())])


@dataclass(frozen=True)
class BucketedRecords:
    """A DataFrame of ``bucket`` and ``records``, a serialized NumPy array of type ``dtype``."""

    rows: DataFrame
    dtype: np.dtype

    def each(
        self, dtype: np.dtype, func: Callable[[int, np.ndarray], RoutedRecords]
    ) -> BucketedRecords:
        """Map each block's bucket and records to new records, without a shuffle."""
        input_dtype = self.dtype
        return pack_records(
            self.rows,
            dtype,
            lambda batches: starmap(func, _deserialize_buckets(batches, input_dtype)),
        )

    def unpack(self) -> DataFrame:
        """Return a DataFrame with one row per record and one column per field."""
        dtype = self.dtype
        return self.rows.mapInArrow(
            lambda batches: (
                to_record_batch(records)
                for _, records in _deserialize_buckets(batches, dtype)
            ),
            from_arrow_schema(dtype_to_schema(dtype)),
        )

    def collect(self) -> np.ndarray:
        """Collect all records to the driver as one array. Use only for small results."""
        return np.frombuffer(
            b"".join(row.records for row in self.rows.collect()), self.dtype
        )


def pack_records(
    df: DataFrame,
    dtype: np.dtype,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[RoutedRecords]],
) -> BucketedRecords:
    """Apply ``func`` to each partition's Arrow batches and pack the resulting records by bucket."""
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    return BucketedRecords(
        df.mapInArrow(
            lambda batches: starmap(_serialize_buckets, func(batches)), schema
        ),
        dtype,
    )


def shuffle_and_apply(
    inputs: Sequence[BucketedRecords],
    num_partitions: int,
    dtype: np.dtype,
    func: Callable[..., RoutedRecords],
) -> BucketedRecords:
    """Repartition by bucket, then call ``func`` with each bucket ID and each input's records."""
    blocks_df = shuffle_and_apply_as_rows(
        inputs,
        num_partitions,
        _BLOCK_SCHEMA,
        lambda *args: [_serialize_buckets(*func(*args))],
    )
    return BucketedRecords(blocks_df, dtype)


def shuffle_and_apply_as_rows(
    inputs: Sequence[BucketedRecords],
    num_partitions: int,
    schema: pa.Schema,
    func: Callable[..., Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Like :func:`shuffle_and_apply`, but ``func`` returns Arrow batches of ordinary rows."""
    dtypes = [bucketed.dtype for bucketed in inputs]

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = [bytearray() for _ in dtypes]
        for batch in batches:
            for input_index, records in zip(
                batch["input"].to_pylist(), batch["records"]
            ):
                buffers[input_index] += records.as_buffer()
        yield from func(key[0].as_py(), *map(np.frombuffer, buffers, dtypes))

    tagged_df = union_by_name(
        bucketed.rows.withColumn("input", lit(input_index))
        for input_index, bucketed in enumerate(inputs)
    )
    grouped = tagged_df.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return grouped.applyInArrow(process_bucket, from_arrow_schema(schema))


def dtype_to_schema(dtype: np.dtype) -> pa.Schema:
    """Convert a structured NumPy dtype to an Arrow schema with one column per field."""
    return pa.schema([(name, pa.from_numpy_dtype(dtype[name])) for name in dtype.names])


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a structured NumPy array to an Arrow batch with one row per record."""
    return pa.record_batch({name: records[name] for name in records.dtype.names})


def _serialize_buckets(
    buckets: np.ndarray | int, records: np.ndarray
) -> pa.RecordBatch:
    buckets = np.broadcast_to(buckets, len(records)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    payloads = [
        records.take(indices).tobytes()
        for indices in np.split(order, bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_buckets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for bucket, records in zip(batch["bucket"].to_pylist(), batch["records"]):
            yield bucket, np.frombuffer(records.as_buffer(), dtype)
