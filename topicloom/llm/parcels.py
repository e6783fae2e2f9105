"""Pack many small records into one row to reduce shuffle overhead.

A Spark row costs about 50 bytes and a microsecond, several times the cost of a hash and a position. Operators that
shuffle one record per word therefore pack them into *parcels*: one row per destination ``bucket``, with one binary
column per field. This columnar layout also lets shuffle compression shrink near-constant fields to almost nothing.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from topicloom.llm.arrays import change_mask
from topicloom.llm.texts import to_binary_array, to_ragged_bytes
from topicloom.session import get_shuffle_partitions

RECORDS_PER_BUCKET = 400_000


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count large enough that each bucket fits in task memory and every shuffle partition gets data."""
    return max(2 * get_shuffle_partitions(spark), n_records // RECORDS_PER_BUCKET + 1)


def parcel_schema(dtype: np.dtype) -> str:
    """Return the Spark DDL schema for packed records of the given structured dtype."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in dtype.names)])


def make_records(dtype: np.dtype, size: int, **values: np.ndarray | int) -> np.ndarray:
    """Create a structured array of ``size`` records with the given field values. Other fields are zero."""
    records = np.zeros(size, dtype)
    for name, value in values.items():
        records[name] = value
    return records


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack records into one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bucket_starts = np.flatnonzero(change_mask(buckets))
    offsets = np.append(bucket_starts, len(order))
    columns = {
        name: to_binary_array(records[name][order], offsets)
        for name in records.dtype.names
    }
    return pa.table({"bucket": buckets[bucket_starts], **columns})


def unpack(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack rows into records. Output order is independent of arrival order, so task retries are deterministic."""
    packed = packed.select(dtype.names).sort_by(
        [(name, "ascending") for name in dtype.names]
    )
    columns = {
        name: to_ragged_bytes(packed[name]).values.view(dtype[name])
        for name in dtype.names
    }
    return make_records(dtype, len(columns[dtype.names[0]]), **columns)


def coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive batches until they reach the bucket size, so more records are combined map-side."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= RECORDS_PER_BUCKET:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)
