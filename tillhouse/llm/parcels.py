"""Serialize many small integer records into a few rows to reduce shuffle overhead.

Spark's per-row overhead far exceeds the cost of processing one n-gram, so each task serializes all
records in a batch that belong to the same shard into a single binary value, called a *parcel*.
Records are stored as a matrix of 64-bit integers with one row per field.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.batches import mix64, find_run_starts

PARCEL_SCHEMA = "shard int, parcel binary"
# Limit Arrow batches by byte size only, so that narrow rows still produce large parcels.
UNLIMITED_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "0"}


def shards_for(spark: SparkSession, records: int, max_per_shard: int) -> int:
    """Return a shard count that uses every core and caps shards at about ``max_per_shard`` records."""
    return max(spark.sparkContext.defaultParallelism, -(-records // max_per_shard))


def repartition_by_shard(parcels: DataFrame, shards: int) -> DataFrame:
    """Repartition ``parcels`` into one partition per shard."""
    return parcels.repartitionById(shards, "shard")


def serialize_records(
    records: np.ndarray, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Hash-partition records by ``keys`` into one ``parcel`` per ``shard``, preserving order."""
    shard_ids = (mix64(keys.view(np.uint64)) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[sort_indices])
    parcels = [
        records.take(indices, axis=1).tobytes()
        for indices in np.split(sort_indices, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[sort_indices[starts]].astype(np.int32),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def with_tag_column(
    parcels: pa.RecordBatch, name: str, tag: int | None
) -> pa.RecordBatch:
    """Append a column ``name`` with the constant value ``tag``."""
    return parcels.append_column(name, pa.array([tag] * len(parcels), pa.int32()))


def deserialize_records(parcels: Iterable[pa.Scalar], num_fields: int) -> np.ndarray:
    """Deserialize ``parcels`` into a single record matrix, preserving order."""
    parts = (
        np.frombuffer(parcel.as_buffer(), np.int64).reshape(num_fields, -1)
        for parcel in parcels
    )
    return np.hstack([np.empty((num_fields, 0), np.int64), *parts])
