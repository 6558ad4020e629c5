"""Stream readers and writers with exactly-once publishing of micro-batches to a warehouse.

Jobs given a trigger ``interval``, such as ``"1 minute"``, run until stopped. Without one, they
process the available files and terminate. Checkpoints are stored in the warehouse alongside their
tables.
"""

import re
import time
from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import TABLES, Table
from tillhouse.scratch import create_scratch_dir, scratch_scope
from tillhouse.session import configured
from tillhouse.sources import files
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse

BATCH_BYTES = 64 * 2**30

# Use RocksDB because per-order-line streaming state is too large for the JVM heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``.

    Files are processed oldest first, up to ``batch_bytes`` per micro-batch.
    """
    files.require_exists(spark, path)
    file_system, hadoop_path = files.resolve_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file source rejects a single-file path but accepts a glob that matches it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", str(path))
    reader = spark.readStream.schema(TABLES[table_name].ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(str(path))


def read_table_stream(
    snapshot: Snapshot, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream all rows of a stored table, with no ordering guarantee."""
    paths = snapshot.paths(table_name) or [create_scratch_dir(snapshot.spark, "empty")]
    streams = (
        read_file_stream(snapshot.spark, path, table_name, batch_bytes)
        for path in paths
    )
    return reduce(
        DataFrame.union,
        (stream.select(*TABLES[table_name].columns) for stream in streams),
    )


def read_ordered_stream(
    snapshot: Snapshot, table_name: str, order: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream all rows of a stored table in batches ascending by the unique column ``order``.

    The table's files have no guaranteed ordering, so this writes a range-partitioned copy and sets
    its file modification times in partition order.
    """
    folder = f"{create_scratch_dir(snapshot.spark, 'ordered')}/{table_name}"
    files.write_parquet(snapshot[table_name].repartitionByRange(order), folder)
    file_system, hadoop_path = files.resolve_path(snapshot.spark, folder)
    part_files = [
        name
        for name in files.list_names(snapshot.spark, folder)
        if name.startswith("part-")
    ]
    now_ms = time.time_ns() // 10**6
    for index, part_file in enumerate(
        sorted(part_files, key=lambda name: -int(name.split("-")[1]))
    ):
        file_system.setTimes(
            hadoop_path.suffix(f"/{part_file}"), now_ms - 10 * index, -1
        )
    return read_file_stream(snapshot.spark, folder, table_name, batch_bytes)


def append_to_folder(
    stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. The sink's metadata log hides uncommitted files."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start_query(writer, f"{folder}/_checkpoint", interval)


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and publish the result as one transaction.

    ``job_name`` identifies the stream across restarts. The batch ID is published with the
    transaction, so if the job fails after publishing but before Spark commits the batch, the replay
    is detected and skipped. The checkpoint name is also published, so a reset warehouse gets a new
    checkpoint.
    """
    last_progress = warehouse.snapshot().streams.get(job_name)
    checkpoint_name = (
        last_progress["checkpoint"] if last_progress else f"{job_name}-{uuid4().hex}"
    )
    checkpoint_path = f"{warehouse.root}/_checkpoints/{checkpoint_name}"
    if last_progress:
        # Without its checkpoint, the job would reprocess and double-count all input.
        files.require_exists(warehouse.spark, checkpoint_path)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        progress = {"checkpoint": checkpoint_name, "batch": batch_id}
        if txn.streams.get(job_name) == progress:
            # A replayed batch must still be executed for the state store to commit its updates.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            process_batch(txn, batch)
        txn.streams[job_name] = progress
        txn.publish()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    spark = stream.sparkSession
    missing_settings = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with configured(spark, missing_settings):
        return _start_query(writer, checkpoint_path, interval)


def upsert_rows(
    txn: Transaction,
    table_name: str,
    updates: DataFrame,
    layout: Table,
    compact_after: int = 32,
) -> None:
    """Upsert ``updates`` into a table keyed by ``newest_by``.

    Periodic compaction removes superseded rows to limit read amplification.
    """
    txn.append(table_name, updates, layout)
    if len(txn.paths(table_name)) > compact_after:
        txn.replace(table_name, txn[table_name], layout)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a group of queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
